-- Each posting leg with every account version valid on its day.
WITH legs AS (
    SELECT oper_date, 'cr' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, 'db', debet_account_rk, debet_amount FROM ft_posting_f
)
SELECT l.oper_date, l.side, l.account_rk, l.amount, a.currency_rk, a.currency_code, a.char_type
FROM legs l LEFT JOIN md_account_d a
  ON a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
