-- Posting legs whose account has no version valid on the posting day.
WITH legs AS (
    SELECT oper_date, 'cr' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, 'db', debet_account_rk, debet_amount FROM ft_posting_f
)
SELECT oper_date, side, account_rk, COUNT(*) AS legs, CAST(SUM(amount) AS DECIMAL(23,8)) AS amount
FROM legs l
WHERE account_rk IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM md_account_d a
    WHERE a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
GROUP BY oper_date, side, account_rk
