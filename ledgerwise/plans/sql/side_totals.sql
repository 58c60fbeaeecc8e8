-- Per day, side and account: the total posted on that side.
WITH legs AS (
    SELECT oper_date, 'cr' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, 'db', debet_account_rk, debet_amount FROM ft_posting_f
)
SELECT oper_date, side, account_rk, CAST(SUM(amount) AS DECIMAL(23,8)) AS day_total
FROM legs GROUP BY oper_date, side, account_rk
