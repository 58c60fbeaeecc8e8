-- Ruble factor of each account on each day it has postings.
WITH legs AS (
    SELECT oper_date, 'cr' AS side, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, 'db', debet_account_rk, debet_amount FROM ft_posting_f
), pairs AS (
    SELECT DISTINCT oper_date AS on_date, account_rk FROM legs WHERE account_rk IS NOT NULL
)
SELECT DISTINCT p.on_date, p.account_rk, a.currency_rk, r.reduced_cource,
       CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS factor
FROM pairs p
LEFT JOIN md_account_d a ON a.account_rk = p.account_rk AND p.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = a.currency_rk AND p.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
