-- Turnover of foreign accounts on days without a usable rate, at the last rate known before.
WITH leg AS (
    SELECT oper_date AS d, credit_account_rk AS account_rk, credit_amount AS credit, NULL AS debet FROM ft_posting_f
    UNION ALL
    SELECT oper_date, debet_account_rk, NULL, debet_amount FROM ft_posting_f
), side AS (
    SELECT d, account_rk, CAST(SUM(credit) AS DECIMAL(23,8)) AS credit, CAST(SUM(debet) AS DECIMAL(23,8)) AS debet
    FROM leg WHERE account_rk IS NOT NULL GROUP BY d, account_rk
), held AS (
    SELECT s.*, a.currency_rk FROM side s JOIN md_account_d a
      ON a.account_rk = s.account_rk AND s.d BETWEEN a.data_actual_date AND a.data_actual_end_date
    QUALIFY ROW_NUMBER() OVER (PARTITION BY s.d, s.account_rk ORDER BY a.data_actual_date DESC,
        a.data_actual_end_date DESC, a.account_number DESC, a.currency_rk DESC) = 1
), gap AS (
    SELECT * FROM held h
    WHERE currency_rk IN (SELECT currency_rk FROM md_exchange_rate_d) AND NOT EXISTS (
        SELECT 1 FROM md_exchange_rate_d r WHERE r.currency_rk = h.currency_rk AND r.reduced_cource IS NOT NULL
           AND h.d BETWEEN r.data_actual_date AND r.data_actual_end_date)
), known AS (
    SELECT g.*, r.data_actual_end_date AS rate_date, r.reduced_cource
    FROM gap g LEFT JOIN md_exchange_rate_d r ON r.currency_rk = g.currency_rk AND r.reduced_cource IS NOT NULL
     AND r.data_actual_date <= r.data_actual_end_date AND r.data_actual_end_date < g.d
    QUALIFY ROW_NUMBER() OVER (PARTITION BY g.d, g.account_rk ORDER BY r.data_actual_end_date DESC NULLS LAST,
        r.data_actual_date DESC, r.reduced_cource DESC) = 1
)
SELECT d AS on_date, account_rk, currency_rk, credit AS credit_amount, debet AS debet_amount, rate_date, reduced_cource,
       CAST(credit * reduced_cource AS DECIMAL(23,8)) AS credit_amount_rub, CAST(debet * reduced_cource AS DECIMAL(23,8)) AS debet_amount_rub
FROM known
