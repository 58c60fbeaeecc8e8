-- Rubles posted from each debit ledger to each credit ledger, by month.
WITH days AS (
    SELECT DISTINCT oper_date AS d, debet_account_rk AS account_rk FROM ft_posting_f
    UNION
    SELECT DISTINCT oper_date, credit_account_rk FROM ft_posting_f
), version AS (
    SELECT y.d, y.account_rk, CAST(SUBSTR(a.account_number, 1, 5) AS INTEGER) AS ledger, a.currency_rk
    FROM days y JOIN md_account_d a
      ON a.account_rk = y.account_rk AND y.d BETWEEN a.data_actual_date AND a.data_actual_end_date
    QUALIFY ROW_NUMBER() OVER (PARTITION BY y.d, y.account_rk ORDER BY a.data_actual_date DESC,
        a.data_actual_end_date DESC, a.account_number DESC, a.currency_rk DESC) = 1
), valued AS (
    SELECT v.d, v.account_rk, v.ledger, CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS factor
    FROM version v LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = v.currency_rk AND v.d BETWEEN r.data_actual_date AND r.data_actual_end_date
    QUALIFY ROW_NUMBER() OVER (PARTITION BY v.d, v.account_rk
        ORDER BY r.data_actual_date DESC, r.reduced_cource DESC NULLS LAST) = 1
)
SELECT CAST(date_trunc('month', p.oper_date) AS DATE) AS month, d.ledger AS debet_ledger, c.ledger AS credit_ledger,
       COUNT(*) AS postings,
       CAST(SUM(CAST(p.debet_amount AS DECIMAL(23,8)) * COALESCE(d.factor, CAST(1 AS DECIMAL(14,8)))) AS DECIMAL(23,8)) AS debet_amount_rub,
       CAST(SUM(CAST(p.credit_amount AS DECIMAL(23,8)) * COALESCE(c.factor, CAST(1 AS DECIMAL(14,8)))) AS DECIMAL(23,8)) AS credit_amount_rub
FROM ft_posting_f p
LEFT JOIN valued d ON d.d = p.oper_date AND d.account_rk = p.debet_account_rk
LEFT JOIN valued c ON c.d = p.oper_date AND c.account_rk = p.credit_account_rk
GROUP BY ALL
