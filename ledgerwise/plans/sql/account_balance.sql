-- Balances of 2018-01-01 rolled from the seed and that day's turnover.
WITH cr AS (
    SELECT oper_date, credit_account_rk AS account_rk, SUM(credit_amount) AS amount
    FROM ft_posting_f WHERE credit_account_rk IS NOT NULL GROUP BY oper_date, credit_account_rk
), db AS (
    SELECT oper_date, debet_account_rk AS account_rk, SUM(debet_amount) AS amount
    FROM ft_posting_f WHERE debet_account_rk IS NOT NULL GROUP BY oper_date, debet_account_rk
), sides AS (
    SELECT COALESCE(cr.oper_date, db.oper_date) AS on_date,
           COALESCE(cr.account_rk, db.account_rk) AS account_rk,
           CAST(cr.amount AS DECIMAL(23,8)) AS credit_amount,
           CAST(db.amount AS DECIMAL(23,8)) AS debet_amount
    FROM cr FULL OUTER JOIN db ON cr.oper_date = db.oper_date AND cr.account_rk = db.account_rk
    UNION ALL
    SELECT DISTINCT oper_date, NULL, NULL, NULL FROM ft_posting_f
    WHERE credit_account_rk IS NULL OR debet_account_rk IS NULL
), turnover AS (
    SELECT DISTINCT s.on_date, s.account_rk,
           s.credit_amount,
           CAST(s.credit_amount * CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS credit_amount_rub,
           s.debet_amount,
           CAST(s.debet_amount * CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS debet_amount_rub
    FROM sides s
    LEFT JOIN md_account_d a
      ON a.account_rk = s.account_rk AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = a.currency_rk AND s.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
), seed_rate AS (
    SELECT currency_rk, reduced_cource FROM (
        SELECT currency_rk, reduced_cource,
               ROW_NUMBER() OVER (PARTITION BY currency_rk
                                  ORDER BY data_actual_date DESC, reduced_cource DESC NULLS LAST) AS rn
        FROM md_exchange_rate_d
        WHERE DATE '2017-12-31' BETWEEN data_actual_date AND data_actual_end_date
    ) WHERE rn = 1
), opening AS (
    SELECT b.account_rk, b.currency_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS balance_out, b.on_date,
           CASE WHEN r.currency_rk IS NULL THEN CAST(b.balance_out AS DECIMAL(23,8))
                ELSE CAST(b.balance_out * r.reduced_cource AS DECIMAL(23,8)) END AS balance_out_rub
    FROM ft_balance_f b LEFT JOIN seed_rate r ON r.currency_rk = b.currency_rk
)
SELECT a.account_rk, a.currency_rk,
       CAST(CASE a.char_type WHEN 'А' THEN COALESCE(p.balance_out, 0) + COALESCE(t.debet_amount, 0) - COALESCE(t.credit_amount, 0)
                         WHEN 'П' THEN COALESCE(p.balance_out, 0) - COALESCE(t.debet_amount, 0) + COALESCE(t.credit_amount, 0) END AS DECIMAL(23,8)) AS balance_out,
       DATE '2018-01-01' AS on_date,
       CAST(CASE a.char_type WHEN 'А' THEN COALESCE(p.balance_out_rub, 0) + COALESCE(t.debet_amount_rub, 0) - COALESCE(t.credit_amount_rub, 0)
                         WHEN 'П' THEN COALESCE(p.balance_out_rub, 0) - COALESCE(t.debet_amount_rub, 0) + COALESCE(t.credit_amount_rub, 0) END AS DECIMAL(23,8)) AS balance_out_rub
FROM md_account_d a
LEFT JOIN opening p ON p.account_rk = a.account_rk AND p.on_date = DATE '2017-12-31'
LEFT JOIN turnover t ON t.account_rk = a.account_rk AND t.on_date = DATE '2018-01-01'
WHERE DATE '2018-01-01' BETWEEN a.data_actual_date AND a.data_actual_end_date
