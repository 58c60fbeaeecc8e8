-- Turnover per account on 2018-01-31, in account currency and rubles.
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
)
SELECT * FROM turnover WHERE on_date = DATE '2018-01-31'
