-- Currency days of 2018-01-01..2018-03-31 without a usable rate.
WITH cal AS (
    SELECT CAST(g AS DATE) AS on_date FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-03-31', INTERVAL 1 DAY) t(g)
), cur AS (
    SELECT DISTINCT currency_rk FROM md_exchange_rate_d
), cover AS (
    SELECT c.currency_rk, d.on_date, COUNT(r.currency_rk) AS rows_, COUNT(r.reduced_cource) AS usable
    FROM cur c CROSS JOIN cal d
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = c.currency_rk AND d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
    GROUP BY c.currency_rk, d.on_date
)
SELECT currency_rk, on_date, CASE WHEN rows_ = 0 THEN 'no rate' ELSE 'null rate' END AS reason
FROM cover WHERE usable = 0
