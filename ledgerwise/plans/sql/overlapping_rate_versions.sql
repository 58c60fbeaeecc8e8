-- Currency days covered by two or more rate rows.
WITH days AS (
    SELECT currency_rk, CAST(UNNEST(generate_series(CAST(data_actual_date AS TIMESTAMP), CAST(data_actual_end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS on_date,
           reduced_cource
    FROM md_exchange_rate_d WHERE data_actual_end_date >= data_actual_date
)
SELECT currency_rk, on_date, COUNT(*) AS rate_rows, COUNT(DISTINCT reduced_cource) AS distinct_rates
FROM days GROUP BY currency_rk, on_date HAVING COUNT(*) >= 2
