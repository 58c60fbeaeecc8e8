-- Account versions tagged rub, val or NULL.
SELECT account_rk, currency_code, data_actual_date, data_actual_end_date,
       CASE WHEN currency_code IN (643, 810) THEN 'rub' WHEN currency_code IS NOT NULL THEN 'val' END AS currency_class
FROM md_account_d
