-- Versions open in January 2018 whose type letter is not exactly А or П.
SELECT DISTINCT account_rk, char_type, data_actual_date, data_actual_end_date
FROM md_account_d
WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
  AND (char_type IS NULL OR char_type NOT IN ('А', 'П'))
