-- Account versions valid on 2018-01-15.
SELECT * FROM md_account_d WHERE DATE '2018-01-15' BETWEEN data_actual_date AND data_actual_end_date
