-- Accounts valid on 2018-01-01 without a balance row dated 2017-12-31.
SELECT DISTINCT account_rk, char_type, currency_code
FROM md_account_d a
WHERE DATE '2018-01-01' BETWEEN data_actual_date AND data_actual_end_date
  AND NOT EXISTS (SELECT 1 FROM ft_balance_f b WHERE b.account_rk = a.account_rk AND b.on_date = DATE '2017-12-31')
