-- Balance rows whose currency differs from the account version's.
SELECT DISTINCT b.account_rk, b.on_date, b.currency_rk AS balance_currency_rk, a.currency_rk AS account_currency_rk
FROM ft_balance_f b JOIN md_account_d a
  ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.currency_rk <> a.currency_rk
