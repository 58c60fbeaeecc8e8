-- Ledgers of accounts open in January 2018 that the chart lacks.
SELECT CAST(SUBSTRING(account_number, 1, 5) AS INTEGER) AS ledger_account, COUNT(DISTINCT account_rk) AS accounts
FROM md_account_d
WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
  AND CAST(SUBSTRING(account_number, 1, 5) AS INTEGER) NOT IN (SELECT ledger_account FROM md_ledger_account_s)
GROUP BY 1
