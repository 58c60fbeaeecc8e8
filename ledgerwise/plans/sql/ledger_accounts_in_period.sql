-- Chart rows with the account versions of their ledger open in January 2018.
SELECT l.chapter, l.ledger_account, l.characteristic, a.account_rk, a.account_number, a.currency_code,
       a.data_actual_date, a.data_actual_end_date
FROM md_ledger_account_s l
JOIN md_account_d a ON CAST(SUBSTRING(a.account_number, 1, 5) AS INTEGER) = l.ledger_account
WHERE a.data_actual_date <= DATE '2018-01-31' AND a.data_actual_end_date >= DATE '2018-01-01'
