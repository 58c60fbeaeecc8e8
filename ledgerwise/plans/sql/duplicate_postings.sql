-- Postings present more than once with identical values.
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, COUNT(*) AS copies
FROM ft_posting_f
GROUP BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
HAVING COUNT(*) > 1
