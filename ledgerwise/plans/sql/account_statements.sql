-- January postings of each account with its balances before and after their day.
WITH held AS (
    SELECT * FROM ({balance_backfill})
), seed AS (
    SELECT DISTINCT account_rk, balance_out FROM ft_balance_f WHERE on_date = DATE '2017-12-31'
), leg AS (
    SELECT oper_date AS d, 'db' AS side, debet_account_rk AS account_rk, debet_amount AS amount, credit_account_rk AS other FROM ft_posting_f
    UNION ALL
    SELECT oper_date, 'cr', credit_account_rk, credit_amount, debet_account_rk FROM ft_posting_f
), number AS (
    SELECT y.d, y.account_rk, a.account_number
    FROM (SELECT DISTINCT d, account_rk FROM leg) y JOIN md_account_d a
      ON a.account_rk = y.account_rk AND y.d BETWEEN a.data_actual_date AND a.data_actual_end_date
    QUALIFY ROW_NUMBER() OVER (PARTITION BY y.d, y.account_rk ORDER BY a.data_actual_date DESC,
        a.data_actual_end_date DESC, a.account_number DESC, a.currency_rk DESC) = 1
)
SELECT l.account_rk, n.account_number, l.d AS on_date, l.side, CAST(l.amount AS DECIMAL(23,8)) AS amount,
       l.other AS counterparty_rk, o.account_number AS counterparty_number,
       CAST(COALESCE(CASE WHEN l.d = DATE '2018-01-01' THEN s.balance_out ELSE p.balance_out END, 0) AS DECIMAL(23,8)) AS balance_in,
       h.balance_out
FROM leg l
JOIN held h ON h.account_rk = l.account_rk AND h.on_date = l.d
JOIN number n ON n.account_rk = l.account_rk AND n.d = l.d
LEFT JOIN number o ON o.account_rk = l.other AND o.d = l.d
LEFT JOIN held p ON p.account_rk = l.account_rk AND p.on_date = l.d - 1
LEFT JOIN seed s ON s.account_rk = l.account_rk AND l.d = DATE '2018-01-01'
