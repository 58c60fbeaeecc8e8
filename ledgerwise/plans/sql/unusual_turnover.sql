-- Account days whose turnover is more than five median distances from the account's median, in logarithms.
WITH leg AS (
    SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS amount FROM ft_posting_f
    UNION ALL
    SELECT oper_date, debet_account_rk, debet_amount FROM ft_posting_f
), day AS (
    SELECT on_date, account_rk, CAST(SUM(amount) AS DECIMAL(23,8)) AS turnover, LN(CAST(SUM(amount) AS DOUBLE)) AS size
    FROM leg WHERE account_rk IS NOT NULL GROUP BY on_date, account_rk HAVING SUM(amount) > 0
), usual AS (
    SELECT account_rk, MEDIAN(size) AS usual FROM day GROUP BY account_rk
), spread AS (
    SELECT account_rk, MEDIAN(ABS(size - usual)) AS spread FROM day JOIN usual USING (account_rk) GROUP BY account_rk
)
SELECT on_date, account_rk, turnover, EXP(usual) AS usual_turnover, CASE WHEN spread > 0 THEN (size - usual) / spread END AS score
FROM day JOIN usual USING (account_rk) JOIN spread USING (account_rk)
WHERE ABS(size - usual) > 5 * spread
