-- Accounts with two version rows sharing a day.
WITH v AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_rk) AS rn FROM md_account_d
), pairs AS (
    SELECT a.account_rk, GREATEST(a.data_actual_date, b.data_actual_date) AS shared_from
    FROM v a JOIN v b ON a.account_rk = b.account_rk AND a.rn < b.rn
    WHERE GREATEST(a.data_actual_date, b.data_actual_date) <= LEAST(a.data_actual_end_date, b.data_actual_end_date)
), counts AS (
    SELECT account_rk, COUNT(*) AS version_rows,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM md_account_d d WHERE d.account_rk = m.account_rk)) AS distinct_versions
    FROM md_account_d m GROUP BY account_rk
)
SELECT c.account_rk, c.version_rows, c.distinct_versions, MIN(p.shared_from) AS first_overlap_day
FROM counts c JOIN pairs p ON p.account_rk = c.account_rk
GROUP BY c.account_rk, c.version_rows, c.distinct_versions
