-- Form 101 rows, then one total per ledger group and one per chapter.
WITH report AS (
    SELECT from_date, to_date, chapter, characteristic, CAST(LEFT(CAST(ledger_account AS VARCHAR), 3) AS INTEGER) AS ledger_group, ledger_account,
           COLUMNS('^(balance|turn)_')
    FROM (
{form_101}
    )
), by_group AS (
    SELECT from_date, to_date, 'group' AS level, chapter, characteristic, ledger_group, CAST(NULL AS INTEGER) AS ledger_account,
           CAST(SUM(COLUMNS('^(balance|turn)_')) AS DECIMAL(23,8))
    FROM report GROUP BY from_date, to_date, chapter, characteristic, ledger_group
), by_chapter AS (
    SELECT from_date, to_date, 'chapter' AS level, chapter, characteristic, CAST(NULL AS INTEGER) AS ledger_group, CAST(NULL AS INTEGER) AS ledger_account,
           CAST(SUM(COLUMNS('^(balance|turn)_')) AS DECIMAL(23,8))
    FROM report GROUP BY from_date, to_date, chapter, characteristic
)
SELECT from_date, to_date, 'ledger' AS level, chapter, characteristic, ledger_group, ledger_account, COLUMNS('^(balance|turn)_') FROM report
UNION ALL SELECT * FROM by_group
UNION ALL SELECT * FROM by_chapter
