-- Form 101 for January, February and March 2018 from one quarter backfill.
WITH RECURSIVE cr AS (
    SELECT oper_date, credit_account_rk AS account_rk, SUM(credit_amount) AS amount
    FROM ft_posting_f WHERE credit_account_rk IS NOT NULL GROUP BY oper_date, credit_account_rk
), db AS (
    SELECT oper_date, debet_account_rk AS account_rk, SUM(debet_amount) AS amount
    FROM ft_posting_f WHERE debet_account_rk IS NOT NULL GROUP BY oper_date, debet_account_rk
), sides AS (
    SELECT COALESCE(cr.oper_date, db.oper_date) AS on_date,
           COALESCE(cr.account_rk, db.account_rk) AS account_rk,
           CAST(cr.amount AS DECIMAL(23,8)) AS credit_amount,
           CAST(db.amount AS DECIMAL(23,8)) AS debet_amount
    FROM cr FULL OUTER JOIN db ON cr.oper_date = db.oper_date AND cr.account_rk = db.account_rk
    UNION ALL
    SELECT DISTINCT oper_date, NULL, NULL, NULL FROM ft_posting_f
    WHERE credit_account_rk IS NULL OR debet_account_rk IS NULL
), turnover AS (
    SELECT DISTINCT s.on_date, s.account_rk,
           s.credit_amount,
           CAST(s.credit_amount * CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS credit_amount_rub,
           s.debet_amount,
           CAST(s.debet_amount * CAST(COALESCE(r.reduced_cource, 1) AS DECIMAL(14,8)) AS DECIMAL(23,8)) AS debet_amount_rub
    FROM sides s
    LEFT JOIN md_account_d a
      ON a.account_rk = s.account_rk AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
    LEFT JOIN md_exchange_rate_d r
      ON r.currency_rk = a.currency_rk AND s.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
), seed_rate AS (
    SELECT currency_rk, reduced_cource FROM (
        SELECT currency_rk, reduced_cource,
               ROW_NUMBER() OVER (PARTITION BY currency_rk
                                  ORDER BY data_actual_date DESC, reduced_cource DESC NULLS LAST) AS rn
        FROM md_exchange_rate_d
        WHERE DATE '2017-12-31' BETWEEN data_actual_date AND data_actual_end_date
    ) WHERE rn = 1
), opening AS (
    SELECT b.account_rk, b.currency_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS balance_out, b.on_date,
           CASE WHEN r.currency_rk IS NULL THEN CAST(b.balance_out AS DECIMAL(23,8))
                ELSE CAST(b.balance_out * r.reduced_cource AS DECIMAL(23,8)) END AS balance_out_rub
    FROM ft_balance_f b LEFT JOIN seed_rate r ON r.currency_rk = b.currency_rk
), acc AS (
    SELECT DISTINCT * FROM md_account_d
), cal AS (
    SELECT CAST(g AS DATE) AS on_date
    FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-03-31', INTERVAL 1 DAY) t(g)
), vday AS (
    SELECT a.account_rk, a.currency_rk, a.char_type, c.on_date
    FROM acc a JOIN cal c ON c.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
), vkeys AS (
    SELECT DISTINCT account_rk, on_date FROM vday
), seed AS (
    SELECT DISTINCT * FROM opening WHERE on_date = DATE '2017-12-31'
), bturn AS (
    SELECT DISTINCT * FROM turnover
    WHERE account_rk IS NOT NULL AND on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), held AS (
    SELECT account_rk FROM vday GROUP BY account_rk, on_date HAVING COUNT(*) > 1
    UNION
    SELECT t.account_rk FROM bturn t JOIN vkeys v ON v.account_rk = t.account_rk AND v.on_date = t.on_date
    GROUP BY t.account_rk, t.on_date HAVING COUNT(*) > 1
    UNION
    SELECT s.account_rk FROM seed s JOIN vkeys v ON v.account_rk = s.account_rk AND v.on_date = DATE '2018-01-01'
    GROUP BY s.account_rk HAVING COUNT(*) > 1
), step AS (
    SELECT v.account_rk, v.currency_rk, v.char_type, v.on_date,
           t.debet_amount, t.credit_amount, t.debet_amount_rub, t.credit_amount_rub
    FROM vday v LEFT JOIN bturn t ON t.account_rk = v.account_rk AND t.on_date = v.on_date
    WHERE v.account_rk NOT IN (SELECT account_rk FROM held)
    UNION ALL
    SELECT NULL, NULL, NULL, on_date, NULL, NULL, NULL, NULL FROM cal
), bal(account_rk, currency_rk, on_date, balance_out, balance_out_rub) AS (
    SELECT s.account_rk, s.currency_rk, s.on_date,
           CAST(CASE s.char_type WHEN 'А' THEN COALESCE(p.balance_out, 0) + COALESCE(s.debet_amount, 0) - COALESCE(s.credit_amount, 0)
                         WHEN 'П' THEN COALESCE(p.balance_out, 0) - COALESCE(s.debet_amount, 0) + COALESCE(s.credit_amount, 0) END AS DECIMAL(23,8)),
           CAST(CASE s.char_type WHEN 'А' THEN COALESCE(p.balance_out_rub, 0) + COALESCE(s.debet_amount_rub, 0) - COALESCE(s.credit_amount_rub, 0)
                         WHEN 'П' THEN COALESCE(p.balance_out_rub, 0) - COALESCE(s.debet_amount_rub, 0) + COALESCE(s.credit_amount_rub, 0) END AS DECIMAL(23,8))
    FROM step s LEFT JOIN seed p ON p.account_rk = s.account_rk
    WHERE s.on_date = DATE '2018-01-01'
    UNION ALL
    SELECT s.account_rk, s.currency_rk, s.on_date,
           CAST(CASE s.char_type WHEN 'А' THEN COALESCE(p.balance_out, 0) + COALESCE(s.debet_amount, 0) - COALESCE(s.credit_amount, 0)
                         WHEN 'П' THEN COALESCE(p.balance_out, 0) - COALESCE(s.debet_amount, 0) + COALESCE(s.credit_amount, 0) END AS DECIMAL(23,8)),
           CAST(CASE s.char_type WHEN 'А' THEN COALESCE(p.balance_out_rub, 0) + COALESCE(s.debet_amount_rub, 0) - COALESCE(s.credit_amount_rub, 0)
                         WHEN 'П' THEN COALESCE(p.balance_out_rub, 0) - COALESCE(s.debet_amount_rub, 0) + COALESCE(s.credit_amount_rub, 0) END AS DECIMAL(23,8))
    FROM (SELECT DISTINCT on_date FROM bal) cur
    JOIN step s ON s.on_date = cur.on_date + 1
    LEFT JOIN bal p ON p.account_rk = s.account_rk
), backfill AS (
    SELECT account_rk, currency_rk, balance_out, on_date, balance_out_rub FROM bal WHERE account_rk IS NOT NULL
),
balances AS (SELECT * FROM opening UNION ALL SELECT * FROM backfill)
SELECT * FROM (WITH per AS (
    SELECT account_rk, CAST(SUBSTRING(account_number, 1, 5) AS INTEGER) AS ledger_account,
           CASE WHEN currency_code IN (643, 810) THEN 'rub' WHEN currency_code IS NOT NULL THEN 'val' END AS cls
    FROM md_account_d
    WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
), nled AS (
    SELECT ledger_account, COUNT(*) AS ledger_rows FROM md_ledger_account_s GROUP BY ledger_account
),
op AS (
    SELECT p.ledger_account, p.cls, o.balance_out_rub AS v
    FROM per p JOIN balances o ON o.account_rk = p.account_rk WHERE o.on_date = DATE '2017-12-31'
),
tu AS (
    SELECT p.ledger_account, p.cls, t.debet_amount_rub AS deb, t.credit_amount_rub AS cre
    FROM per p JOIN turnover t ON t.account_rk = p.account_rk
    WHERE t.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
),
cl AS (
    SELECT p.ledger_account, p.cls, b.balance_out_rub AS v
    FROM per p JOIN balances b ON b.account_rk = p.account_rk WHERE b.on_date = DATE '2018-01-31'
),
a_op AS (
    SELECT ledger_account, SUM(v) FILTER (WHERE cls = 'rub') AS rub, SUM(v) FILTER (WHERE cls = 'val') AS val,
           SUM(v) AS total, COUNT(*) FILTER (WHERE cls IS NOT NULL) AS classed
    FROM op GROUP BY ledger_account
),
a_tu AS (
    SELECT ledger_account,
           SUM(deb) FILTER (WHERE cls = 'rub') AS deb_rub, SUM(deb) FILTER (WHERE cls = 'val') AS deb_val, SUM(deb) AS deb_total,
           SUM(cre) FILTER (WHERE cls = 'rub') AS cre_rub, SUM(cre) FILTER (WHERE cls = 'val') AS cre_val, SUM(cre) AS cre_total
    FROM tu GROUP BY ledger_account
),
a_cl AS (
    SELECT ledger_account, SUM(v) FILTER (WHERE cls = 'rub') AS rub, SUM(v) FILTER (WHERE cls = 'val') AS val, SUM(v) AS total
    FROM cl GROUP BY ledger_account
)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, s.chapter, s.ledger_account, s.characteristic,
       CAST(CAST(a_op.rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_in_rub, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_rub,
       CAST(CAST(a_op.val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_in_val, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_val,
       CAST(CAST(a_op.total AS DECIMAL(23,8)) * s.same_rows AS DECIMAL(23,8)) AS balance_in_total, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_total,
       CAST(CAST(a_tu.deb_rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_rub, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_rub,
       CAST(CAST(a_tu.deb_val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_val, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_val,
       CAST(CAST(a_tu.deb_total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_total, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_total,
       CAST(CAST(a_tu.cre_rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_rub, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_rub,
       CAST(CAST(a_tu.cre_val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_val, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_val,
       CAST(CAST(a_tu.cre_total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_total, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_total,
       CAST(CAST(a_cl.rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_rub, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_rub,
       CAST(CAST(a_cl.val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_val, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_val,
       CAST(CAST(a_cl.total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_total, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_total
FROM (SELECT chapter, ledger_account, characteristic, COUNT(*) AS same_rows
      FROM md_ledger_account_s GROUP BY chapter, ledger_account, characteristic) s
JOIN nled n ON n.ledger_account = s.ledger_account
JOIN a_op ON a_op.ledger_account = s.ledger_account
LEFT JOIN a_tu ON a_tu.ledger_account = s.ledger_account
LEFT JOIN a_cl ON a_cl.ledger_account = s.ledger_account)
UNION ALL
SELECT * FROM (WITH per AS (
    SELECT account_rk, CAST(SUBSTRING(account_number, 1, 5) AS INTEGER) AS ledger_account,
           CASE WHEN currency_code IN (643, 810) THEN 'rub' WHEN currency_code IS NOT NULL THEN 'val' END AS cls
    FROM md_account_d
    WHERE data_actual_date <= DATE '2018-02-28' AND data_actual_end_date >= DATE '2018-02-01'
), nled AS (
    SELECT ledger_account, COUNT(*) AS ledger_rows FROM md_ledger_account_s GROUP BY ledger_account
),
op AS (
    SELECT p.ledger_account, p.cls, o.balance_out_rub AS v
    FROM per p JOIN balances o ON o.account_rk = p.account_rk WHERE o.on_date = DATE '2018-01-31'
),
tu AS (
    SELECT p.ledger_account, p.cls, t.debet_amount_rub AS deb, t.credit_amount_rub AS cre
    FROM per p JOIN turnover t ON t.account_rk = p.account_rk
    WHERE t.on_date BETWEEN DATE '2018-02-01' AND DATE '2018-02-28'
),
cl AS (
    SELECT p.ledger_account, p.cls, b.balance_out_rub AS v
    FROM per p JOIN balances b ON b.account_rk = p.account_rk WHERE b.on_date = DATE '2018-02-28'
),
a_op AS (
    SELECT ledger_account, SUM(v) FILTER (WHERE cls = 'rub') AS rub, SUM(v) FILTER (WHERE cls = 'val') AS val,
           SUM(v) AS total, COUNT(*) FILTER (WHERE cls IS NOT NULL) AS classed
    FROM op GROUP BY ledger_account
),
a_tu AS (
    SELECT ledger_account,
           SUM(deb) FILTER (WHERE cls = 'rub') AS deb_rub, SUM(deb) FILTER (WHERE cls = 'val') AS deb_val, SUM(deb) AS deb_total,
           SUM(cre) FILTER (WHERE cls = 'rub') AS cre_rub, SUM(cre) FILTER (WHERE cls = 'val') AS cre_val, SUM(cre) AS cre_total
    FROM tu GROUP BY ledger_account
),
a_cl AS (
    SELECT ledger_account, SUM(v) FILTER (WHERE cls = 'rub') AS rub, SUM(v) FILTER (WHERE cls = 'val') AS val, SUM(v) AS total
    FROM cl GROUP BY ledger_account
)
SELECT DATE '2018-02-01' AS from_date, DATE '2018-02-28' AS to_date, s.chapter, s.ledger_account, s.characteristic,
       CAST(CAST(a_op.rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_in_rub, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_rub,
       CAST(CAST(a_op.val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_in_val, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_val,
       CAST(CAST(a_op.total AS DECIMAL(23,8)) * s.same_rows AS DECIMAL(23,8)) AS balance_in_total, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_total,
       CAST(CAST(a_tu.deb_rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_rub, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_rub,
       CAST(CAST(a_tu.deb_val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_val, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_val,
       CAST(CAST(a_tu.deb_total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_total, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_total,
       CAST(CAST(a_tu.cre_rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_rub, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_rub,
       CAST(CAST(a_tu.cre_val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_val, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_val,
       CAST(CAST(a_tu.cre_total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_total, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_total,
       CAST(CAST(a_cl.rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_rub, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_rub,
       CAST(CAST(a_cl.val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_val, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_val,
       CAST(CAST(a_cl.total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_total, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_total
FROM (SELECT chapter, ledger_account, characteristic, COUNT(*) AS same_rows
      FROM md_ledger_account_s GROUP BY chapter, ledger_account, characteristic) s
JOIN nled n ON n.ledger_account = s.ledger_account
JOIN a_op ON a_op.ledger_account = s.ledger_account
LEFT JOIN a_tu ON a_tu.ledger_account = s.ledger_account
LEFT JOIN a_cl ON a_cl.ledger_account = s.ledger_account)
UNION ALL
SELECT * FROM (WITH per AS (
    SELECT account_rk, CAST(SUBSTRING(account_number, 1, 5) AS INTEGER) AS ledger_account,
           CASE WHEN currency_code IN (643, 810) THEN 'rub' WHEN currency_code IS NOT NULL THEN 'val' END AS cls
    FROM md_account_d
    WHERE data_actual_date <= DATE '2018-03-31' AND data_actual_end_date >= DATE '2018-03-01'
), nled AS (
    SELECT ledger_account, COUNT(*) AS ledger_rows FROM md_ledger_account_s GROUP BY ledger_account
),
op AS (
    SELECT p.ledger_account, p.cls, o.balance_out_rub AS v
    FROM per p JOIN balances o ON o.account_rk = p.account_rk WHERE o.on_date = DATE '2018-02-28'
),
tu AS (
    SELECT p.ledger_account, p.cls, t.debet_amount_rub AS deb, t.credit_amount_rub AS cre
    FROM per p JOIN turnover t ON t.account_rk = p.account_rk
    WHERE t.on_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31'
),
cl AS (
    SELECT p.ledger_account, p.cls, b.balance_out_rub AS v
    FROM per p JOIN balances b ON b.account_rk = p.account_rk WHERE b.on_date = DATE '2018-03-31'
),
a_op AS (
    SELECT ledger_account, SUM(v) FILTER (WHERE cls = 'rub') AS rub, SUM(v) FILTER (WHERE cls = 'val') AS val,
           SUM(v) AS total, COUNT(*) FILTER (WHERE cls IS NOT NULL) AS classed
    FROM op GROUP BY ledger_account
),
a_tu AS (
    SELECT ledger_account,
           SUM(deb) FILTER (WHERE cls = 'rub') AS deb_rub, SUM(deb) FILTER (WHERE cls = 'val') AS deb_val, SUM(deb) AS deb_total,
           SUM(cre) FILTER (WHERE cls = 'rub') AS cre_rub, SUM(cre) FILTER (WHERE cls = 'val') AS cre_val, SUM(cre) AS cre_total
    FROM tu GROUP BY ledger_account
),
a_cl AS (
    SELECT ledger_account, SUM(v) FILTER (WHERE cls = 'rub') AS rub, SUM(v) FILTER (WHERE cls = 'val') AS val, SUM(v) AS total
    FROM cl GROUP BY ledger_account
)
SELECT DATE '2018-03-01' AS from_date, DATE '2018-03-31' AS to_date, s.chapter, s.ledger_account, s.characteristic,
       CAST(CAST(a_op.rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_in_rub, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_rub,
       CAST(CAST(a_op.val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_in_val, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_val,
       CAST(CAST(a_op.total AS DECIMAL(23,8)) * s.same_rows AS DECIMAL(23,8)) AS balance_in_total, CAST(NULL AS DECIMAL(23,8)) AS r_balance_in_total,
       CAST(CAST(a_tu.deb_rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_rub, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_rub,
       CAST(CAST(a_tu.deb_val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_val, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_val,
       CAST(CAST(a_tu.deb_total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_deb_total, CAST(NULL AS DECIMAL(23,8)) AS r_turn_deb_total,
       CAST(CAST(a_tu.cre_rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_rub, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_rub,
       CAST(CAST(a_tu.cre_val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_val, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_val,
       CAST(CAST(a_tu.cre_total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS turn_cre_total, CAST(NULL AS DECIMAL(23,8)) AS r_turn_cre_total,
       CAST(CAST(a_cl.rub AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_rub, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_rub,
       CAST(CAST(a_cl.val AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_val, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_val,
       CAST(CAST(a_cl.total AS DECIMAL(23,8)) * n.ledger_rows AS DECIMAL(23,8)) AS balance_out_total, CAST(NULL AS DECIMAL(23,8)) AS r_balance_out_total
FROM (SELECT chapter, ledger_account, characteristic, COUNT(*) AS same_rows
      FROM md_ledger_account_s GROUP BY chapter, ledger_account, characteristic) s
JOIN nled n ON n.ledger_account = s.ledger_account
JOIN a_op ON a_op.ledger_account = s.ledger_account
LEFT JOIN a_tu ON a_tu.ledger_account = s.ledger_account
LEFT JOIN a_cl ON a_cl.ledger_account = s.ledger_account)
