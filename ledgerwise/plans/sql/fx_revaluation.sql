-- January's foreign-currency balances at each day's rate.
WITH balances AS (
{balance_backfill}
), valued AS (
    SELECT b.*,
           (SELECT COUNT(*) FROM md_exchange_rate_d r WHERE r.currency_rk = b.currency_rk
             AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date) AS n,
           (SELECT r.reduced_cource FROM md_exchange_rate_d r WHERE r.currency_rk = b.currency_rk
             AND b.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
             ORDER BY r.data_actual_date DESC, r.reduced_cource DESC NULLS LAST LIMIT 1) AS rate
    FROM (SELECT DISTINCT currency_rk, on_date FROM balances
          WHERE currency_rk IN (SELECT currency_rk FROM md_exchange_rate_d)) b
), revalued AS (
    SELECT b.on_date, b.account_rk, b.currency_rk, b.balance_out, b.balance_out_rub, v.rate AS reduced_cource,
           CASE WHEN v.n = 0 THEN b.balance_out
                ELSE CAST(b.balance_out * CAST(v.rate AS DECIMAL(14,8)) AS DECIMAL(23,8)) END AS revalued_rub
    FROM balances b JOIN valued v ON v.currency_rk = b.currency_rk AND v.on_date = b.on_date
)
SELECT *, revalued_rub - balance_out_rub AS difference FROM revalued
