-- Opening balances valued in rubles at the 2017-12-31 rate.
WITH seed_rate AS (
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
)
SELECT * FROM opening
