"""Account balances: the opening seed, one-day roll-forward and the backfill.

The backfill replaces a day-by-day loop (each day reading the one before) with
one plan.  Every input row is keyed by (account, day) and the whole plan is
clustered by account once; deduplication, per-day counts, quarantine flags and
the running balance are all computed inside that one partitioning:

1. account versions clipped to the range, turnover rows of the range and the
   seed rows (attached to the first day) are stacked, hash-partitioned by
   account, and identical rows dropped; only then, inside each partition, does a
   version become one row per valid day;
2. one aggregate per (account, day) counts versions, turnovers and seeds;
3. an account with two versions, two turnovers or two seeds on a day it is
   valid is quarantined (left out of every day);
4. consecutive days with a known type letter form islands (a calendar gap or an
   unknown letter breaks them, so the next day restarts from 0); the balance is
   the seed plus a running sum of signed turnover within the island.

Rows per account are bounded by the number of days, so no group is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, as_date, date_lit, date_series
from ledgerwise.functions.money import signed_balance, times_rate, to_money, type_sign, zero_if_null
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.temporal import END, START, clipped, valid_on

BALANCE_COLUMNS = ["account_rk", "currency_rk", "balance_out", "on_date", "balance_out_rub"]


def seed_rates(rates: DataFrame, on_date: DateLike) -> DataFrame:
    """One rate per currency valid on ``on_date``: the latest start wins, then
    the highest rate, a NULL rate ranking below any value."""
    best = F.max(
        F.struct(
            F.col(START).alias("start"),
            F.col("reduced_cource").isNotNull().alias("has_rate"),
            F.col("reduced_cource").alias("rate"),
        )
    )
    return (
        valid_on(rates, on_date)
        .groupBy(F.col("currency_rk").alias("s_currency_rk"))
        .agg(best.alias("best"))
        .select("s_currency_rk", F.col("best.rate").alias("s_rate"))
    )


def opening_balance(balances: DataFrame, rates: DataFrame, rate_date: DateLike) -> DataFrame:
    """Opening balances valued in rubles at the rate of ``rate_date``.

    Every balance row is kept, repeats included.  No rate version for the row's
    currency means factor 1; a matching version whose rate is NULL gives a NULL
    ruble balance.
    """
    r = bounded_broadcast(seed_rates(rates, rate_date))
    joined = balances.join(r, F.col("currency_rk") == F.col("s_currency_rk"), "left")
    rub = F.when(F.col("s_currency_rk").isNull(), to_money(F.col("balance_out"))).otherwise(
        times_rate(F.col("balance_out"), F.col("s_rate"))
    )
    return joined.select(
        "account_rk", "currency_rk", to_money(F.col("balance_out")).alias("balance_out"), "on_date", rub.alias("balance_out_rub")
    )


def roll_forward(accounts: DataFrame, previous: DataFrame, turnover: DataFrame, day: DateLike) -> DataFrame:
    """Balances of every account version valid on ``day``, from the previous
    day's balance rows and the day's turnover rows.

    Repeated versions, balances or turnovers multiply rows, one output row per
    combination; an account not valid on ``day`` gets no row.
    """
    v = valid_on(accounts, day).select("account_rk", "currency_rk", "char_type")
    p = previous.select(
        F.col("account_rk").alias("p_account_rk"),
        F.col("balance_out").alias("p_balance"),
        F.col("balance_out_rub").alias("p_balance_rub"),
    )
    t = turnover.where(F.col("on_date") == date_lit(day)).select(
        F.col("account_rk").alias("t_account_rk"),
        "credit_amount",
        "credit_amount_rub",
        "debet_amount",
        "debet_amount_rub",
    )
    rows = v.join(p, F.col("account_rk") == F.col("p_account_rk"), "left").join(
        t, F.col("account_rk") == F.col("t_account_rk"), "left"
    )
    return rows.select(
        "account_rk",
        "currency_rk",
        signed_balance(F.col("char_type"), F.col("p_balance"), F.col("debet_amount"), F.col("credit_amount")).alias("balance_out"),
        date_lit(day).alias("on_date"),
        signed_balance(
            F.col("char_type"), F.col("p_balance_rub"), F.col("debet_amount_rub"), F.col("credit_amount_rub")
        ).alias("balance_out_rub"),
    )


# A task sums up to this many rows of accounts and days.
ACCOUNT_DAYS_PER_TASK = 250_000

_VERSION_COLS = ["account_number", "char_type", "currency_rk", "currency_code", START, END]


def daily_inputs(
    accounts: DataFrame,
    turnover: DataFrame,
    seed: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Per (account, day) of ``[start, end]`` on which a version is valid: the
    numbers of distinct versions, turnover rows and seed rows, and their values.

    ``seed`` holds the balance rows of the day before ``start``.  The result is
    hash-partitioned by account, which every later step reuses.
    """
    s_day = date_lit(start)
    null = F.lit(None)

    def stack(kind: str, **cols):
        names = [
            "v_number", "v_type", "v_currency", "v_code", "v_from", "v_to",
            "t_deb", "t_cre", "t_deb_rub", "t_cre_rub",
            "s_currency", "s_bal", "s_bal_rub",
        ]
        return [F.lit(kind).alias("kind")] + [cols.get(n, null).alias(n) for n in names]

    versions = clipped(accounts, start, end).select(
        "account_rk",
        "first_day",
        "last_day",
        *stack(
            "v",
            v_number=F.col("account_number"),
            v_type=F.col("char_type"),
            v_currency=F.col("currency_rk"),
            v_code=F.col("currency_code"),
            v_from=F.col(START),
            v_to=F.col(END),
        ),
    )
    turns = turnover.where(
        (F.col("on_date") >= s_day) & (F.col("on_date") <= date_lit(end)) & F.col("account_rk").isNotNull()
    ).select(
        "account_rk",
        F.col("on_date").alias("first_day"),
        F.col("on_date").alias("last_day"),
        *stack(
            "t",
            t_deb=F.col("debet_amount"),
            t_cre=F.col("credit_amount"),
            t_deb_rub=F.col("debet_amount_rub"),
            t_cre_rub=F.col("credit_amount_rub"),
        ),
    )
    seeds = seed.select(
        "account_rk",
        s_day.alias("first_day"),
        s_day.alias("last_day"),
        *stack("s", s_currency=F.col("currency_rk"), s_bal=F.col("balance_out"), s_bal_rub=F.col("balance_out_rub")),
    )
    # A stated number of partitions keeps adaptive execution from merging them by
    # their size before the days multiply their rows; it follows the number of these.
    days = (as_date(end) - as_date(start)).days + 1
    least = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(least, -(-accounts.count() * days // ACCOUNT_DAYS_PER_TASK))
    stacked = versions.unionByName(turns).unionByName(seeds).repartition(partitions, "account_rk").dropDuplicates()
    by_day = stacked.withColumn("on_date", F.explode(date_series(F.col("first_day"), F.col("last_day"))))

    def n(kind):
        return F.count(F.when(F.col("kind") == kind, F.lit(1)))

    grouped = by_day.groupBy("account_rk", "on_date").agg(
        n("v").alias("versions"),
        n("t").alias("turnovers"),
        n("s").alias("seeds"),
        F.max("v_currency").alias("currency_rk"),
        F.max("v_type").alias("char_type"),
        F.max("t_deb").alias("debet_amount"),
        F.max("t_cre").alias("credit_amount"),
        F.max("t_deb_rub").alias("debet_amount_rub"),
        F.max("t_cre_rub").alias("credit_amount_rub"),
        F.max("s_bal").alias("seed_balance"),
        F.max("s_bal_rub").alias("seed_balance_rub"),
    )
    return grouped.where(F.col("versions") > 0)


def _duplicated(daily: DataFrame):
    return (F.col("versions") > 1) | (F.col("turnovers") > 1) | (F.col("seeds") > 1)


def quarantine(daily: DataFrame) -> DataFrame:
    """Accounts that would get two rows on some day, with the first such day."""
    return (
        daily.where(_duplicated(daily))
        .groupBy("account_rk")
        .agg(
            F.min("on_date").alias("first_day"),
            F.max("versions").alias("max_versions"),
            F.max("turnovers").alias("max_turnovers"),
            F.max("seeds").alias("seed_rows"),
        )
    )


def flag_and_roll(daily: DataFrame, start: DateLike, exclude: DataFrame | None = None) -> DataFrame:
    """Balances from ``daily_inputs`` for every account, with quarantine flags.

    Adds ``duplicated`` (this day has two versions, turnovers or seeds) and
    ``bad`` (1 when any day of the account is duplicated); the balance is
    the seed plus a running sum of signed turnover per island.  All windows
    partition by account, so the plan shuffles once, in ``daily_inputs``.
    Accounts listed in ``exclude`` (a frame with ``account_rk``) are dropped,
    for a run that resumes part way through a range whose quarantine was
    decided over the whole range.
    """
    by_account = Window.partitionBy("account_rk")
    by_day = by_account.orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sign = type_sign(F.col("char_type"))
    known = sign.isNotNull()

    rows = daily.withColumn("duplicated", _duplicated(daily)).withColumn(
        "bad", F.max(F.col("duplicated").cast("int")).over(by_account)
    )
    if exclude is not None:
        rows = rows.join(exclude.select("account_rk").distinct(), "account_rk", "left_anti")

    rows = rows.withColumn(
        "island",
        F.when(
            known,
            F.datediff(F.col("on_date"), date_lit(start)) - F.sum(known.cast("int")).over(by_day),
        ),
    )
    is_first = F.col("on_date") == date_lit(start)
    seed_bal = F.when(is_first, zero_if_null(F.col("seed_balance"))).otherwise(F.lit(0))
    seed_rub = F.when(is_first, zero_if_null(F.col("seed_balance_rub"))).otherwise(F.lit(0))
    delta = seed_bal + sign * (zero_if_null(F.col("debet_amount")) - zero_if_null(F.col("credit_amount")))
    delta_rub = seed_rub + sign * (zero_if_null(F.col("debet_amount_rub")) - zero_if_null(F.col("credit_amount_rub")))
    island = Window.partitionBy("account_rk", "island").orderBy("on_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.select(
        "account_rk",
        "currency_rk",
        to_money(F.when(known, F.sum(to_money(delta)).over(island))).alias("balance_out"),
        "on_date",
        to_money(F.when(known, F.sum(to_money(delta_rub)).over(island))).alias("balance_out_rub"),
        "duplicated",
        "bad",
        "versions",
        "turnovers",
        "seeds",
    )


def kept_balances(flagged: DataFrame) -> DataFrame:
    """The balance rows of accounts that are not quarantined."""
    return flagged.where(F.col("bad") == 0).select(*BALANCE_COLUMNS)


def quarantine_of(flagged: DataFrame) -> DataFrame:
    """Quarantined accounts from ``flag_and_roll`` output, as ``quarantine`` gives them."""
    return quarantine(flagged.where(F.col("duplicated")))


def running_balances(daily: DataFrame, start: DateLike, exclude: DataFrame | None = None) -> DataFrame:
    """Balances from ``daily_inputs``: seed plus running signed turnover per
    island, for accounts that are not quarantined (see ``flag_and_roll``)."""
    return kept_balances(flag_and_roll(daily, start, exclude))


def backfill(
    accounts: DataFrame,
    turnover: DataFrame,
    seed: DataFrame,
    start: DateLike,
    end: DateLike,
) -> tuple[DataFrame, DataFrame]:
    """Daily balances for ``[start, end]`` and the quarantined accounts.

    ``seed`` holds the balance rows of the day before ``start``.  Identical rows
    in versions, seed and turnover count once.
    """
    daily = daily_inputs(accounts, turnover, seed, start, end)
    return running_balances(daily, start), quarantine(daily)
