"""Account balances as from-to ranges, one row for each change.

A balance changes only on days with turnover or where a version starts, so the
daily roll-forward is worked out on those days alone: a quarter of an idle
account is one row instead of ninety. Listing the days of all ranges gives
the daily balances, with the same rules for seeds, gaps and type letters.

Versions, turnover and seeds are stacked and clustered by account once; every
window below runs in that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, date_lit, date_series
from ledgerwise.functions.money import to_money, type_sign, zero_if_null
from ledgerwise.operators.temporal import END, START, clipped

INTERVAL_COLUMNS = ["account_rk", "from_date", "to_date", "currency_rk", "balance_out", "balance_out_rub"]
VERSION, SEED, TURN = 0, 1, 2


def _stacked(accounts: DataFrame, turnover: DataFrame, seed: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct input rows by account and day: versions on their first day in the range, seeds on ``start``."""
    versions = clipped(accounts, start, end).select(
        "account_rk",
        F.col("first_day").alias("day"),
        F.lit(VERSION).alias("kind"),
        F.struct("last_day", "first_day", "char_type", "currency_rk", "account_number", "currency_code", START, END).alias("version"),
    )
    turns = turnover.where(F.col("on_date").between(date_lit(start), date_lit(end)) & F.col("account_rk").isNotNull()).select(
        "account_rk",
        F.col("on_date").alias("day"),
        F.lit(TURN).alias("kind"),
        F.struct("debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub").alias("turn"),
    )
    seeds = seed.select(
        "account_rk", date_lit(start).alias("day"), F.lit(SEED).alias("kind"), F.struct("currency_rk", "balance_out", "balance_out_rub").alias("seed")
    )
    rows = versions.unionByName(turns, allowMissingColumns=True).unionByName(seeds, allowMissingColumns=True)
    return rows.repartition("account_rk").dropDuplicates()


def changes(accounts: DataFrame, turnover: DataFrame, seed: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Balances from each day on which an account has turnover or a version starts, to the day before the next.

    ``seed`` holds the balance rows of the day before ``start``. ``ambiguous`` marks accounts
    for which some valid day has two versions, turnover rows or seeds; their balances mean nothing.
    """
    by_account = Window.partitionBy("account_rk")
    so_far = by_account.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_account.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    rows = _stacked(accounts, turnover, seed, start, end).select(
        "account_rk",
        "day",
        "kind",
        "turn",
        "seed",
        F.last("version", ignorenulls=True).over(so_far).alias("version"),
        F.max("version.last_day").over(earlier).alias("reach"),
        F.count("*").over(Window.partitionBy("account_rk", "day", "kind")).alias("rows"),
    )
    doubled = F.when(F.col("kind") == VERSION, F.coalesce(F.col("day") <= F.col("reach"), F.lit(False))).otherwise(F.col("rows") > 1)
    valid = rows.where(F.col("day") <= F.col("version.last_day")).withColumn("doubled", doubled)
    points = valid.groupBy("account_rk", "day").agg(
        F.max("doubled").alias("doubled"), F.max("version").alias("version"), F.max("turn").alias("turn"), F.max("seed").alias("seed")
    )
    in_order = by_account.orderBy("day")
    sign, before = type_sign(F.col("version.char_type")), F.lag(F.struct("day", "version")).over(in_order)
    points = points.select("*", sign.alias("sign"), before.alias("before"), F.lead("day").over(in_order).alias("next_day"))
    follows = (F.col("before.version.last_day") >= F.date_sub("day", 1)) & type_sign(F.col("before.version.char_type")).isNotNull()
    island = F.sum(F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    points = points.withColumn("island", island).withColumn("ambiguous", F.max("doubled").over(by_account))
    rolled = Window.partitionBy("account_rk", "island").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def balance(name: str, debit: str, credit: str):
        change = zero_if_null(F.col(f"seed.{name}")) + F.col("sign") * (zero_if_null(F.col(f"turn.{debit}")) - zero_if_null(F.col(f"turn.{credit}")))
        return to_money(F.when(F.col("sign").isNotNull(), F.sum(to_money(change)).over(rolled))).alias(name)

    return points.select(
        "account_rk",
        F.col("day").alias("from_date"),
        F.least("version.last_day", F.date_sub("next_day", 1)).alias("to_date"),
        F.col("version.currency_rk").alias("currency_rk"),
        balance("balance_out", "debet_amount", "credit_amount"),
        balance("balance_out_rub", "debet_amount_rub", "credit_amount_rub"),
        "ambiguous",
    )


def with_opening(ranges: DataFrame, seed: DataFrame, start: DateLike) -> DataFrame:
    """The ranges of ``changes`` with ``balance_in``: the balance of the day before each begins.

    On ``start`` that is the seed; a day without a balance counts as 0.
    """
    day_before = F.date_sub(date_lit(start), 1)
    seeds = seed.select("account_rk", day_before.alias("from_date"), day_before.alias("to_date"), "balance_out")
    last = F.lag(F.struct("to_date", "balance_out")).over(Window.partitionBy("account_rk").orderBy("from_date"))
    rows = ranges.unionByName(seeds, allowMissingColumns=True).withColumn("last", last)
    held = F.when(F.col("last.to_date") == F.date_sub("from_date", 1), F.col("last.balance_out"))
    return rows.withColumn("balance_in", zero_if_null(held)).drop("last").where(F.col("from_date") >= date_lit(start))


def balance_intervals(accounts: DataFrame, turnover: DataFrame, seed: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The longest ranges of days of ``[start, end]`` on which an account's currency and balances stay the same.

    Ambiguous accounts (see ``changes``) are left out.
    """
    rows = changes(accounts, turnover, seed, start, end).where(~F.col("ambiguous"))
    in_order = Window.partitionBy("account_rk").orderBy("from_date")
    values = F.struct("currency_rk", "balance_out", "balance_out_rub")
    rows = rows.select("*", values.alias("held"), F.lag(F.struct(F.date_add("to_date", 1).alias("next"), values.alias("held"))).over(in_order).alias("last"))
    same = (F.col("last.next") == F.col("from_date")) & F.col("last.held").eqNullSafe(F.col("held"))
    run = F.sum(F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = rows.withColumn("run", run).groupBy("account_rk", "run").agg(
        F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"), F.first("held").alias("held")
    )
    return runs.select("account_rk", "from_date", "to_date", "held.*")


def daily_balances(intervals: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One row for each day of each range within ``[start, end]``, as the balance mart keeps them."""
    first, last = F.greatest("from_date", date_lit(start)), F.least("to_date", date_lit(end))
    days = F.explode(date_series(first, last)).alias("on_date")
    return intervals.where(first <= last).select("account_rk", "currency_rk", "balance_out", days, "balance_out_rub")
