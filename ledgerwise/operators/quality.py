"""Data-quality checks on the detail tables.

Each check explains a way dirty input changes the marts: postings that never
reach a balance, days without a usable rate, overlapping versions that
multiply rows, files loaded twice, ledgers missing from the chart, and so on.
All are set operations; none pairs rows within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, date_lit, date_series
from ledgerwise.functions.ledger import currency_class
from ledgerwise.functions.money import to_money
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.report import ledger_versions
from ledgerwise.operators.temporal import END, START, explode_valid_days, overlapping, valid_on
from ledgerwise.operators.turnover import posting_legs
from ledgerwise.schemas import ACTIVE, PASSIVE


def postings_without_account(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs whose account has no version valid on the posting day, per
    (oper_date, side, account): the number of legs and their total.

    Legs are summed before the anti-join, so a hot account costs one row per
    day and side.
    """
    legs = (
        posting_legs(postings)
        .where(F.col("account_rk").isNotNull())
        .groupBy("oper_date", "side", "account_rk")
        .agg(F.count(F.lit(1)).alias("legs"), to_money(F.sum("amount")).alias("amount"))
    )
    v = bounded_broadcast(
        accounts.select(F.col("account_rk").alias("v_account_rk"), F.col(START).alias("v_from"), F.col(END).alias("v_to"))
    )
    day = F.col("oper_date")
    cond = (F.col("account_rk") == F.col("v_account_rk")) & (F.col("v_from") <= day) & (F.col("v_to") >= day)
    return legs.join(v, cond, "left_anti").select("oper_date", "side", "account_rk", "legs", "amount")


def missing_rate_days(rates: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """(currency, day) of ``[start, end]`` without a usable rate: 'no rate' when
    no version covers the day, 'null rate' when every covering version is NULL.

    Versions are exploded to their days inside the range and counted per
    (currency, day); the currency calendar is generated per currency.
    """
    coverage = (
        explode_valid_days(rates, start, end)
        .select("currency_rk", "on_date", "reduced_cource")
        .groupBy("currency_rk", "on_date")
        .agg(F.count("reduced_cource").alias("usable"))
    )
    calendar = rates.select("currency_rk").distinct().select(
        "currency_rk", F.explode(date_series(date_lit(start), date_lit(end))).alias("on_date")
    )
    joined = calendar.join(coverage, ["currency_rk", "on_date"], "left")
    reason = F.when(F.col("usable").isNull(), F.lit("no rate")).when(F.col("usable") == 0, F.lit("null rate"))
    return joined.select("currency_rk", "on_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def overlapping_account_versions(accounts: DataFrame) -> DataFrame:
    """Accounts with two versions sharing a day, with the earliest such day.

    Sorting each account's non-empty versions by start, a version overlaps an
    earlier one exactly when it starts on or before the latest end seen so
    far; the earliest shared day is the earliest such start.
    """
    by_start = Window.partitionBy("account_rk").orderBy(START, END).rowsBetween(Window.unboundedPreceding, -1)
    nonempty = accounts.where(F.col(END) >= F.col(START))
    flagged = nonempty.withColumn("prev_end", F.max(END).over(by_start))
    overlaps = (
        flagged.where(F.col("prev_end") >= F.col(START))
        .groupBy("account_rk")
        .agg(F.min(START).alias("first_overlap_day"))
    )
    counts = accounts.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("version_rows"),
        F.count_distinct(F.struct(*accounts.columns)).alias("distinct_versions"),
    )
    return counts.join(overlaps, "account_rk").select("account_rk", "version_rows", "distinct_versions", "first_overlap_day")


def overlapping_rate_versions(rates: DataFrame) -> DataFrame:
    """(currency, day) covered by two or more rate rows, with the number of rows
    and of distinct non-NULL rates among them."""
    days = rates.where(F.col(END) >= F.col(START)).select(
        "currency_rk", F.explode(date_series(F.col(START), F.col(END))).alias("on_date"), "reduced_cource"
    )
    return (
        days.groupBy("currency_rk", "on_date")
        .agg(F.count(F.lit(1)).alias("rate_rows"), F.count_distinct("reduced_cource").alias("distinct_rates"))
        .where(F.col("rate_rows") >= 2)
    )


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Postings present more than once with all five values equal (NULL = NULL)."""
    keys = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]
    return postings.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def unmapped_ledgers(accounts: DataFrame, chart: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Ledger numbers of accounts open in the period that the chart lacks."""
    c = bounded_broadcast(chart.select("ledger_account").distinct())
    return (
        ledger_versions(accounts, start, end)
        .join(c, "ledger_account", "left_anti")
        .groupBy("ledger_account")
        .agg(F.count_distinct("account_rk").alias("accounts"))
    )


def accounts_without_seed(accounts: DataFrame, balances: DataFrame, first_day: DateLike, seed_day: DateLike) -> DataFrame:
    """Accounts valid on ``first_day`` with no balance row dated ``seed_day``."""
    seeded = balances.where(F.col("on_date") == date_lit(seed_day)).select("account_rk").distinct()
    return (
        valid_on(accounts, first_day)
        .join(seeded, "account_rk", "left_anti")
        .select("account_rk", "char_type", "currency_code")
        .distinct()
    )


def balance_currency_mismatch(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance rows whose currency differs from the account version valid on
    the balance's day."""
    v = accounts.select(
        F.col("account_rk").alias("v_account_rk"),
        F.col("currency_rk").alias("account_currency_rk"),
        F.col(START).alias("v_from"),
        F.col(END).alias("v_to"),
    )
    day = F.col("on_date")
    cond = (F.col("account_rk") == F.col("v_account_rk")) & (F.col("v_from") <= day) & (F.col("v_to") >= day)
    return (
        balances.join(bounded_broadcast(v), cond)
        .where(F.col("currency_rk") != F.col("account_currency_rk"))
        .select("account_rk", "on_date", F.col("currency_rk").alias("balance_currency_rk"), "account_currency_rk")
        .distinct()
    )


def char_type_anomalies(accounts: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Versions open in the period whose type letter is not exactly the
    Cyrillic active or passive letter (NULL included); nothing is trimmed."""
    ok = F.col("char_type").isin(ACTIVE, PASSIVE)
    return (
        overlapping(accounts, start, end)
        .where(ok.isNull() | ~ok)
        .select("account_rk", "char_type", START, END)
        .distinct()
    )


def accounts_valid_on(accounts: DataFrame, day: DateLike) -> DataFrame:
    """The dimension as of ``day``: every version valid then, repeats kept."""
    return valid_on(accounts, day)


def currency_class_split(accounts: DataFrame) -> DataFrame:
    """Every version tagged 'rub', 'val' or NULL (unknown code)."""
    return accounts.select("account_rk", "currency_code", START, END, currency_class(F.col("currency_code")).alias("currency_class"))


def balance_reconciliation(
    accounts: DataFrame,
    opening: DataFrame,
    turnover: DataFrame,
    balances: DataFrame,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Closing balance against opening plus signed turnover, for simple accounts.

    Simple accounts have exactly one distinct version, valid on every day of
    ``[start, end]``, with an exact active or passive letter, and a balance
    row on ``end`` in ``balances`` (so they were not quarantined).
    ``opening`` holds the seed rows of the day before ``start``; a missing or
    NULL opening counts as 0, as do NULL turnovers.  ``difference`` is 0 when
    the roll-forward is consistent.
    """
    versions = accounts.distinct().groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(START).alias("v_from"),
        F.max(END).alias("v_to"),
        F.max("char_type").alias("char_type"),
    )
    simple = versions.where(
        (F.col("n") == 1)
        & (F.col("v_from") <= date_lit(start))
        & (F.col("v_to") >= date_lit(end))
        & F.col("char_type").isin(ACTIVE, PASSIVE)
    ).select("account_rk", "char_type")
    seed = opening.select("account_rk", "balance_out").distinct().groupBy("account_rk").agg(F.max("balance_out").alias("opening"))
    turns = (
        turnover.where((F.col("on_date") >= date_lit(start)) & (F.col("on_date") <= date_lit(end)))
        .groupBy("account_rk")
        .agg(
            to_money(F.sum(F.coalesce(F.col("debet_amount"), F.lit(0)))).alias("debit_total"),
            to_money(F.sum(F.coalesce(F.col("credit_amount"), F.lit(0)))).alias("credit_total"),
        )
    )
    closing = balances.where(F.col("on_date") == date_lit(end)).select("account_rk", F.col("balance_out").alias("closing"))
    rows = simple.join(closing, "account_rk").join(seed, "account_rk", "left").join(turns, "account_rk", "left")
    o = F.coalesce(F.col("opening"), F.lit(0).cast("decimal(23,8)"))
    d = F.coalesce(F.col("debit_total"), F.lit(0).cast("decimal(23,8)"))
    c = F.coalesce(F.col("credit_total"), F.lit(0).cast("decimal(23,8)"))
    expected = F.when(F.col("char_type") == F.lit(ACTIVE), o + d - c).otherwise(o - d + c)
    return rows.select(
        "account_rk",
        "char_type",
        to_money(o).alias("opening"),
        to_money(d).alias("debit_total"),
        to_money(c).alias("credit_total"),
        "closing",
        to_money(F.col("closing") - expected).alias("difference"),
    )
