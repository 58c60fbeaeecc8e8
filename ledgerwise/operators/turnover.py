"""Daily account turnover from double-entry postings.

A posting credits one account and debits another, each with its own amount.
The plan scans postings once, unpivots each into its two legs, and sums per
(day, account) before any lookup: the partial (map-side) aggregate collapses
hot accounts such as a correspondent account that takes a large share of all
legs, so no task ever sees more than one row per (day, account) from a map
partition.  Only the aggregated rows meet the account and rate dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, date_lit
from ledgerwise.functions.money import convert_to_rub, rate_factor, to_money
from ledgerwise.operators.joins import bounded_broadcast, fits_broadcast
from ledgerwise.operators.temporal import END, START, overlapping

CREDIT = "cr"
DEBIT = "db"

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]


def postings_between(postings: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    """Postings dated in ``[start, end]``; an open bound is not filtered."""
    out = postings
    if start is not None:
        out = out.where(F.col("oper_date") >= date_lit(start))
    if end is not None:
        out = out.where(F.col("oper_date") <= date_lit(end))
    return out


def posting_legs(postings: DataFrame) -> DataFrame:
    """Each posting as two legs: (oper_date, side, account_rk, amount).

    One scan; the legs are produced by a generator, not by a union of two scans.
    """
    legs = F.array(
        F.struct(F.lit(CREDIT).alias("side"), F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").alias("amount")),
        F.struct(F.lit(DEBIT).alias("side"), F.col("debet_account_rk").alias("account_rk"), F.col("debet_amount").alias("amount")),
    )
    return postings.select("oper_date", F.inline(legs))


def side_totals(postings: DataFrame) -> DataFrame:
    """Total per (oper_date, side, account_rk); a NULL account is its own group."""
    return (
        posting_legs(postings)
        .groupBy("oper_date", "side", "account_rk")
        .agg(to_money(F.sum("amount")).alias("day_total"))
    )


def day_account_sides(postings: DataFrame) -> DataFrame:
    """Credit and debit totals per (day, account) on one row, unconverted.

    A side with no posting, or only NULL amounts, is NULL rather than 0.  Legs
    with a NULL account collapse into one row per day whose account and both
    totals are NULL.
    """
    legs = posting_legs(postings)
    known = F.col("account_rk").isNotNull()
    return legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk").agg(
        to_money(F.sum(F.when(known & (F.col("side") == CREDIT), F.col("amount")))).alias("credit_amount"),
        to_money(F.sum(F.when(known & (F.col("side") == DEBIT), F.col("amount")))).alias("debet_amount"),
    )


def _version_side(accounts: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    dim = accounts if start is None or end is None else overlapping(accounts, start, end)
    return dim.select(
        F.col("account_rk").alias("v_account_rk"),
        F.col("currency_rk").alias("v_currency_rk"),
        F.col(START).alias("v_from"),
        F.col(END).alias("v_to"),
    )


def _rate_side(rates: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    dim = rates if start is None or end is None else overlapping(rates, start, end)
    return dim.select(
        F.col("currency_rk").alias("r_currency_rk"),
        F.col("reduced_cource").alias("r_rate"),
        F.col(START).alias("r_from"),
        F.col(END).alias("r_to"),
    )


def attach_rate(
    keyed: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    day_col: str = "on_date",
) -> DataFrame:
    """Left point-in-time lookups: the account version valid on the row's day,
    then its currency's rate valid on that day.

    Adds ``v_currency_rk`` and ``r_rate`` (NULL when nothing matches).  Both
    dimensions are cut to versions overlapping ``[start, end]`` when given, and
    broadcast only when their size is proven small.
    """
    v = bounded_broadcast(_version_side(accounts, start, end))
    r = bounded_broadcast(_rate_side(rates, start, end))
    day = F.col(day_col)
    with_version = keyed.join(
        v, (F.col("account_rk") == F.col("v_account_rk")) & (F.col("v_from") <= day) & (F.col("v_to") >= day), "left"
    )
    return with_version.join(
        r, (F.col("v_currency_rk") == F.col("r_currency_rk")) & (F.col("r_from") <= day) & (F.col("r_to") >= day), "left"
    )


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Turnover per account for every posting day in ``[start, end]``.

    Each day uses the account versions and rates valid on that day.  The side
    totals are converted to rubles by the rate of the account version's
    currency; no version, no rate or a NULL rate means factor 1.  Rows are
    distinct: overlapping versions or rates with different values give several
    rows for one account and day.
    """
    sides = day_account_sides(postings_between(postings, start, end))
    looked_up = attach_rate(sides, accounts, rates, start, end)
    return looked_up.select(
        "on_date",
        "account_rk",
        "credit_amount",
        convert_to_rub(F.col("credit_amount"), F.col("r_rate")).alias("credit_amount_rub"),
        "debet_amount",
        convert_to_rub(F.col("debet_amount"), F.col("r_rate")).alias("debet_amount_rub"),
    ).distinct()


def account_rate_on_day(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Conversion factor of each account on each day it has postings.

    The (day, account) pairs are made distinct before the lookups, so a hot
    account costs one row per day.
    """
    legs = posting_legs(postings).where(F.col("account_rk").isNotNull())
    pairs = legs.select(F.col("oper_date").alias("on_date"), "account_rk").distinct()
    looked_up = attach_rate(pairs, accounts, rates)
    return looked_up.select(
        "on_date",
        "account_rk",
        F.col("v_currency_rk").alias("currency_rk"),
        F.col("r_rate").alias("reduced_cource"),
        rate_factor(F.col("r_rate")).alias("factor"),
    ).distinct()


def posting_account_lookup(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every leg of every posting with the account versions valid on its day.

    A leg with no valid version (or a NULL account) keeps one row with NULL
    version attributes; overlapping or repeated versions multiply legs.

    When the versions fit a broadcast, legs are joined where they are read.
    Otherwise versions are first resolved once per distinct (day, account)
    pair, and legs are joined on the pair, which spreads a busy account's legs
    over one key per day.
    """
    legs = posting_legs(postings)
    versions = accounts.select(
        F.col("account_rk").alias("v_account_rk"),
        F.col("currency_rk").alias("v_currency_rk"),
        F.col("currency_code").alias("v_currency_code"),
        F.col("char_type").alias("v_char_type"),
        F.col(START).alias("v_from"),
        F.col(END).alias("v_to"),
    )

    def valid(account: str, day: str):
        return (F.col(account) == F.col("v_account_rk")) & (F.col("v_from") <= F.col(day)) & (F.col("v_to") >= F.col(day))

    if fits_broadcast(versions):
        joined = legs.join(F.broadcast(versions), valid("account_rk", "oper_date"), "left")
    else:
        pairs = legs.where(F.col("account_rk").isNotNull()).select(
            F.col("oper_date").alias("p_date"), F.col("account_rk").alias("p_account_rk")
        ).distinct()
        joined = legs.join(
            pairs.join(versions, valid("p_account_rk", "p_date")),
            (F.col("oper_date") == F.col("p_date")) & (F.col("account_rk") == F.col("p_account_rk")),
            "left",
        )
    return joined.select(
        "oper_date",
        "side",
        "account_rk",
        "amount",
        F.col("v_currency_rk").alias("currency_rk"),
        F.col("v_currency_code").alias("currency_code"),
        F.col("v_char_type").alias("char_type"),
    )
