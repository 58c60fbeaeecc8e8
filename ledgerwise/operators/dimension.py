"""Upkeep of the versioned account table from full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, as_date, date_lit, shift_days
from ledgerwise.operators.temporal import END, START

OPEN_END = "2050-12-31"
ATTRIBUTES = ["account_number", "char_type", "currency_rk", "currency_code"]


def compare_accounts(versions: DataFrame, extract: DataFrame) -> DataFrame:
    """One row per account with an open version or an extract row.

    Columns: account_rk, open_versions, extract_rows, new (the extract's
    attributes, NULL if the account vanished), quarantined (more than one of
    either) and changed (the open version doesn't say what the extract says).
    Values compare exactly, and NULL equals NULL.
    """
    attributes = F.struct(*ATTRIBUTES)
    old = versions.where(F.col(END) == date_lit(OPEN_END)).distinct().select("account_rk", attributes.alias("old"))
    new = extract.select("account_rk", *ATTRIBUTES).distinct().select("account_rk", attributes.alias("new"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy("account_rk").agg(
        F.count("old").alias("open_versions"), F.count("new").alias("extract_rows"), F.max("old").alias("old"), F.max("new").alias("new")
    )
    held = (F.col("open_versions") > 1) | (F.col("extract_rows") > 1)
    both = both.withColumn("quarantined", held)
    return both.withColumn("changed", ~held & ~F.col("old").eqNullSafe(F.col("new"))).drop("old")


def updated_accounts(versions: DataFrame, compared: DataFrame, day: DateLike) -> DataFrame:
    """All account versions after an extract as of ``day``; identical rows count once.

    A changed or vanished account's open version ends the day before, and the
    extract's attributes start an open version on ``day``.  A version that was
    itself opened on ``day`` or later is replaced.  Closed versions and those of
    quarantined accounts stay as they are.
    """
    columns = ["account_rk", *ATTRIBUTES, START, END]
    changed = compared.where("changed")
    marks = changed.select(F.col("account_rk").alias("changed_rk"), F.lit(True).alias("closes"))
    closes = F.col("closes").isNotNull() & (F.col(END) == date_lit(OPEN_END))
    last_day = date_lit(shift_days(as_date(day), -1))
    kept = (
        versions.select(columns)
        .distinct()
        .join(marks, F.col("account_rk").eqNullSafe(F.col("changed_rk")), "left")
        .where(~closes | (F.col(START) <= last_day))
        .withColumn(END, F.when(closes, last_day).otherwise(F.col(END)))
    )
    opened = changed.where("new IS NOT NULL").select("account_rk", "new.*", date_lit(day).alias(START), date_lit(OPEN_END).alias(END))
    return kept.select(columns).unionByName(opened)
