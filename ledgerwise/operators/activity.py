"""How an account usually behaves: its daily turnover and its counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.money import to_money, zero_if_null

# Sketches of 2^14 registers are off by less than one percent, and exact for small numbers.
SKETCH_BITS = 14


def unusual_turnover(sides: DataFrame, distance: float = 5.0) -> DataFrame:
    """Days on which an account's turnover is far from its own median.

    ``sides`` holds credit and debit totals by day and account. Logarithms are compared, so ten times
    more is as far as ten times less, and the account's median distance is the yardstick, so neither its
    size nor a few wild days matter. ``score`` is NULL for accounts whose usual days are all
    equal, where any other day is unusual. NULL accounts and days without turnover don't count.
    """
    account = Window.partitionBy("account_rk")
    turnover = to_money(zero_if_null(F.col("credit_amount")) + zero_if_null(F.col("debet_amount"))).alias("turnover")
    days = sides.where(F.col("account_rk").isNotNull()).select("on_date", "account_rk", turnover).where("turnover > 0")
    days = days.withColumn("size", F.log(F.col("turnover").cast("double")))
    days = days.withColumn("usual", F.median("size").over(account)).withColumn("off", F.col("size") - F.col("usual"))
    days = days.withColumn("spread", F.median(F.abs("off")).over(account)).where(F.abs("off") > distance * F.col("spread"))
    score = F.when(F.col("spread") > 0, F.col("off") / F.col("spread"))
    return days.select("on_date", "account_rk", "turnover", F.exp("usual").alias("usual_turnover"), score.alias("score"))


def counterparty_sketches(postings: DataFrame) -> DataFrame:
    """(on_date, account_rk, counterparties): a sketch of the accounts that each account dealt with on a day."""
    pairs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("other")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("other")),
    )
    # A NULL account makes the comparison NULL, which drops the posting too.
    met = postings.where("credit_account_rk != debet_account_rk").select(F.col("oper_date").alias("on_date"), F.inline(pairs))
    return met.groupBy("on_date", "account_rk").agg(F.hll_sketch_agg("other", F.lit(SKETCH_BITS)).alias("counterparties"))


def counterparty_counts(sketches: DataFrame) -> DataFrame:
    """Different counterparties of each account in each month, and from the first month to that one.

    Merges daily sketches; postings aren't read again.
    """
    months = sketches.groupBy(F.trunc("on_date", "month").alias("month"), "account_rk").agg(F.hll_union_agg("counterparties").alias("met"))
    to_date = Window.partitionBy("account_rk").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "month",
        "account_rk",
        F.hll_sketch_estimate("met").alias("counterparties"),
        F.hll_sketch_estimate(F.hll_union_agg("met").over(to_date)).alias("counterparties_to_date"),
    )
