"""Which earlier posting each reversal cancels.

Postings that a reversal can cancel pile up like a stack: the latest one not yet
cancelled goes first. Equal postings are counted per day before anything
is ordered. The counts give the height of the stack on every day, and so the place in
it that each posting takes and each reversal clears. A reversal then belongs
to the last posting that took its place, so equal postings are spread over as many
groups as the stack has places, and none of them is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]


def reversal_pairs(postings: DataFrame) -> DataFrame:
    """One row for each reversal: a posting with a negative amount and no positive one.

    It cancels the latest posting of its day or an earlier one that has the same accounts and
    exactly opposite amounts, NULL being equal to NULL, and isn't cancelled yet; ``posted_on`` is that
    posting's day, or NULL if there is none. Earlier reversals choose first.
    """
    least, most = F.least("credit_amount", "debet_amount"), F.greatest("credit_amount", "debet_amount")
    reverses = F.coalesce((least < 0) & (most <= 0), F.lit(False))
    sign = F.when(reverses, -1).otherwise(1)
    amounts = [(F.col(c) * sign).cast("decimal(23,8)").alias(c) for c in KEY[2:]]
    days = postings.select("oper_date", *KEY[:2], *amounts, reverses.alias("reverses")).groupBy(*KEY, "oper_date").agg(
        F.count_if(~F.col("reverses")).alias("posted"), F.count_if("reverses").alias("reversed")
    )
    of_key, by_day = Window.partitionBy(*KEY), Window.partitionBy(*KEY).orderBy("oper_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("any", F.sum("reversed").over(of_key)).where(F.col("any") > 0)
    days = days.withColumn("net", F.sum(F.col("posted") - F.col("reversed")).over(so_far))
    days = days.withColumn("height", F.col("net") - F.least(F.min("net").over(so_far), F.lit(0)))
    days = days.withColumn("below", F.coalesce(F.lag("height").over(by_day), F.lit(0)))
    # Places taken rise from the height of the day before; reversals clear them from the top. A reversal that
    # finds the stack empty gets a place below it, where no posting is.
    top = F.col("below") + F.col("posted")
    taken = F.when(F.col("posted") > 0, F.sequence(F.col("below") + 1, top))
    cleared = F.when(F.col("reversed") > 0, F.sequence(top, top - F.col("reversed") + 1, F.lit(-1)))
    steps = F.array(F.struct(F.lit(0).alias("step"), taken.alias("places")), F.struct(F.lit(1).alias("step"), cleared.alias("places")))
    placed = days.select(*KEY, "oper_date", F.inline(steps)).select(*KEY, "oper_date", "step", F.explode("places").alias("place"))
    before = Window.partitionBy(*KEY, "place").orderBy("oper_date", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    posted_on = F.last(F.when(F.col("step") == 0, F.col("oper_date")), ignorenulls=True).over(before)
    found = placed.withColumn("posted_on", posted_on).where("step = 1")
    back = [(-F.col(c)).cast("decimal(23,8)").alias(c) for c in KEY[2:]]
    return found.select(F.col("oper_date").alias("reversed_on"), *KEY[:2], *back, "posted_on")
