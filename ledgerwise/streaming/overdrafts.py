"""Overdraft alerts from a stream of postings.

Every batch is first summed by day and account, then the balances of the
accounts it touches are rolled again from their daily sums. What differs from the alerts
told so far is written as the batch's own part of the alert log: alerts are raised, changed,
or withdrawn when back-dated postings disprove them. A batch replayed after a failure
replaces its earlier part, so no alert is told twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwise import schemas as S
from ledgerwise.functions.dates import DateLike, date_lit
from ledgerwise.functions.money import to_money
from ledgerwise.operators.intervals import changes, with_opening
from ledgerwise.operators.turnover import day_account_sides, postings_between
from ledgerwise.sources.checkpoints import checkpoint_folder
from ledgerwise.sources.warehouse import TableSpec, Warehouse
from ledgerwise.streaming.turnover import as_one_batch

MOVED = TableSpec("ds", "streamed_turnover", S.STREAMED_TURNOVER, ("batch_id",), ("account_rk",))
ALERTS = TableSpec("dm", "overdraft_alerts", S.OVERDRAFT_ALERTS, ("batch_id",), ("account_rk",))
VALUES = ["currency_rk", "previous_balance", "balance_out"]


def overdrafts(accounts: DataFrame, turnover: DataFrame, balances: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Days of ``[start, end]`` on which an account's balance falls below zero.

    ``balances`` holds the rows of the day before ``start``. Accounts with two different rows there, or with two
    versions valid on a day, are left out.
    """
    seed = balances.where(F.col("on_date") == F.date_sub(date_lit(start), 1)).distinct().withColumn("balance_out_rub", F.lit(None).cast(S.MONEY))
    doubled = seed.groupBy("account_rk").count().where("count > 1")
    no_rubles = [F.lit(None).cast(S.MONEY).alias(f"{side}_amount_rub") for side in ("debet", "credit")]
    ranges = changes(accounts, turnover.select("*", *no_rubles), seed, start, end)
    fallen = with_opening(ranges, seed, start).where("NOT ambiguous AND balance_out < 0 AND balance_in >= 0")
    return fallen.join(doubled, "account_rk", "left_anti").select(
        "account_rk", F.col("from_date").alias("on_date"), "currency_rk", F.col("balance_in").alias("previous_balance"), "balance_out"
    )


def _summed(moved: DataFrame, *keys: str) -> DataFrame:
    return moved.groupBy(*keys).agg(*[to_money(F.sum(c)).alias(c) for c in ("credit_amount", "debet_amount")])


class OverdraftStream:
    """Keeps overdraft alerts of ``[start, end]`` true to the postings seen, in any order."""

    def __init__(self, warehouse: Warehouse, accounts: DataFrame, balances: DataFrame, start: DateLike, end: DateLike):
        self.warehouse, self.accounts, self.balances, self.start, self.end = warehouse, accounts, balances, start, end
        checkpoint_folder(warehouse.spark)

    def alerts(self, before_batch: int | None = None) -> DataFrame:
        """The alerts that hold after all batches, or after those before ``before_batch``."""
        log = self.warehouse.read(ALERTS)
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        latest = log.groupBy("account_rk", "on_date").agg(F.max(F.struct("batch_id", "status", *VALUES)).alias("latest"))
        return latest.where("latest.status != 'withdrawn'").select("account_rk", "on_date", *(f"latest.{c}" for c in VALUES))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch has the same rows again, so no slice is ever left to be emptied.
        part = [{"batch_id": batch_id}]
        sides = day_account_sides(postings_between(batch, self.start, self.end)).where(F.col("account_rk").isNotNull())
        self.warehouse.overwrite_slices(MOVED, sides.withColumn("batch_id", F.lit(batch_id).cast("long")), part, part)
        moved = self.warehouse.read(MOVED).where(F.col("batch_id") <= batch_id)
        touched = moved.where(F.col("batch_id") == batch_id).select("account_rk").distinct().checkpoint()

        def of_touched(rows: DataFrame) -> DataFrame:
            return rows.join(touched, "account_rk", "left_semi")

        turnover = _summed(of_touched(moved), "on_date", "account_rk")
        now = overdrafts(of_touched(self.accounts), turnover, of_touched(self.balances), self.start, self.end)
        now = now.select("account_rk", "on_date", F.struct(*VALUES).alias("now"))
        told = of_touched(self.alerts(batch_id)).select("account_rk", "on_date", F.struct(*VALUES).alias("told"))
        status = F.when(F.col("told").isNull(), "raised").when(F.col("now").isNull(), "withdrawn").otherwise("changed")
        news = now.join(told, ["account_rk", "on_date"], "full").where(~F.col("now").eqNullSafe(F.col("told")))
        news = news.select("account_rk", "on_date", F.coalesce("now", "told").alias("alert"), status.alias("status"))
        news = news.select("account_rk", "on_date", "alert.*", "status", F.lit(batch_id).cast("long").alias("batch_id"))
        self.warehouse.overwrite_slices(ALERTS, news.checkpoint(), part, part)

    def merge_batches(self) -> None:
        """Add up the daily sums of earlier batches, so that new ones read fewer rows. Call it while the stream is stopped."""
        self.warehouse.replace(MOVED, _summed(as_one_batch(self.warehouse.read(MOVED)), "batch_id", "on_date", "account_rk"))

    def start_query(self, postings: DataFrame, processing_time: str | None = None) -> StreamingQuery:
        """Start watching; without ``processing_time`` the query ends once it has read what is there."""
        trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
        writer = postings.writeStream.foreachBatch(self.process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.warehouse.root}/_progress/overdraft_alerts").start()
