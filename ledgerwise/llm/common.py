"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.sources.checkpoints import checkpoint_folder

BROADCAST_IDS = 1_000_000
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
USUAL_LIMIT = "67108864b"
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let Python workers get a few megabytes of texts at a time, unless the session has a limit of its own."""
    if spark.conf.get(BATCH_LIMIT) == USUAL_LIMIT:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the session's checkpoint folder, so lost executors replay nothing before it."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def small_enough(df: DataFrame, rows: int) -> DataFrame:
    """`df` marked for broadcast if it has at most `rows` rows; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of `docs` whose key is not in `ids`; rows with a null key stay."""
    gone = checkpointed(ids.select(F.col(ids.columns[0]).alias(key)).distinct())
    return docs.join(small_enough(gone, BROADCAST_IDS), key, "left_anti").select(docs.columns)


class Memo(dict):
    """Results by string, computed when first asked for and forgotten when they fill their space."""

    def __init__(self, compute: Callable, max_chars: int = 12_000_000, entry_chars: int = 60):
        super().__init__()
        self.compute, self.max_chars, self.entry_chars, self.held = compute, max_chars, entry_chars, 0

    def __missing__(self, key: str):
        self.held += len(key) + self.entry_chars
        if self.held > self.max_chars:
            self.clear()
            self.held = len(key) + self.entry_chars
        value = self[key] = self.compute(key)
        return value
