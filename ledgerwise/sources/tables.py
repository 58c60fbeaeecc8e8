"""Reading the bank's detail tables.

Every table is read with its declared schema, so column order and types never
depend on the files, and an empty or missing slice still has a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.schemas import DETAIL_TABLES, LOAD_LOG, select_declared

# Rows of accounts and days take up to fifty times as much memory as they do in files and shuffles. With Spark's
# usual sizes (the first of each pair) a task gets gigabytes of them.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", "8388608b"),
    "spark.sql.files.maxPartitionBytes": ("134217728b", "33554432b"),
}


# Adaptive execution merges partitions of a shuffle up to the size above but can't divide those of sums and windows.
PARTITIONS_TO_MERGE = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FINER = 10


def limit_tasks(spark: SparkSession) -> None:
    """Let tasks get a few megabytes at a time, unless the session has sizes of its own."""
    for name, (usual, smaller) in TASK_SIZES.items():
        if spark.conf.get(name) == usual:
            spark.conf.set(name, smaller)
    if spark.conf.get(PARTITIONS_TO_MERGE, None) is None:
        spark.conf.set(PARTITIONS_TO_MERGE, str(FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``<source_dir>/<name>.parquet`` in its declared column order and types."""
    limit_tasks(spark)
    schema = DETAIL_TABLES.get(name) or {"load_log": LOAD_LOG}.get(name)
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return select_declared(df, schema) if schema is not None else df


@dataclass(frozen=True)
class BankTables:
    """The detail layer the marts are computed from (lazy DataFrames)."""

    postings: DataFrame
    balances: DataFrame
    accounts: DataFrame
    rates: DataFrame
    chart: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "BankTables":
        return cls(
            postings=read_table(spark, source_dir, "ft_posting_f"),
            balances=read_table(spark, source_dir, "ft_balance_f"),
            accounts=read_table(spark, source_dir, "md_account_d"),
            rates=read_table(spark, source_dir, "md_exchange_rate_d"),
            chart=read_table(spark, source_dir, "md_ledger_account_s"),
        )

    def with_postings(self, postings: DataFrame) -> "BankTables":
        return BankTables(postings, self.balances, self.accounts, self.rates, self.chart)
