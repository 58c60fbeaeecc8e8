"""Relational database exchange through Spark's JDBC source.

``write_table`` replaces a database table with a frame's rows (no index
column is added); ``read_query`` reads the result of a query back, optionally
split over a numeric column so several tasks read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.schemas import select_declared


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df``."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    schema=None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Rows of ``query``; with ``partition_column`` and ``bounds`` the read is
    split into ``partitions`` ranges read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is not None and bounds is not None:
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    else:
        reader = reader.option("query", query)
    df = reader.load()
    return select_declared(df, schema) if schema is not None else df
