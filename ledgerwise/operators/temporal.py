"""Point-in-time access to type-2 (versioned) dimensions.

A version is valid from ``data_actual_date`` through ``data_actual_end_date``,
both ends included.  Lookups are equi-joins on the business key with the
interval test as a residual condition; the dimension is first cut down to the
versions that can matter for the dates at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, date_lit, date_series
from ledgerwise.operators.joins import bounded_broadcast

START = "data_actual_date"
END = "data_actual_end_date"


def valid_on(dim: DataFrame, day: DateLike) -> DataFrame:
    """Versions whose validity interval contains ``day``."""
    d = date_lit(day)
    return dim.where((F.col(START) <= d) & (F.col(END) >= d))


def overlapping(dim: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Versions valid on at least one day of ``[start, end]``."""
    return dim.where((F.col(START) <= date_lit(end)) & (F.col(END) >= date_lit(start)))


def clipped(dim: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Versions valid in ``[start, end]``, with ``first_day`` and ``last_day`` of their validity in it.

    A version that ends before it starts is valid on no day.
    """
    usable = overlapping(dim, start, end).where(F.col(START) <= F.col(END))
    return usable.withColumn("first_day", F.greatest(F.col(START), date_lit(start))).withColumn(
        "last_day", F.least(F.col(END), date_lit(end))
    )


def explode_valid_days(dim: DataFrame, start: DateLike, end: DateLike, day_col: str = "on_date") -> DataFrame:
    """One row per version and day of ``[start, end]`` on which it is valid.

    Intervals are clipped to the range first, so an open-ended version costs at
    most the range's length in rows.
    """
    days = F.explode(date_series(F.col("first_day"), F.col("last_day")))
    return clipped(dim, start, end).withColumn(day_col, days).drop("first_day", "last_day")


def latest_valid(rows: DataFrame, dim: DataFrame, key: str, day: str, *order: str) -> DataFrame:
    """(key, day, version): for each distinct key and day of ``rows``, the one version that counts.

    Of several versions valid on the day it is the one that started last, then
    the highest by the columns ``order``, NULL ranking lowest.  ``version`` has
    the start and these columns.  Keys without a valid version have no row.
    """
    versions = dim.select(F.col(key).alias("version_key"), F.col(END).alias("version_end"), F.struct(START, *order).alias("version"))
    valid = (F.col(f"version.{START}") <= F.col(day)) & (F.col("version_end") >= F.col(day))
    wanted = rows.select(key, day).distinct()
    found = wanted.join(bounded_broadcast(versions), (F.col(key) == F.col("version_key")) & valid)
    return found.groupBy(key, day).agg(F.max("version").alias("version"))
