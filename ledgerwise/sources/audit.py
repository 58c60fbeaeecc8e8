"""The run log: one record per load, fill or export step.

Records are appended, never rewritten.  A new record's id continues the log's
sequence: the largest id so far plus its position among the new records.
Times are real UTC instants from an injectable clock, so tests can fix them.
A step is logged after its data is written; if the write fails nothing is
logged and the step is simply rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.schemas import LOAD_LOG, select_declared
from ledgerwise.sources.warehouse import LOG, Warehouse

Clock = Callable[[], dt.datetime]

REPORT_LABEL = "date of report - "


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def report_label(day: dt.date | None) -> str:
    """'date of report - <ISO day>', or just the prefix when there is no day."""
    return REPORT_LABEL + (day.isoformat() if day is not None else "")


@dataclass(frozen=True)
class Step:
    schema_name: str
    table_name: str
    stage_name: str
    start_stage: dt.datetime
    end_stage: dt.datetime | None
    description: str | None


class AuditLog:
    """The ``logs.load`` table of a warehouse."""

    def __init__(self, warehouse: Warehouse, clock: Clock = utc_now):
        self.warehouse = warehouse
        self.clock = clock

    def read(self) -> DataFrame:
        return self.warehouse.read(LOG)

    def append(self, steps: list[Step]) -> None:
        """Append ``steps`` in order with the next ids of the sequence."""
        if not steps:
            return
        spark = self.warehouse.spark
        last = self.read().agg(F.max("id")).first()[0] or 0
        rows = [
            (last + i + 1, s.schema_name, s.table_name, s.stage_name, s.start_stage, s.end_stage, s.description)
            for i, s in enumerate(steps)
        ]
        new = spark.createDataFrame(rows, LOAD_LOG)
        select_declared(new, LOAD_LOG).coalesce(1).write.mode("append").parquet(self.warehouse.path(LOG))

    def seed_from(self, history: DataFrame) -> None:
        """Start the log from an existing history (e.g. another system's log)."""
        self.warehouse.replace(LOG, history)

    def record(self, schema_name: str, table_name: str, stage_name: str, description: str | None = None):
        """Context manager that times a step and logs it when the body succeeds."""
        return _Timed(self, schema_name, table_name, stage_name, description)

    def scan(self) -> DataFrame:
        return with_durations(self.read())

    def completed_days(self, table_name: str, stage_name: str) -> DataFrame:
        """Report days logged as done for a table and stage, with the start of the latest such step."""
        log = self.read().where((F.col("table_name") == table_name) & (F.col("stage_name") == stage_name))
        day = F.try_to_date(F.regexp_extract(F.col("description"), r"(\d{4}-\d{2}-\d{2})$", 1), "yyyy-MM-dd")
        return log.groupBy(day.alias("day")).agg(F.max("start_stage").alias("started")).where(F.col("day").isNotNull())


class _Timed:
    def __init__(self, log: AuditLog, schema_name, table_name, stage_name, description):
        self.log, self.args, self.description = log, (schema_name, table_name, stage_name), description

    def __enter__(self):
        self.start = self.log.clock()
        return self

    def __exit__(self, exc_type, exc, tb):
        if exc_type is None:
            self.log.append([Step(*self.args, self.start, self.log.clock(), self.description)])
        return False


def with_durations(log: DataFrame) -> DataFrame:
    """Each record with ``duration_seconds`` (microsecond precision; NULL while
    a step has no end)."""
    micros = F.unix_micros(F.col("end_stage")) - F.unix_micros(F.col("start_stage"))
    return log.withColumn("duration_seconds", micros.cast("double") / F.lit(1_000_000.0))
