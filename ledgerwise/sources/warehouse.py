"""Parquet tables of the detail layer, the marts and the run log.

The warehouse lives under one root folder (shared storage on a cluster):
``<root>/<schema>/<table>``.  Marts are partitioned by their slice keys, so a
refill rewrites only its own slices (dynamic partition overwrite) and readers
prune to the slices they need.  Tables are always read with the declared
schema: an emptied table or slice still reads, with the right columns.

A table that is replaced as a whole is written beside the old one, in its
second folder, and counts as soon as it is complete; a write that fails leaves
the old table as it was.  Replacing again reuses the older folder.

Deleting a slice is a write too: a requested slice that comes out empty is
overwritten with an empty file, so reruns never leave stale rows behind.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise import schemas as S
from ledgerwise.schemas import select_declared
from ledgerwise.sources.checkpoints import checkpoint_folder


# Slices are written again and again. Their amounts are wide decimals, which this codec packs more tightly than Spark's usual one.
SLICE_CODEC = "zstd"


@dataclass(frozen=True)
class TableSpec:
    schema_name: str
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


TURNOVER = TableSpec("dm", "dm_account_turnover_f", S.DM_ACCOUNT_TURNOVER_F, ("on_date",), ("account_rk",))
BALANCE = TableSpec("dm", "dm_account_balance_f", S.DM_ACCOUNT_BALANCE_F, ("on_date",), ("account_rk",))
BALANCE_QUARANTINE = TableSpec(
    "dm", "dm_account_balance_quarantine", S.DM_ACCOUNT_BALANCE_QUARANTINE, ("from_date", "to_date")
)
ACCOUNT_QUARANTINE = TableSpec("ds", "md_account_quarantine", S.MD_ACCOUNT_QUARANTINE)
F101 = TableSpec("dm", "dm_f101_round_f", S.DM_F101_ROUND_F, ("from_date", "to_date"))
F101_V2 = TableSpec("dm", "dm_f101_round_f_v2", S.DM_F101_ROUND_F)
COUNTERPARTIES = TableSpec("dm", "dm_counterparty_sketch", S.DM_COUNTERPARTY_SKETCH, ("on_date",), ("account_rk",))
LOG = TableSpec("logs", "load", S.LOAD_LOG)
BACKFILL_STARTS = TableSpec("logs", "backfill_starts", S.BACKFILL_STARTS)

DETAIL = {
    "ft_posting_f": TableSpec("ds", "ft_posting_f", S.FT_POSTING_F, ("oper_date",)),
    "ft_balance_f": TableSpec("ds", "ft_balance_f", S.FT_BALANCE_F),
    "md_account_d": TableSpec("ds", "md_account_d", S.MD_ACCOUNT_D),
    "md_exchange_rate_d": TableSpec("ds", "md_exchange_rate_d", S.MD_EXCHANGE_RATE_D),
    "md_ledger_account_s": TableSpec("ds", "md_ledger_account_s", S.MD_LEDGER_ACCOUNT_S),
    "md_currency_d": TableSpec("ds", "md_currency_d", S.MD_CURRENCY_D),
}


def _slice_path(key_values: dict) -> str:
    parts = []
    for k, v in key_values.items():
        text = v.isoformat() if isinstance(v, dt.date) else str(v)
        parts.append(f"{k}={text}")
    return "/".join(parts)


class Warehouse:
    """Tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse inside the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_folder(spark).rstrip('/')}/ledgerwise-{label}-{uuid.uuid4().hex}")

    def _folders(self, spec: TableSpec) -> list[str]:
        """The table's two folders, the one that counts first: its last write was completed last."""
        folder = f"{self.root}/{spec.schema_name}/{spec.name}"
        return sorted([folder, f"{folder}.beside"], key=self._completed, reverse=True)

    def _completed(self, folder: str) -> int:
        """When the last complete write of a whole table to a folder ended, in milliseconds; 0 without one."""
        return self._modified(f"{folder}/_SUCCESS")

    def _modified(self, path: str) -> int:
        """When a file or folder last changed, in milliseconds; 0 if there is none."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return files.getFileStatus(found).getModificationTime() if files.exists(found) else 0

    def path(self, spec: TableSpec) -> str:
        """The folder that holds the table's rows now."""
        return self._folders(spec)[0]

    # reading -----------------------------------------------------------------

    def read(self, spec: TableSpec) -> DataFrame:
        """The whole table with its declared schema; no rows if never written."""
        try:
            df = self.spark.read.schema(spec.schema).parquet(self.path(spec))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
            df = self.spark.createDataFrame([], spec.schema)
        return select_declared(df, spec.schema)

    def read_slice(self, spec: TableSpec, **keys) -> DataFrame:
        """Rows of one slice; the partition filter prunes to its folder."""
        df = self.read(spec)
        for k, v in keys.items():
            df = df.where(F.col(k) == F.lit(v))
        return df

    # writing -----------------------------------------------------------------

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the table's rows; the schema stays the declared one.

        Until the new rows are complete, and if writing them fails, readers see the old ones.
        """
        rows = select_declared(df, spec.schema)
        if spec.partition_by:
            rows = rows.hint("rebalance", *spec.partition_by)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        now, beside = self._folders(spec)
        # Slices leave no mark of completion, so any folder that is there may hold rows.
        writer.parquet(beside if self._modified(now) else now)

    def truncate(self, spec: TableSpec) -> None:
        """Remove every row and keep the declared schema."""
        empty = self.spark.createDataFrame([], spec.schema)
        empty.write.mode("overwrite").parquet(self.path(spec))

    def overwrite_slices(self, spec: TableSpec, df: DataFrame, requested: list[dict], present: list[dict] | None = None) -> None:
        """Replace exactly the ``requested`` slices with the rows of ``df``.

        Slices present in ``df`` are replaced by a dynamic partition overwrite;
        requested slices that had rows and have none now are overwritten with an
        empty file.
        ``present`` lists the slices ``df`` has rows for when the caller knows
        them cheaply; otherwise they are read from ``df``.
        """
        keys = list(spec.partition_by)
        rows = select_declared(df, spec.schema)
        # One writer task per slice where possible; adaptive execution splits
        # a heavy slice and merges light ones.
        (
            rows.hint("rebalance", *keys)
            .sortWithinPartitions(*keys, *spec.sort_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", SLICE_CODEC)
            .partitionBy(*keys)
            .parquet(self.path(spec))
        )
        if present is None:
            present = [r.asDict() for r in rows.select(*keys).distinct().collect()]
        have = {tuple(p[k] for k in keys) for p in present}
        emptied = [s for s in requested if tuple(s[k] for k in keys) not in have]
        if not emptied:
            return
        filled = {tuple(r) for r in self.read(spec).select(*keys).distinct().collect()}
        data_schema = T.StructType([f for f in spec.schema.fields if f.name not in keys])
        for slice_keys in emptied:
            if tuple(slice_keys[k] for k in keys) not in filled:
                continue
            target = f"{self.path(spec)}/{_slice_path({k: slice_keys[k] for k in keys})}"
            self.spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(target)
