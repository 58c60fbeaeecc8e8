"""A small hand-computed bank: four accounts, one foreign currency, five postings.

All accounts, numbers, rates and amounts are made up for the tests.  The
expected values in the tests were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerwise import schemas as S

A, P = S.ACTIVE, S.PASSIVE
OPEN = dt.date(2050, 12, 31)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def golden_tables() -> dict[str, list[tuple]]:
    return {
        "md_ledger_account_s": [
            (A, 30102, A, "made-up ledger name", d("2017-01-01")),
            (A, 40702, P, "made-up ledger name", d("2017-01-01")),
            (A, 47423, A, "made-up ledger name", d("2017-01-01")),
        ],
        "md_account_d": [
            (1, "30102810000000000001", A, 1, 810, d("2017-01-01"), OPEN),
            (2, "30102840000000000002", A, 2, 840, d("2017-01-01"), OPEN),
            (3, "40702810000000000003", P, 1, 643, d("2017-01-01"), OPEN),
            (4, "47423810000000000004", A, 1, 810, d("2018-01-02"), OPEN),
        ],
        "ft_balance_f": [
            (1, 1, m("1000"), d("2017-12-31")),
            (2, 2, m("10"), d("2017-12-31")),
            (3, 1, m("500"), d("2017-12-31")),
        ],
        "md_exchange_rate_d": [
            (2, m("57.5"), d("2017-12-31"), d("2018-01-01")),
            (2, m("60.00000001"), d("2018-01-02"), d("2018-01-02")),
        ],
        "ft_posting_f": [
            (d("2018-01-01"), 3, 1, m("100"), m("100")),
            (d("2018-01-01"), 1, 3, m("30"), m("30")),
            (d("2018-01-02"), 3, 2, m("90"), m("1.5")),
            (d("2018-01-03"), 2, 4, m("2"), m("120")),
            (d("2018-01-03"), 99, None, m("5"), m("5")),
        ],
        "md_currency_d": [
            (1, "643", "Russian rouble"),
            (2, "840", "US dollar"),
        ],
        "load_log": [],
    }


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as <name>.parquet into a new folder; the folder."""
    folder = tempfile.mkdtemp(prefix="golden-", dir=os.environ.get("TMPDIR", "/tmp"))
    schemas = {**S.DETAIL_TABLES, "load_log": S.LOAD_LOG}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
