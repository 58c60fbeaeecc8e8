"""Full account extracts applied to the versioned account table, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerwise.plans.jobs import LedgerJobs
from ledgerwise.schemas import MD_ACCOUNT_D
from ledgerwise.sources.warehouse import ACCOUNT_QUARANTINE, DETAIL, Warehouse

OPEN, START, DAY = dt.date(2050, 12, 31), dt.date(2017, 5, 1), dt.date(2018, 2, 1)
LAST = dt.date(2018, 1, 31)


def row(account, kind="А", start=START, end=OPEN):
    return (account, f"4070281000000000{account:04d}", kind, 1, None, start, end)


def test_extract_closes_opens_and_quarantines(spark):
    warehouse = Warehouse.fresh(spark, "account-updates")
    jobs = LedgerJobs(warehouse, None)
    closed = row(1, "П", dt.date(2016, 1, 1), dt.date(2016, 12, 31))
    known = [closed, row(1), row(1), row(2), row(3), row(4), row(4, start=dt.date(2017, 6, 1)), row(6)]
    extract = [row(1), row(2, "П"), row(4, "П"), row(5), row(6, "А"), row(6, "А ")]
    warehouse.replace(DETAIL["md_account_d"], spark.createDataFrame(known, MD_ACCOUNT_D))
    new = spark.createDataFrame(extract, MD_ACCOUNT_D).drop("data_actual_date", "data_actual_end_date")
    expected = [closed, row(1), row(2, end=LAST), row(2, "П", DAY), row(3, end=LAST), row(4), row(4, start=dt.date(2017, 6, 1)), row(5, start=DAY), row(6)]
    for _ in range(2):
        rows = [tuple(r) for r in jobs.update_accounts(new, DAY).collect()]
        assert sorted(rows, key=repr) == sorted(expected, key=repr)
        held = {tuple(r) for r in warehouse.read(ACCOUNT_QUARANTINE).collect()}
        assert held == {(4, 2, 1), (6, 1, 2)}
