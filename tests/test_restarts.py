"""Reruns, restarts and late postings end with the same marts as one clean run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.intervals import daily_balances
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.quality import missing_rate_days
from ledgerwise.operators.turnover import account_turnover
from ledgerwise.plans import catalog
from ledgerwise.plans.jobs import LedgerJobs
from ledgerwise.sources.csv import single_byte_translation
from ledgerwise.sources.tables import BankTables
from ledgerwise.sources.warehouse import BALANCE, DETAIL, TURNOVER, Warehouse
from tests.golden import A, d, golden_tables, m, write_tables

FIRST, LAST = d("2018-01-01"), d("2018-01-31")


def jobs_over(spark, tables: dict) -> LedgerJobs:
    return LedgerJobs(Warehouse.fresh(spark, "restart-test"), BankTables.read(spark, write_tables(spark, tables)))


def rows(jobs: LedgerJobs, mart) -> list:
    return sorted(jobs.warehouse.read(mart).collect(), key=repr)


def test_months_closed_again_and_after_share_one_export_file(spark):
    jobs = jobs_over(spark, golden_tables())
    folder = f"{jobs.warehouse.root}/export"
    for month in ("2018-02-01", "2018-02-01", "2018-03-01"):
        jobs.close_month(month, export_dir=folder)
    local = folder.removeprefix("file:")
    assert [name for name in os.listdir(local) if not name.startswith(".")] == ["f101.csv"]
    assert os.path.isfile(f"{local}/f101.csv")


def test_second_backfill_that_stopped_is_done_again(spark, monkeypatch):
    jobs = jobs_over(spark, golden_tables())
    jobs.close_month("2018-02-01")
    whole = rows(jobs, BALANCE)

    def stop(*args):
        raise RuntimeError("stopped while writing")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.warehouse, "overwrite_slices", stop)
        with pytest.raises(RuntimeError):
            jobs.backfill(FIRST, LAST)
    partial = jobs.warehouse.read_slice(BALANCE, on_date=d("2018-01-16")).where("account_rk = 1").checkpoint()
    jobs.warehouse.overwrite_slices(BALANCE, partial, [{"on_date": d("2018-01-16")}])
    logged = jobs.log.read().count()
    assert jobs.resume_backfill(FIRST, LAST) == FIRST
    assert rows(jobs, BALANCE) == whole
    assert jobs.log.read().count() == logged + 31
    assert jobs.resume_backfill(FIRST, LAST) is None


def test_late_postings_that_quarantine_an_account_remove_its_earlier_days(spark):
    tables = golden_tables()
    # Two different rates on one day split an account's turnover of that day into two rows.
    tables["md_exchange_rate_d"] += [(2, m(rate), d("2018-01-15"), d("2018-01-15")) for rate in ("58", "59")]
    jobs = jobs_over(spark, tables)
    jobs.close_month("2018-02-01")
    assert any(r.account_rk == 2 for r in rows(jobs, BALANCE))
    tables["ft_posting_f"].append((d("2018-01-15"), 3, 2, m("10"), m("1")))
    late = BankTables.read(spark, write_tables(spark, tables))
    LedgerJobs(jobs.warehouse, late).refresh_late_day(d("2018-01-15"), FIRST, LAST)
    rebuilt = jobs_over(spark, tables)
    rebuilt.close_month("2018-02-01")
    january = [r for r in rows(jobs, BALANCE) if r.on_date >= FIRST]
    assert january == [r for r in rows(rebuilt, BALANCE) if r.on_date >= FIRST]
    assert not any(r.account_rk == 2 for r in january)


def test_months_closed_again_forget_a_day_that_lost_its_postings(spark):
    tables = golden_tables()
    jobs = jobs_over(spark, tables)
    jobs.close_months(["2018-02-01"])
    tables["ft_posting_f"] = [p for p in tables["ft_posting_f"] if p[0] != d("2018-01-02")]
    LedgerJobs(jobs.warehouse, BankTables.read(spark, write_tables(spark, tables))).close_months(["2018-02-01"])
    assert not any(r.on_date == d("2018-01-02") for r in rows(jobs, TURNOVER))


def test_versions_that_end_before_they_start_cover_no_day(spark):
    tables = golden_tables()
    plain = sorted(catalog.balance_backfill(spark, write_tables(spark, tables)).collect(), key=repr)
    tables["md_account_d"].append((5, "30102810000000000005", A, 1, 810, d("2018-01-20"), d("2018-01-10")))
    folder = write_tables(spark, tables)
    assert sorted(catalog.balance_backfill(spark, folder).collect(), key=repr) == plain
    rates = BankTables.read(spark, folder).rates
    inverted = spark.createDataFrame([(2, m("60"), d("2018-01-05"), d("2018-01-03"))], rates.schema)
    missing = missing_rate_days(rates.unionByName(inverted), FIRST, LAST)
    assert sorted(missing.collect(), key=repr) == sorted(missing_rate_days(rates, FIRST, LAST).collect(), key=repr)


def test_failed_load_leaves_table_and_log_as_they_were(spark, tmp_path):
    jobs = jobs_over(spark, golden_tables())
    # The second file is broken on purpose.
    for text, fails in (("1;643;rouble", False), ("one;643;rouble", True)):
        path = tmp_path / f"currency{fails}.csv"
        path.write_text(f"currency_rk;currency_code;name\n{text}\n", encoding="cp1252")
        if fails:
            with pytest.raises(Exception, match="unparsable"):
                jobs.load_bank_file("md_currency_d", str(path))
        else:
            loaded = jobs.load_bank_file("md_currency_d", str(path)).collect()
    assert jobs.log.read().count() == 1
    assert [r.currency_rk for r in loaded] == [1]


def test_undeclared_table_takes_types_and_missing_values_from_its_file(spark, tmp_path):
    path = tmp_path / "extract.csv"
    path.write_text('key;rate;day;empty;note\n1;1.5;01.02.2018;NA;"a ""NA""\nb"\n-2;NaN;N/A;;NULL\n', encoding="utf-8")
    jobs = jobs_over(spark, golden_tables())
    loaded = jobs.load_table("extract", str(path), sep=";", multi_line=True)
    assert [t for _, t in loaded.dtypes] == ["bigint", "double", "string", "double", "string"]
    assert sorted(map(tuple, loaded.collect())) == [(-2, None, None, None, None), (1, 1.5, "01.02.2018", None, 'a "NA"\nb')]
    assert [r.table_name for r in jobs.log.read().collect()] == ["extract"]


def test_broadcast_check_counts_without_a_limit(spark):
    class Counted:
        def __init__(self):
            self.counted = 0

        def count(self):
            self.counted += 1
            return 10

    side = Counted()
    assert bounded_broadcast(side, max_rows=9) is side
    assert side.counted == 1


@pytest.mark.parametrize("encoding", ["gbk", "utf-8-sig"])
def test_multi_byte_encodings_are_refused(encoding):
    with pytest.raises(ValueError, match="single-byte"):
        single_byte_translation(encoding)


def failing(rows):
    """The same rows, but writing the last of them fails."""
    last = F.col("account_rk") == rows.agg(F.max("account_rk")).first()[0]
    return rows.repartition(4).withColumn("currency_rk", F.when(last, F.raise_error(F.lit("disk full")).cast("long")).otherwise(F.col("currency_rk")))


def test_a_table_survives_a_failed_replacement(spark, monkeypatch):
    jobs = jobs_over(spark, golden_tables())
    spec, warehouse = DETAIL["md_account_d"], jobs.warehouse
    for accounts in (jobs.tables.accounts, jobs.tables.accounts.where("account_rk < 3")):
        warehouse.replace(spec, accounts)
        before = rows(jobs, spec)
        assert len(before) == accounts.count()
        with pytest.raises(Exception, match="disk full"):
            warehouse.replace(spec, failing(accounts))
        assert rows(jobs, spec) == before
    with monkeypatch.context() as patch:
        patch.setattr("ledgerwise.plans.jobs.updated_accounts", lambda known, *_: known.withColumn("currency_rk", late_error()))
        patch.setattr(DataFrame, "checkpoint", lambda df, *_: df)
        with pytest.raises(Exception, match="disk full"):
            jobs.update_accounts(jobs.tables.accounts.drop("data_actual_date", "data_actual_end_date"), FIRST)
    assert rows(jobs, spec) == before


def late_error():
    return F.raise_error(F.lit("disk full")).cast("long")


def test_an_interrupted_backfill_goes_on_part_way(spark, monkeypatch):
    jobs = jobs_over(spark, golden_tables())
    jobs.close_month("2018-02-01")
    whole, write = rows(jobs, BALANCE), jobs.warehouse.overwrite_slices

    def stop_later(spec, df, requested, *rest):
        if {"on_date": LAST} in requested:
            raise RuntimeError("stopped while writing")
        write(spec, df, requested, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(jobs.warehouse, "overwrite_slices", stop_later)
        with pytest.raises(RuntimeError):
            jobs.backfill(FIRST, LAST)
    assert FIRST < jobs.resume_backfill(FIRST, LAST) <= LAST
    assert rows(jobs, BALANCE) == whole


def test_a_late_refresh_leaves_nothing_to_resume(spark):
    jobs = jobs_over(spark, golden_tables())
    jobs.close_month("2018-02-01")
    jobs.refresh_late_day(d("2018-01-15"), FIRST, LAST)
    logged = jobs.log.read().count()
    assert jobs.resume_backfill(FIRST, LAST) is None
    assert jobs.log.read().count() == logged


def test_newest_turnover_comes_first(spark, data_root):
    found = [(r.on_date, r.account_rk) for r in catalog.turnover_by_date_desc(spark, f"{data_root}/sf0.001").collect()]
    assert len({day for day, _ in found}) > 1
    assert found == sorted(found, key=lambda r: (-r[0].toordinal(), r[1] is None, r[1] or 0))


def test_ranges_list_the_daily_balances(spark, data_root):
    """Listing the days of all ranges gives the daily balances; neighbouring ranges differ."""
    folder = f"{data_root}/sf0.001"
    months = (d("2018-02-01"),)
    ranges = catalog.balance_intervals(spark, folder, months).checkpoint()
    daily = catalog.balance_backfill(spark, folder, months[0])
    listed = daily_balances(ranges, FIRST, LAST)
    assert listed.count() == daily.count() and listed.exceptAll(daily.select(listed.columns)).isEmpty()
    by_account = sorted(ranges.collect(), key=lambda r: (r.account_rk, r.from_date))
    for a, b in zip(by_account, by_account[1:]):
        assert a.account_rk != b.account_rk or a.to_date < b.from_date
        assert a.account_rk != b.account_rk or (b.from_date - a.to_date).days > 1 or a[3:] != b[3:]
