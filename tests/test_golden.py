"""The hand-computed bank through turnover, balances and form 101, and one
variation of it per rule that a natural rewrite would get wrong."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwise.plans import catalog
from ledgerwise.plans.jobs import LedgerJobs
from ledgerwise.sources.tables import BankTables
from ledgerwise.sources.warehouse import BALANCE_QUARANTINE, TURNOVER, Warehouse
from tests.golden import A, OPEN, d, golden_tables, m, write_tables


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_tables(spark, golden_tables())


def variant(spark, change):
    tables = copy.deepcopy(golden_tables())
    change(tables)
    return write_tables(spark, tables)


def test_turnover(spark, golden_dir):
    got = rows_of(catalog.turnover_range(spark, golden_dir), "on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")
    expected = [
        (d("2018-01-01"), 1, m("30"), m("30"), m("100"), m("100")),
        (d("2018-01-01"), 3, m("100"), m("100"), m("30"), m("30")),
        (d("2018-01-02"), 2, None, None, m("1.5"), m("90.00000002")),
        (d("2018-01-02"), 3, m("90"), m("90"), None, None),
        (d("2018-01-03"), 2, m("2"), m("2"), None, None),
        (d("2018-01-03"), 4, None, None, m("120"), m("120")),
        (d("2018-01-03"), 99, m("5"), m("5"), None, None),
        (d("2018-01-03"), None, None, None, None, None),
    ]
    assert got == sorted(expected, key=repr)


def _balances(spark, folder):
    df = catalog.balance_backfill(spark, folder)
    return {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in df.collect()}, df.count()


def test_balances(spark, golden_dir):
    b, n = _balances(spark, golden_dir)
    assert n == 123
    assert b[(d("2018-01-01"), 1)] == (m("1070"), m("1070"))
    assert b[(d("2018-01-01"), 2)] == (m("10"), m("575"))
    assert b[(d("2018-01-01"), 3)] == (m("570"), m("570"))
    assert (d("2018-01-01"), 4) not in b
    assert b[(d("2018-01-02"), 2)] == (m("11.5"), m("665.00000002"))
    assert b[(d("2018-01-02"), 3)] == (m("660"), m("660"))
    assert b[(d("2018-01-02"), 4)] == (m("0"), m("0"))
    for day in ("2018-01-03", "2018-01-31"):
        assert b[(d(day), 1)] == (m("1070"), m("1070"))
        assert b[(d(day), 2)] == (m("9.5"), m("663.00000002"))
        assert b[(d(day), 3)] == (m("660"), m("660"))
        assert b[(d(day), 4)] == (m("120"), m("120"))


F101_COLS = ("ledger_account", "balance_in_rub", "balance_in_val", "balance_in_total", "turn_deb_rub", "turn_deb_val",
             "turn_deb_total", "turn_cre_rub", "turn_cre_val", "turn_cre_total", "balance_out_rub", "balance_out_val",
             "balance_out_total")


def test_form_101(spark, golden_dir):
    df = catalog.form_101(spark, golden_dir)
    got = rows_of(df, *F101_COLS)
    expected = [
        (30102, m("1000"), m("575"), m("1575"), m("100"), m("90.00000002"), m("190.00000002"), m("30"), m("2"), m("32"),
         m("1070"), m("663.00000002"), m("1733.00000002")),
        (40702, m("500"), None, m("500"), m("30"), None, m("30"), m("190"), None, m("190"), m("660"), None, m("660")),
    ]
    assert got == expected
    assert df.where(F.col("r_balance_in_rub").isNotNull()).count() == 0
    assert rows_of(df, "from_date", "to_date")[0] == (d("2018-01-01"), d("2018-01-31"))


def test_overlapping_rates_split_turnover(spark):
    same = variant(spark, lambda t: t["md_exchange_rate_d"].append((2, m("60.00000001"), d("2018-01-02"), d("2018-01-02"))))
    other = variant(spark, lambda t: t["md_exchange_rate_d"].append((2, m("61"), d("2018-01-02"), d("2018-01-02"))))
    for folder, n in ((same, 1), (other, 2)):
        df = catalog.turnover_range(spark, folder)
        assert df.where((F.col("account_rk") == 2) & (F.col("on_date") == d("2018-01-02"))).count() == n


def test_seed_with_null_rate_is_null(spark):
    folder = variant(spark, lambda t: t["md_exchange_rate_d"].__setitem__(0, (2, None, d("2017-12-31"), d("2018-01-01"))))
    seed = catalog.opening_balance(spark, folder)
    assert rows_of(seed.where(F.col("account_rk") == 2), "balance_out", "balance_out_rub") == [(m("10"), None)]


def test_seed_takes_the_latest_rate(spark):
    folder = variant(spark, lambda t: t["md_exchange_rate_d"].append((2, m("58"), d("2017-12-01"), d("2017-12-31"))))
    seed = catalog.opening_balance(spark, folder)
    assert rows_of(seed.where(F.col("account_rk") == 2), "balance_out_rub") == [(m("575"),)]


def test_latin_type_letter_gives_null_balances(spark):
    def latin(t):
        t["md_account_d"][0] = (1, "30102810000000000001", "A", 1, 810, d("2017-01-01"), OPEN)

    b, _ = _balances(spark, variant(spark, latin))
    assert all(b[(d(f"2018-01-{i:02d}"), 1)] == (None, None) for i in range(1, 32))


def test_gap_resets_balance(spark):
    def gap(t):
        t["md_account_d"][0] = (1, "30102810000000000001", A, 1, 810, d("2017-01-01"), d("2018-01-10"))
        t["md_account_d"].append((1, "30102810000000000001", A, 1, 810, d("2018-01-12"), OPEN))

    b, _ = _balances(spark, variant(spark, gap))
    assert b[(d("2018-01-10"), 1)] == (m("1070"), m("1070"))
    assert (d("2018-01-11"), 1) not in b
    assert b[(d("2018-01-12"), 1)] == (m("0"), m("0"))


def test_distinct_overlapping_versions_are_quarantined(spark):
    def twice(t):
        t["md_account_d"].append((1, "30102810000000000001", A, 1, 643, d("2017-01-01"), OPEN))

    folder = variant(spark, twice)
    jobs = LedgerJobs(Warehouse.fresh(spark, "quarantine-test"), BankTables.read(spark, folder))
    jobs.close_month("2018-02-01")
    held = jobs.warehouse.read(BALANCE_QUARANTINE).collect()
    assert [(r.account_rk, r.first_day, r.max_versions) for r in held] == [(1, d("2018-01-01"), 2)]
    b, _ = _balances(spark, folder)
    assert not [k for k in b if k[1] == 1]


def test_identical_repeated_version_counts_once(spark):
    folder = variant(spark, lambda t: t["md_account_d"].append(t["md_account_d"][0]))
    b, n = _balances(spark, folder)
    assert n == 123 and b[(d("2018-01-31"), 1)] == (m("1070"), m("1070"))


def test_one_day_roll_forward_multiplies_repeated_versions(spark):
    folder = variant(spark, lambda t: t["md_account_d"].append(t["md_account_d"][0]))
    day = catalog.account_balance(spark, folder)
    assert day.where(F.col("account_rk") == 1).count() == 2


def test_null_currency_code_counts_only_in_total(spark):
    def null_code(t):
        t["md_account_d"][1] = (2, "30102840000000000002", A, 2, None, d("2017-01-01"), OPEN)

    row = [r for r in catalog.form_101(spark, variant(spark, null_code)).collect() if r.ledger_account == 30102][0]
    assert row.balance_in_val is None and row.balance_in_total == m("1575")
    assert row.balance_out_val is None and row.balance_out_total == m("1733.00000002")


def test_split_version_and_repeated_chart_rows_multiply(spark):
    def split(t):
        t["md_account_d"][2] = (3, "40702810000000000003", "П", 1, 643, d("2017-01-01"), d("2018-01-15"))
        t["md_account_d"].append((3, "40702810000000000003", "П", 1, 643, d("2018-01-16"), OPEN))

    row = [r for r in catalog.form_101(spark, variant(spark, split)).collect() if r.ledger_account == 40702][0]
    assert (row.balance_in_rub, row.turn_cre_total, row.balance_out_total) == (m("1000"), m("380"), m("1320"))

    def chapter(t):
        t["md_ledger_account_s"].append(("В", 40702, "П", "made-up ledger name", d("2017-01-01")))

    rows = [r for r in catalog.form_101(spark, variant(spark, chapter)).collect() if r.ledger_account == 40702]
    assert sorted((r.balance_in_total, r.balance_in_rub) for r in rows) == [(m("500"), m("1000"))] * 2


def test_non_numeric_ledger_prefix_fails(spark):
    def bad(t):
        t["md_account_d"][0] = (1, "30x02810000000000001", A, 1, 810, d("2017-01-01"), OPEN)

    with pytest.raises(Exception, match="non-numeric ledger prefix"):
        catalog.form_101(spark, variant(spark, bad)).collect()


def test_refilling_an_emptied_day_removes_its_rows(spark, golden_dir):
    jobs = LedgerJobs(Warehouse.fresh(spark, "refill-test"), BankTables.read(spark, golden_dir))
    jobs.fill_turnover_range()
    before = jobs.warehouse.read(TURNOVER).where(F.col("on_date") != d("2018-01-02")).collect()
    fixed = LedgerJobs(jobs.warehouse, jobs.tables.with_postings(jobs.tables.postings.where(F.col("oper_date") != d("2018-01-02"))))
    for _ in range(2):
        fixed.fill_turnover([dt.date(2018, 1, 2)])
        mart = jobs.warehouse.read(TURNOVER)
        assert mart.where(F.col("on_date") == d("2018-01-02")).count() == 0
        assert sorted(mart.collect(), key=repr) == sorted(before, key=repr)


def test_rerunning_a_closed_month_changes_no_mart(spark, golden_dir):
    from ledgerwise.sources.warehouse import BALANCE, F101

    jobs = LedgerJobs(Warehouse.fresh(spark, "rerun-test"), BankTables.read(spark, golden_dir))
    jobs.close_months(["2018-02-01", "2018-03-01", "2018-04-01"])

    def marts():
        return [sorted(jobs.warehouse.read(spec).collect(), key=repr) for spec in (TURNOVER, BALANCE, F101)]

    before, log_before = marts(), jobs.log.read().count()
    jobs.close_month("2018-02-01")
    assert marts() == before
    assert jobs.log.read().count() > log_before
