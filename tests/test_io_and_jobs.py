"""Files, dates, the run log, emptied tables, the posting stream and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwise import schemas as S
from ledgerwise.functions.dates import parse_day_first, report_period
from ledgerwise.operators import turnover as T
from ledgerwise.operators.balance import daily_inputs
from ledgerwise.plans import catalog
from ledgerwise.plans.jobs import LedgerJobs
from ledgerwise.sources.audit import Step, report_label
from ledgerwise.sources.csv import read_csv_typed, single_byte_translation, write_csv
from ledgerwise.sources.tables import TASK_SIZES, BankTables, read_table
from ledgerwise.sources.warehouse import F101, F101_V2, TURNOVER, Warehouse
from tests.conftest import table_dir
from tests.golden import golden_tables, write_tables


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir=os.environ.get("TMPDIR", "/tmp"))


def test_day_first_texts(spark):
    texts = ["9.1.2018", "09.01.2018", " 09-01-2018 ", "09/01/2018", "2018-01-09", "", "  ", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.day for r in df.select(parse_day_first(F.col("text")).alias("day")).collect()]
    assert got == [dt.date(2018, 1, 9)] * 5 + [None] * 3


@pytest.mark.parametrize("text", ["31.02.2018", "13.13.2018", "2018/31/01", "yesterday"])
def test_impossible_or_unknown_dates_fail(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    with pytest.raises(Exception, match="unparsable"):
        df.select(parse_day_first(F.col("text"))).collect()


def test_report_period_clamps_month_ends():
    assert report_period("2018-02-01") == (dt.date(2018, 1, 1), dt.date(2018, 1, 31), dt.date(2017, 12, 31))
    assert report_period("2018-03-31") == (dt.date(2018, 2, 28), dt.date(2018, 3, 30), dt.date(2018, 2, 27))


def test_tasks_get_a_few_megabytes_unless_the_session_has_its_own_sizes(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/numbers.parquet")
    plain, tuned = spark.newSession(), spark.newSession()
    for session in (plain, tuned):
        for name, (usual, _) in TASK_SIZES.items():
            session.conf.set(name, usual if session is plain else "5m")
        assert read_table(session, str(tmp_path), "numbers").count() == 1
    assert [plain.conf.get(name) for name in TASK_SIZES] == ["8388608b", "33554432b"]
    assert {tuned.conf.get(name) for name in TASK_SIZES} == {"5m"}


def test_shuffles_have_more_partitions_than_the_session_asks_for(spark, tmp_path):
    """Sums and windows can't be divided later, so a large table needs many partitions to begin with."""
    plain, tuned, name = spark.newSession(), spark.newSession(), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.range(1).write.parquet(f"{tmp_path}/numbers.parquet")
    plain.conf.unset(name)
    plain.conf.set("spark.sql.shuffle.partitions", "30")
    tuned.conf.set(name, "7")
    for session in (plain, tuned):
        read_table(session, str(tmp_path), "numbers")
    assert (plain.conf.get(name), tuned.conf.get(name)) == ("300", "7")


def test_daily_sums_of_more_accounts_are_spread_over_more_tasks(spark):
    accounts = spark.range(150_000).selectExpr(
        "id AS account_rk", "'40702' AS account_number", "'\u0410' AS char_type", "34L AS currency_rk", "'643' AS currency_code",
        "DATE'2017-01-01' AS data_actual_date", "DATE'2050-12-31' AS data_actual_end_date",
    )
    none = [spark.createDataFrame([], schema) for schema in (S.DM_ACCOUNT_TURNOVER_F, S.DM_ACCOUNT_BALANCE_F)]
    few, many = (daily_inputs(accounts, *none, "2018-01-01", end).rdd.getNumPartitions() for end in ("2018-01-01", "2018-01-31"))
    assert (few, many) == (8, 19)


def test_cp1252_file_round_trip_keeps_codes_and_letters(spark):
    # Made-up dictionary rows, with the characters the single-byte code page adds.
    rows = [(1, "036", "Euro €é"), (2, "000", None), (3, "840", "Pound £ ends in blank "), (3, "840", "Pound £ ends in blank ")]
    df = spark.createDataFrame(rows, S.MD_CURRENCY_D)
    path = f"{scratch('csv-')}/md_currency_d.csv"
    write_csv(df, path, sep=";", encoding="cp1252", single_file=True)
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "€é".encode("cp1252") in raw and b"036" in raw
    back = read_csv_typed(spark, path, S.MD_CURRENCY_D, sep=";", encoding="cp1252")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_single_byte_translation_covers_the_euro_sign():
    src, dst = single_byte_translation("cp1252")
    assert "\x80" in src and dst[src.index("\x80")] == "€"


def test_typed_load_rejects_bad_numbers(spark):
    path = f"{scratch('csv-')}/ft_balance_f.csv"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("account_rk,currency_rk,balance_out,on_date\n1,1,12.5,31.12.2017\n2,1,twelve,31.12.2017\n")
    with pytest.raises(Exception, match="unparsable balance_out"):
        read_csv_typed(spark, path, S.FT_BALANCE_F).collect()


def test_export_then_import_is_the_identity(spark):
    folder = write_tables(spark, golden_tables())
    jobs = LedgerJobs(Warehouse.fresh(spark, "export-test"), BankTables.read(spark, folder))
    jobs.close_month("2018-02-01")
    path = jobs.export_form_101(f"{jobs.warehouse.root}/export")
    jobs.import_form_101(path)
    a, b = jobs.warehouse.read(F101), jobs.warehouse.read(F101_V2)
    assert a.schema == b.schema
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    stages = [(r.table_name, r.stage_name) for r in jobs.log.read().orderBy("id").collect()][-2:]
    assert stages == [("dm_f101_round_f", "export data"), ("dm_f101_round_f_v2", "f101_v2")]


def test_audit_ids_continue_and_times_come_from_the_clock(spark):
    ticks = iter(dt.datetime(2027, 1, 1, 0, 0, s, tzinfo=dt.timezone.utc) for s in range(100))
    folder = write_tables(spark, golden_tables())
    jobs = LedgerJobs(Warehouse.fresh(spark, "audit-test"), BankTables.read(spark, folder), clock=lambda: next(ticks))
    history = spark.createDataFrame(
        [(7, "ds", "t", "load data", dt.datetime(2020, 1, 1), None, None)], S.LOAD_LOG
    )
    jobs.log.seed_from(history)
    jobs.fill_turnover(["2018-01-01", "2018-01-02"])
    jobs.log.append([Step("dm", "x", "load data", dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc), None, report_label(None))])
    log = jobs.log.scan().orderBy("id").collect()
    assert [r.id for r in log] == [7, 8, 9, 10]
    assert [r.description for r in log[1:]] == ["date of report - 2018-01-01", "date of report - 2018-01-02", "date of report - "]
    assert log[1].start_stage == dt.datetime(2027, 1, 1, 0, 0, 0) and log[1].end_stage == dt.datetime(2027, 1, 1, 0, 0, 1)
    assert log[0].duration_seconds is None and log[1].duration_seconds == 1.0


def test_failed_step_is_not_logged(spark):
    folder = write_tables(spark, golden_tables())
    jobs = LedgerJobs(Warehouse.fresh(spark, "fail-test"), BankTables.read(spark, folder))
    with pytest.raises(RuntimeError):
        with jobs.log.record("dm", "dm_account_turnover_f", "load data for"):
            raise RuntimeError("write failed")
    assert jobs.log.read().count() == 0


def test_truncate_keeps_schema_and_later_fills_work(spark):
    folder = write_tables(spark, golden_tables())
    jobs = LedgerJobs(Warehouse.fresh(spark, "truncate-test"), BankTables.read(spark, folder))
    jobs.fill_turnover_range()
    jobs.warehouse.truncate(TURNOVER)
    empty = jobs.warehouse.read(TURNOVER)
    assert empty.count() == 0 and empty.schema == S.DM_ACCOUNT_TURNOVER_F
    jobs.fill_turnover(["2018-01-03"])
    assert {r.on_date for r in jobs.warehouse.read(TURNOVER).collect()} == {dt.date(2018, 1, 3)}


def physical_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_plans_stay_in_the_jvm_and_pair_nothing(spark, data_root, capsys):
    source = table_dir(data_root, "sf0.001")
    for name in ("turnover_range", "ledger_turnover", "ledger_closing", "overlapping_account_versions"):
        df = getattr(catalog, name)(spark, source)
        plan = physical_plan(df, capsys)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_posting_filter_reaches_the_scan(spark, data_root, capsys):
    df = catalog.side_totals(spark, table_dir(data_root, "sf0.001")).where(F.col("oper_date") == dt.date(2018, 1, 31))
    plan = physical_plan(df, capsys)
    assert "PushedFilters: [IsNotNull(oper_date), EqualTo(oper_date,2018-01-31)]" in plan


def test_money_keeps_eight_places(spark):
    df = spark.createDataFrame([(Decimal("0.123456785"),)], "x decimal(23,9)")
    from ledgerwise.functions.money import convert_to_rub, to_money

    got = df.select(to_money(F.col("x")).alias("a"), convert_to_rub(F.lit(Decimal("1.5")), F.lit(Decimal("60.00000001"))).alias("b")).first()
    assert got.a == Decimal("0.12345679") and got.b == Decimal("90.00000002")
