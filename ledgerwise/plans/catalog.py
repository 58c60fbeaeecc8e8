"""Ready-made runs of the bank's jobs and checks over a folder of detail tables.

Each function takes a Spark session and a folder holding the detail tables as
``<name>.parquet`` and returns a DataFrame.  Checks and building blocks are
pure plans over the tables.  Jobs that maintain marts write into a fresh
warehouse inside the session's shared checkpoint folder, log their steps, and
return the mart rows read back, so the result is what a reader of the mart
sees.

The default dates are the bank's first closed month: postings of January 2018
on top of opening balances taken on 2017-12-31, reported on 2018-02-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, as_date, date_lit, report_period
from ledgerwise.operators import balance as B
from ledgerwise.operators import intervals as I
from ledgerwise.operators import lots
from ledgerwise.operators import quality as Q
from ledgerwise.operators import report as R
from ledgerwise.operators import turnover as T
from ledgerwise.operators import valuation as V
from ledgerwise.operators.activity import unusual_turnover as unusual_days
from ledgerwise.operators.cycles import circular_payments as payment_cycles
from ledgerwise.operators.statements import account_statements as statements
from ledgerwise.plans.jobs import SEED_DAY, LedgerJobs
from ledgerwise.schemas import DM_F101_ROUND_F
from ledgerwise.sources.audit import with_durations
from ledgerwise.sources.csv import read_csv_typed
from ledgerwise.sources.tables import BankTables, read_table
from ledgerwise.sources.warehouse import BALANCE, BALANCE_QUARANTINE, F101, F101_V2, LOG, TURNOVER, Warehouse

REPORT_DATE = dt.date(2018, 2, 1)
TURNOVER_DAY = dt.date(2018, 1, 31)
FIRST_BALANCE_DAY = dt.date(2018, 1, 1)
SNAPSHOT_DAY = dt.date(2018, 1, 15)
QUARTER_REPORTS = (dt.date(2018, 2, 1), dt.date(2018, 3, 1), dt.date(2018, 4, 1))
RATE_CHECK_PERIOD = (dt.date(2018, 1, 1), dt.date(2018, 3, 31))


def jobs_for(spark: SparkSession, source_dir: str, label: str) -> LedgerJobs:
    """Jobs over the detail tables in ``source_dir`` and a fresh warehouse."""
    return LedgerJobs(Warehouse.fresh(spark, label), BankTables.read(spark, source_dir))


def _between(df: DataFrame, start: DateLike, end: DateLike, col: str = "on_date") -> DataFrame:
    return df.where((F.col(col) >= date_lit(start)) & (F.col(col) <= date_lit(end)))


# building blocks -------------------------------------------------------------


def side_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, side and account, the total posted on that side."""
    return T.side_totals(read_table(spark, source_dir, "ft_posting_f"))


def day_account_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and account, credit and debit totals on one row, unconverted."""
    return T.day_account_sides(read_table(spark, source_dir, "ft_posting_f"))


def posting_account_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each posting leg with the account versions valid on its day."""
    t = BankTables.read(spark, source_dir)
    return T.posting_account_lookup(t.postings, t.accounts)


def account_rate_on_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ruble conversion factor of each account on each day it has postings."""
    t = BankTables.read(spark, source_dir)
    return T.account_rate_on_day(t.postings, t.accounts, t.rates)


def accounts_valid_on(spark: SparkSession, source_dir: str, day: DateLike = SNAPSHOT_DAY) -> DataFrame:
    """The account dimension as of ``day``."""
    return Q.accounts_valid_on(read_table(spark, source_dir, "md_account_d"), day)


def currency_class_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account version tagged ruble, foreign or unknown currency."""
    return Q.currency_class_split(read_table(spark, source_dir, "md_account_d"))


def ledger_accounts_in_period(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Chart rows paired with the account versions of their ledger open in the period."""
    start, end, _ = report_period(report_date)
    t = BankTables.read(spark, source_dir)
    return R.ledger_accounts_in_period(t.chart, t.accounts, start, end)


def turnover_by_date_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily turnover of every posting day, newest day first, accounts ascending
    with the NULL account last."""
    t = BankTables.read(spark, source_dir)
    rows = T.account_turnover(t.postings, t.accounts, t.rates)
    return rows.orderBy(F.col("on_date").desc(), F.col("account_rk").asc_nulls_last())


def ledger_correspondence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rubles posted from each debit ledger to each credit ledger, by month."""
    t = BankTables.read(spark, source_dir)
    return V.ledger_correspondence(t.postings, t.accounts, t.rates)


def circular_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money that returns to its first account over two others within a week."""
    t = BankTables.read(spark, source_dir)
    return payment_cycles(t.postings, t.accounts, t.rates)


# data-quality checks ---------------------------------------------------------


def postings_without_account(spark: SparkSession, source_dir: str) -> DataFrame:
    t = BankTables.read(spark, source_dir)
    return Q.postings_without_account(t.postings, t.accounts)


def missing_rate_days(spark: SparkSession, source_dir: str, period: tuple[DateLike, DateLike] = RATE_CHECK_PERIOD) -> DataFrame:
    return Q.missing_rate_days(read_table(spark, source_dir, "md_exchange_rate_d"), *period)


def overlapping_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.overlapping_account_versions(read_table(spark, source_dir, "md_account_d"))


def overlapping_rate_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.overlapping_rate_versions(read_table(spark, source_dir, "md_exchange_rate_d"))


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_postings(read_table(spark, source_dir, "ft_posting_f"))


def unmapped_ledgers(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    start, end, _ = report_period(report_date)
    t = BankTables.read(spark, source_dir)
    return Q.unmapped_ledgers(t.accounts, t.chart, start, end)


def accounts_without_seed(
    spark: SparkSession, source_dir: str, first_day: DateLike = FIRST_BALANCE_DAY, seed_day: DateLike = SEED_DAY
) -> DataFrame:
    t = BankTables.read(spark, source_dir)
    return Q.accounts_without_seed(t.accounts, t.balances, first_day, seed_day)


def balance_currency_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = BankTables.read(spark, source_dir)
    return Q.balance_currency_mismatch(t.balances, t.accounts)


def char_type_anomalies(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    start, end, _ = report_period(report_date)
    return Q.char_type_anomalies(read_table(spark, source_dir, "md_account_d"), start, end)


def audit_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run history with each step's duration."""
    return with_durations(read_table(spark, source_dir, "load_log"))


# month measures as pure plans ------------------------------------------------


def _opening_rows(t: BankTables, opening_day: dt.date, seed_day: DateLike = SEED_DAY) -> DataFrame:
    return B.opening_balance(t.balances, t.rates, seed_day).where(F.col("on_date") == date_lit(opening_day))


def _month_balances(t: BankTables, start: dt.date, end: dt.date, opening: DataFrame) -> tuple[DataFrame, DataFrame]:
    turnover = T.account_turnover(t.postings, t.accounts, t.rates, start, end)
    balances, _ = B.backfill(t.accounts, turnover, opening, start, end)
    return turnover, balances


def ledger_opening(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Opening balance per ledger in rubles, for ruble and foreign accounts."""
    t = BankTables.read(spark, source_dir)
    start, end, opening_day = report_period(report_date)
    pairs = R.ledger_pairs(t.accounts, _opening_rows(t, opening_day), None, None, start, end)
    return R.ledger_opening(R.ledger_measures(pairs), t.chart)


def ledger_spine(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """The report's row set and total opening balance."""
    t = BankTables.read(spark, source_dir)
    start, end, opening_day = report_period(report_date)
    pairs = R.ledger_pairs(t.accounts, _opening_rows(t, opening_day), None, None, start, end)
    return R.ledger_spine(R.form_101_rows(R.ledger_measures(pairs), t.chart, start, end))


def ledger_turnover(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Debit and credit turnover per ledger in rubles."""
    t = BankTables.read(spark, source_dir)
    start, end, _ = report_period(report_date)
    turnover = T.account_turnover(t.postings, t.accounts, t.rates, start, end)
    pairs = R.ledger_pairs(t.accounts, None, None, turnover, start, end)
    return R.ledger_turnover(R.ledger_measures(pairs), t.chart)


def ledger_closing(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Closing balance per ledger in rubles, from the month's backfilled balances."""
    t = BankTables.read(spark, source_dir)
    start, end, opening_day = report_period(report_date)
    _, balances = _month_balances(t, start, end, _opening_rows(t, opening_day))
    closing = balances.where(F.col("on_date") == date_lit(end))
    pairs = R.ledger_pairs(t.accounts, None, closing, None, start, end)
    return R.ledger_closing(R.ledger_measures(pairs), t.chart)


def report_dropped_ledgers(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Ledgers with turnover in the month that the report leaves out."""
    t = BankTables.read(spark, source_dir)
    start, end, opening_day = report_period(report_date)
    turnover = T.account_turnover(t.postings, t.accounts, t.rates, start, end)
    pairs = R.ledger_pairs(t.accounts, _opening_rows(t, opening_day), None, turnover, start, end)
    return R.report_dropped_ledgers(R.ledger_measures(pairs), t.chart)


def balance_reconciliation(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Closing = opening ± turnover for every simple account of the month."""
    t = BankTables.read(spark, source_dir)
    start, end, opening_day = report_period(report_date)
    opening = _opening_rows(t, opening_day)
    turnover, balances = _month_balances(t, start, end, opening)
    return Q.balance_reconciliation(t.accounts, opening, turnover, balances, start, end)


def account_statements(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """The month's postings of each account, with counterparties and the balances around their day."""
    t = BankTables.read(spark, source_dir)
    start, end, opening_day = report_period(report_date)
    return statements(t.postings, t.accounts, t.rates, _opening_rows(t, opening_day), start, end)


# jobs that maintain the marts ------------------------------------------------


def account_turnover(spark: SparkSession, source_dir: str, day: DateLike = TURNOVER_DAY) -> DataFrame:
    """Fill one day of the turnover mart and return that day's rows."""
    jobs = jobs_for(spark, source_dir, "account-turnover")
    jobs.fill_turnover([day])
    return jobs.warehouse.read_slice(TURNOVER, on_date=as_date(day))


def turnover_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the turnover mart for every posting day in one run and return it."""
    jobs = jobs_for(spark, source_dir, "turnover-range")
    jobs.fill_turnover_range()
    return jobs.warehouse.read(TURNOVER)


def table_truncate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the turnover mart, empty it, and read it back (no rows, same schema)."""
    jobs = jobs_for(spark, source_dir, "table-truncate")
    jobs.fill_turnover_range()
    jobs.warehouse.truncate(TURNOVER)
    return jobs.warehouse.read(TURNOVER)


def opening_balance(spark: SparkSession, source_dir: str, rate_date: DateLike = SEED_DAY) -> DataFrame:
    """Create the balance mart from the opening balances valued at ``rate_date``."""
    jobs = jobs_for(spark, source_dir, "opening-balance")
    jobs.seed_balances(rate_date)
    return jobs.warehouse.read(BALANCE)


def account_balance(spark: SparkSession, source_dir: str, day: DateLike = FIRST_BALANCE_DAY) -> DataFrame:
    """Seed, fill the day's turnover, roll balances forward one day; that day's rows."""
    jobs = jobs_for(spark, source_dir, "account-balance")
    jobs.seed_balances()
    jobs.fill_turnover([day])
    jobs.fill_balance_day(day)
    return jobs.warehouse.read_slice(BALANCE, on_date=as_date(day))


def balance_backfill(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Daily balances for every day of the month, in one run."""
    start, end, _ = report_period(report_date)
    jobs = jobs_for(spark, source_dir, "balance-backfill")
    jobs.fill_turnover_days(start, end)
    jobs.seed_balances()
    jobs.backfill(start, end)
    return _between(jobs.warehouse.read(BALANCE), start, end)


def fx_revaluation(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """The month's foreign-currency balances at each day's rate, beside the carried ones."""
    balances = balance_backfill(spark, source_dir, report_date)
    return V.fx_revaluation(balances, read_table(spark, source_dir, "md_exchange_rate_d"))


def balance_intervals(spark: SparkSession, source_dir: str, report_dates: tuple[DateLike, ...] = QUARTER_REPORTS) -> DataFrame:
    """A quarter of daily balances as ranges, one row for each change."""
    start, end = report_period(report_dates[0])[0], report_period(report_dates[-1])[1]
    jobs = jobs_for(spark, source_dir, "balance-intervals")
    jobs.fill_turnover_days(start, end)
    jobs.seed_balances()
    return jobs.balance_intervals(start, end)


def fx_lot_results(spark: SparkSession, source_dir: str, report_dates: tuple[DateLike, ...] = QUARTER_REPORTS) -> DataFrame:
    """Exchange gain or loss of the quarter's outgoing foreign currency, oldest inflow first."""
    t = BankTables.read(spark, source_dir)
    start, end = report_period(report_dates[0])[0], report_period(report_dates[-1])[1]
    return lots.fx_lot_results(t.postings, t.balances, t.accounts, t.rates, start, end)


def carried_rate_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-currency turnover on days without a rate, at the last known one."""
    t = BankTables.read(spark, source_dir)
    return V.carried_rate_turnover(t.postings, t.accounts, t.rates)


def report_subtotals(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """The month's form 101 with totals by ledger group and chapter."""
    return R.with_subtotals(form_101(spark, source_dir, report_date))


def unusual_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which an account turned over far more or less than it usually does."""
    return unusual_days(T.day_account_sides(read_table(spark, source_dir, "ft_posting_f")))


def counterparty_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different counterparties per account and month and to date: sketches stored by day, then merged."""
    jobs = jobs_for(spark, source_dir, "counterparties")
    jobs.fill_counterparties(jobs.posting_days())
    return jobs.counterparty_counts()


def backfill_quarantine(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Accounts the month's backfill leaves out because some valid day would get
    two balance rows: the first such day and the largest numbers of distinct
    versions, turnover rows and seed rows on those days."""
    start, end, _ = report_period(report_date)
    jobs = jobs_for(spark, source_dir, "backfill-quarantine")
    jobs.fill_turnover_days(start, end)
    jobs.seed_balances()
    jobs.backfill(start, end)
    return jobs.warehouse.read(BALANCE_QUARANTINE)


def form_101(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Close the month and return its form 101 rows."""
    start, end, _ = report_period(report_date)
    jobs = jobs_for(spark, source_dir, "form-101")
    jobs.close_month(report_date)
    return jobs.warehouse.read_slice(F101, from_date=start, to_date=end)


def month_close(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """The month end to end from one call, export included; the report rows."""
    start, end, _ = report_period(report_date)
    jobs = jobs_for(spark, source_dir, "month-close")
    jobs.close_month(report_date, export_dir=f"{jobs.warehouse.root}/export")
    return jobs.warehouse.read_slice(F101, from_date=start, to_date=end)


def month_close_rerun(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """The month closed twice in a row into one export folder: all rows of the three
    marts and the run log, which starts from the earlier history."""
    jobs = jobs_for(spark, source_dir, "month-close-rerun")
    jobs.log.seed_from(read_table(spark, source_dir, "load_log"))
    for _ in range(2):
        jobs.close_month(report_date, export_dir=f"{jobs.warehouse.root}/export")
    tables = [jobs.warehouse.read(t).withColumn("source", F.lit(t.name)) for t in (TURNOVER, BALANCE, F101, LOG)]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return rows.select("source", *[c for c in rows.columns if c != "source"])


def export_form_101(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Export the report table to CSV; the file's rows read back with the report schema."""
    jobs = jobs_for(spark, source_dir, "export-form-101")
    jobs.close_month(report_date)
    path = jobs.export_form_101(f"{jobs.warehouse.root}/export")
    return read_csv_typed(spark, path, DM_F101_ROUND_F, sep=",", day_first=False)


def import_form_101(spark: SparkSession, source_dir: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Export the report, load the file into the second report table; that table."""
    jobs = jobs_for(spark, source_dir, "import-form-101")
    jobs.close_month(report_date)
    path = jobs.export_form_101(f"{jobs.warehouse.root}/export")
    jobs.import_form_101(path)
    return jobs.warehouse.read(F101_V2)


def form_101_series(spark: SparkSession, source_dir: str, report_dates: tuple[DateLike, ...] = QUARTER_REPORTS) -> DataFrame:
    """Form 101 for consecutive months from balances rolled over the whole span."""
    jobs = jobs_for(spark, source_dir, "form-101-series")
    jobs.close_months(list(report_dates))
    return jobs.warehouse.read(F101)
