"""Jobs that compute a mart slice, write it and log the step.

Every fill replaces exactly its own slices (a day of the turnover or balance
mart, a period of form 101), so rerunning a job gives the same marts and only
appends log rows.  Data is written first and logged after; a failed step
leaves no log row and is rerun.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, as_date, date_lit, days_between, report_period, shift_days
from ledgerwise.operators import balance as B
from ledgerwise.operators import intervals as I
from ledgerwise.operators import report as R
from ledgerwise.operators.activity import counterparty_counts, counterparty_sketches
from ledgerwise.operators.dimension import compare_accounts, updated_accounts
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.temporal import valid_on
from ledgerwise.operators.turnover import account_turnover
from ledgerwise.sources.audit import AuditLog, Clock, Step, report_label, utc_now
from ledgerwise.sources.csv import read_csv_inferred, read_csv_typed, write_csv_file
from ledgerwise.sources.tables import BankTables
from ledgerwise.sources.warehouse import (
    ACCOUNT_QUARANTINE,
    BACKFILL_STARTS,
    BALANCE,
    BALANCE_QUARANTINE,
    COUNTERPARTIES,
    DETAIL,
    F101,
    F101_V2,
    TURNOVER,
    TableSpec,
    Warehouse,
)
from ledgerwise.schemas import DM_F101_ROUND_F

SEED_DAY = dt.date(2017, 12, 31)
EXPORT_FILE = "f101.csv"
DAYS_PER_WRITE = 16


@dataclass(frozen=True)
class BankFile:
    """How the bank delivers one detail table: delimiter, code page, log stage, and
    whether quoted texts may hold line breaks, which keeps Spark from splitting the file."""

    sep: str
    encoding: str
    stage_name: str
    multi_line: bool = False


# The bank's delivery formats: opening balances comma-delimited, the currency
# dictionary in the Windows Latin code page, everything else semicolon-delimited
# UTF-8.  Postings are logged as a regular load, the rest as first loads.
BANK_FILES = {
    "ft_posting_f": BankFile(";", "utf-8", "load data"),
    "ft_balance_f": BankFile(",", "utf-8", "first load data"),
    "md_account_d": BankFile(";", "utf-8", "first load data"),
    "md_exchange_rate_d": BankFile(";", "utf-8", "first load data"),
    "md_ledger_account_s": BankFile(";", "utf-8", "first load data", multi_line=True),
    "md_currency_d": BankFile(";", "cp1252", "first load data", multi_line=True),
}


class LedgerJobs:
    """The bank's load, daily and monthly jobs over one warehouse."""

    def __init__(self, warehouse: Warehouse, tables: BankTables, clock: Clock = utc_now):
        self.warehouse = warehouse
        self.tables = tables
        self.log = AuditLog(warehouse, clock)
        self.clock = clock

    # loads -------------------------------------------------------------------

    def load_table(
        self,
        name: str,
        path: str,
        sep: str,
        encoding: str = "utf-8",
        stage_name: str = "load data",
        description: str | None = "",
        multi_line: bool = False,
    ) -> DataFrame:
        """Replace detail table ``name`` from a headed delimited file and log it.

        The file is read with the table's declared schema (dates day first);
        a non-empty value that does not parse fails the load, and nothing is
        written or logged.  A table without a declared schema takes the file's
        columns, with types that fit their values.  Returns the loaded table as
        written.
        """
        spec = DETAIL.get(name)
        t_start = self.clock()
        spark = self.warehouse.spark
        if spec is None:
            rows = read_csv_inferred(spark, path, sep, encoding, multi_line=multi_line)
            spec = TableSpec("ds", name, rows.schema)
        else:
            rows = read_csv_typed(spark, path, spec.schema, sep, encoding, day_first=True, multi_line=multi_line)
        self.warehouse.replace(spec, rows)
        self.log.append([Step("ds", name, stage_name, t_start, self.clock(), description)])
        return self.warehouse.read(spec)

    def load_bank_file(self, name: str, path: str, description: str | None = "") -> DataFrame:
        """Replace detail table ``name`` from a file in the bank's format for it."""
        f = BANK_FILES[name]
        return self.load_table(name, path, f.sep, f.encoding, f.stage_name, description, f.multi_line)

    def reload_all(self, paths: dict[str, str]) -> DataFrame:
        """Replace each named detail table from its file; rows loaded per table.

        Tables are loaded one after another, each logged on success, so a
        failed file leaves the tables before it loaded and logged.
        """
        counts = []
        for name, path in paths.items():
            loaded = self.load_bank_file(name, path)
            counts.append(("ds", name, loaded.count()))
        return self.warehouse.spark.createDataFrame(counts, "schema_name string, table_name string, rows_loaded bigint")

    def update_accounts(self, extract: DataFrame, day: DateLike) -> DataFrame:
        """Bring the warehouse's account versions up to date from a full extract as of ``day``.

        Accounts with several open versions or extract rows stay as they are and
        are listed in the quarantine table.  Applying an extract again changes
        nothing.  Returns the table as written.
        """
        t_start = self.clock()
        spec = DETAIL["md_account_d"]
        known = self.warehouse.read(spec)
        compared = compare_accounts(known, extract).checkpoint()
        versions = updated_accounts(known, compared, day).checkpoint()
        self.warehouse.replace(ACCOUNT_QUARANTINE, compared.where("quarantined"))
        self.warehouse.replace(spec, versions)
        self.log.append([Step("ds", spec.name, "load data", t_start, self.clock(), report_label(as_date(day)))])
        return self.warehouse.read(spec)

    # turnover ----------------------------------------------------------------

    def posting_days(self, start: DateLike | None = None, end: DateLike | None = None) -> list[dt.date]:
        """Days with at least one posting (a calendar-sized list)."""
        p = self.tables.postings
        if start is not None:
            p = p.where(F.col("oper_date") >= date_lit(start))
        if end is not None:
            p = p.where(F.col("oper_date") <= date_lit(end))
        return sorted(r[0] for r in p.select("oper_date").distinct().collect())

    def fill_turnover(self, days: list[DateLike], posting_days: list[DateLike] | None = None) -> None:
        """Replace the turnover mart's slices for ``days``, one log row per day.

        All days are computed in one plan; each day uses its own account
        versions and rates.  A requested day without postings is emptied.
        ``posting_days``, when the caller already knows it, lists the days
        that have postings and saves a scan.
        """
        days = sorted({as_date(d) for d in days})
        if not days:
            return
        t = self.tables
        postings = t.postings.where(F.col("oper_date").isin(days))
        start = self.clock()
        rows = account_turnover(postings, t.accounts, t.rates, days[0], days[-1])
        if posting_days is None:
            posting_days = self.posting_days(days[0], days[-1])
        wanted = set(days)
        present = [{"on_date": as_date(d)} for d in posting_days if as_date(d) in wanted]
        self.warehouse.overwrite_slices(TURNOVER, rows, [{"on_date": d} for d in days], present)
        end = self.clock()
        self.log.append(
            [Step("dm", TURNOVER.name, "load data for", start, end, report_label(d)) for d in days]
        )

    def fill_turnover_range(self, start: DateLike | None = None, end: DateLike | None = None) -> list[dt.date]:
        """Fill turnover for every posting day in ``[start, end]``; returns the days."""
        days = self.posting_days(start, end)
        self.fill_turnover(days, posting_days=days)
        return days

    def fill_turnover_days(self, start: DateLike, end: DateLike) -> None:
        """Fill turnover for every calendar day of ``[start, end]``."""
        self.fill_turnover(days_between(start, end))

    # counterparties ----------------------------------------------------------

    def fill_counterparties(self, days: list[DateLike]) -> None:
        """Replace the counterparty sketches of ``days``; only these days' postings are read."""
        slices = [{"on_date": as_date(d)} for d in days]
        if slices:
            postings = self.tables.postings.where(F.col("oper_date").isin([s["on_date"] for s in slices]))
            self.warehouse.overwrite_slices(COUNTERPARTIES, counterparty_sketches(postings), slices)

    def counterparty_counts(self) -> DataFrame:
        """Different counterparties per account and month and to date, from the stored sketches."""
        return counterparty_counts(self.warehouse.read(COUNTERPARTIES))

    # balances ----------------------------------------------------------------

    def seed_balances(self, rate_date: DateLike = SEED_DAY) -> None:
        """Fill the balance mart's seed days from the opening balances, valued at
        ``rate_date``.  Only the days the opening balances carry are replaced, so
        rerunning an early month leaves later months' balances in place."""
        seed = B.opening_balance(self.tables.balances, self.tables.rates, rate_date)
        days = self.tables.balances.select("on_date").distinct().where(F.col("on_date").isNotNull())
        slices = [{"on_date": r[0]} for r in days.collect()]
        self.warehouse.overwrite_slices(BALANCE, seed, slices, slices)

    def fill_balance_day(self, day: DateLike) -> None:
        """Roll the balance mart forward to ``day`` from the day before."""
        day = as_date(day)
        start = self.clock()
        previous = self.warehouse.read_slice(BALANCE, on_date=shift_days(day, -1))
        turnover = self.warehouse.read_slice(TURNOVER, on_date=day)
        rows = B.roll_forward(self.tables.accounts, previous, turnover, day)
        # The day has rows exactly when some account version is valid on it.
        present = [] if valid_on(self.tables.accounts, day).isEmpty() else [{"on_date": day}]
        self.warehouse.overwrite_slices(BALANCE, rows, [{"on_date": day}], present)
        self.log.append([Step("dm", BALANCE.name, "load data", start, self.clock(), report_label(day))])

    def _turnover_between(self, start: dt.date, end: dt.date) -> DataFrame:
        mart = self.warehouse.read(TURNOVER)
        return mart.where((F.col("on_date") >= date_lit(start)) & (F.col("on_date") <= date_lit(end)))

    def backfill(self, start: DateLike, end: DateLike, resume_from: DateLike | None = None) -> None:
        """Fill the balance mart for every day of ``[start, end]`` in one plan.

        The seed is the mart's slice of the day before ``start`` and turnover is
        read from the turnover mart.  Accounts that would get two rows on one
        day are quarantined over the whole range and written to the quarantine
        table.  With ``resume_from``, only days from that one on are recomputed,
        rolling forward from the mart's slice of the day before it.  Days are written
        and logged some weeks at a time, so an interrupted run can be resumed part-way.
        """
        start, end = as_date(start), as_date(end)
        first = as_date(resume_from) if resume_from is not None else start
        if first > end:
            return
        self._mark_start(start, end, first)
        accounts = self.tables.accounts
        turnover = self._turnover_between(start, end)
        seed = self.warehouse.read_slice(BALANCE, on_date=shift_days(start, -1))
        # Only days on which a balance can change are worked out and stored; the others are listed when they are written.
        changes = I.changes(accounts, turnover, seed, start, end).checkpoint()
        # These are few as a rule; broadcasting them spares a shuffle of all turnover.
        ambiguous = bounded_broadcast(changes.where("ambiguous").select("account_rk").distinct())
        dubious = [t.join(ambiguous, "account_rk", "left_semi") for t in (accounts, turnover, seed)]
        held = B.quarantine(B.daily_inputs(*dubious, start, end)).checkpoint()
        if first > start:
            previous = self.warehouse.read_slice(BALANCE, on_date=shift_days(first, -1))
            changes = I.changes(accounts, turnover, previous, first, end).join(held.select("account_rk"), "account_rk", "left_anti").checkpoint()
            self._withdraw(held, start, shift_days(first, -1))
        self.warehouse.overwrite_slices(
            BALANCE_QUARANTINE,
            held.withColumn("from_date", date_lit(start)).withColumn("to_date", date_lit(end)),
            [{"from_date": start, "to_date": end}],
            None,
        )
        ranges = changes.where("NOT ambiguous")
        present = {r[0] for r in I.daily_balances(ranges, first, end).select("on_date").distinct().collect()}
        days = days_between(first, end)
        for part in (days[at : at + DAYS_PER_WRITE] for at in range(0, len(days), DAYS_PER_WRITE)):
            t_start = self.clock()
            rows = I.daily_balances(ranges, part[0], part[-1])
            self.warehouse.overwrite_slices(BALANCE, rows, [{"on_date": d} for d in part], [{"on_date": d} for d in part if d in present])
            t_end = self.clock()
            self.log.append([Step("dm", BALANCE.name, "load data", t_start, t_end, report_label(d)) for d in part])

    def balance_intervals(self, start: DateLike, end: DateLike) -> DataFrame:
        """Balances of ``[start, end]`` as ranges, from the marts' turnover and the seed of the day before."""
        seed = self.warehouse.read_slice(BALANCE, on_date=shift_days(as_date(start), -1))
        return I.balance_intervals(self.tables.accounts, self._turnover_between(as_date(start), as_date(end)), seed, start, end)

    def _mark_start(self, start: dt.date, end: dt.date, first: dt.date) -> None:
        mark = self.warehouse.spark.createDataFrame([(start, end, self.clock(), first)], BACKFILL_STARTS.schema)
        mark.write.mode("append").parquet(self.warehouse.path(BACKFILL_STARTS))

    def _withdraw(self, held: DataFrame, start: dt.date, end: dt.date) -> None:
        """Take quarantined accounts out of the balance slices of ``[start, end]``."""
        mart = self.warehouse.read(BALANCE).where(F.col("on_date").between(date_lit(start), date_lit(end)))
        ids = held.select("account_rk")
        days = [{"on_date": r[0]} for r in mart.join(ids, "account_rk", "left_semi").select("on_date").distinct().collect()]
        if days:
            touched = mart.where(F.col("on_date").isin([d["on_date"] for d in days]))
            self.warehouse.overwrite_slices(BALANCE, touched.join(ids, "account_rk", "left_anti").checkpoint(), days)

    def completed_balance_days(self, start: DateLike, end: DateLike) -> set[dt.date]:
        """Days of the range logged as done since the last backfill that had to fill them began."""
        starts = self.warehouse.read(BACKFILL_STARTS)
        same = (F.col("from_date") == date_lit(start)) & (F.col("to_date") == date_lit(end))
        begun = starts.where(same).groupBy(F.coalesce("first_day", "from_date").alias("first")).agg(F.max("started").alias("started")).collect()
        days = self.log.completed_days(BALANCE.name, "load data")
        days = days.where((F.col("day") >= date_lit(start)) & (F.col("day") <= date_lit(end))).collect()
        return {d.day for d in days if all(d.started >= run.started for run in begun if run.first <= d.day)}

    def resume_backfill(self, start: DateLike, end: DateLike) -> dt.date | None:
        """Finish an interrupted backfill from the first day not logged as done.

        Returns that day, or None when every day is logged.
        """
        done = self.completed_balance_days(start, end)
        todo = [d for d in days_between(start, end) if d not in done]
        if not todo:
            return None
        self.backfill(start, end, resume_from=todo[0])
        return todo[0]

    def refresh_late_day(self, day: DateLike, start: DateLike, end: DateLike) -> None:
        """After late postings for ``day``: refill its turnover, then every
        balance day from ``day`` to ``end`` of the backfill range ``[start, end]``."""
        self.fill_turnover([day])
        self.backfill(start, end, resume_from=day)

    # form 101 ----------------------------------------------------------------

    def form_101(self, report_date: DateLike) -> DataFrame:
        """Form 101 rows for the month before ``report_date``, from the marts."""
        start, end, opening_day = report_period(report_date)
        return R.form_101(
            self.tables.chart,
            self.tables.accounts,
            self.warehouse.read_slice(BALANCE, on_date=opening_day),
            self.warehouse.read_slice(BALANCE, on_date=end),
            self._turnover_between(start, end),
            report_date,
        )

    def fill_form_101(self, report_date: DateLike) -> None:
        """Replace the report's (from_date, to_date) slice and log it."""
        start, end, _ = report_period(report_date)
        t_start = self.clock()
        rows = self.form_101(report_date).checkpoint()
        present = [{"from_date": start, "to_date": end}] if not rows.isEmpty() else []
        self.warehouse.overwrite_slices(F101, rows, [{"from_date": start, "to_date": end}], present)
        self.log.append([Step("dm", F101.name, "load data", t_start, self.clock(), report_label(as_date(report_date)))])

    def restate_form_101(self, report_date: DateLike, late_day: DateLike) -> DataFrame:
        """After late postings for ``late_day``, bring the month's marts and report up
        to date; every report figure that changed since the report was filled."""
        start, end, _ = report_period(report_date)
        submitted = self.warehouse.read_slice(F101, from_date=start, to_date=end).checkpoint()
        self.refresh_late_day(late_day, start, end)
        self.fill_form_101(report_date)
        return R.report_changes(submitted, self.warehouse.read_slice(F101, from_date=start, to_date=end))

    def export_form_101(self, out_dir: str) -> str:
        """Write the whole report table, all periods, as one headed CSV file in place of the last export."""
        path = f"{out_dir.rstrip('/')}/{EXPORT_FILE}"
        t_start = self.clock()
        write_csv_file(self.warehouse.read(F101), path)
        self.log.append([Step("dm", F101.name, "export data", t_start, self.clock(), "export data to local csv")])
        return path

    def import_form_101(self, path: str) -> None:
        """Load an exported report file into the second report table."""
        t_start = self.clock()
        rows = read_csv_typed(self.warehouse.spark, path, DM_F101_ROUND_F, sep=",", encoding="utf-8", day_first=False)
        self.warehouse.replace(F101_V2, rows)
        self.log.append([Step("dm", F101_V2.name, "f101_v2", t_start, self.clock(), "")])

    # whole runs --------------------------------------------------------------

    def close_month(self, report_date: DateLike, export_dir: str | None = None, seed_day: DateLike = SEED_DAY) -> None:
        """Close the month before ``report_date`` end to end: daily turnover,
        the balance seed, the daily balances, form 101 and its export."""
        start, end, opening_day = report_period(report_date)
        self.fill_turnover_days(start, end)
        if as_date(opening_day) == as_date(seed_day):
            self.seed_balances(seed_day)
        self.backfill(start, end)
        self.fill_form_101(report_date)
        if export_dir is not None:
            self.export_form_101(export_dir)

    def close_months(self, report_dates: list[DateLike], seed_day: DateLike = SEED_DAY) -> None:
        """Several consecutive months: balances rolled over the whole span in one
        run (quarantine over the whole span), then one report per month."""
        periods = [report_period(d) for d in report_dates]
        start = min(p[0] for p in periods)
        end = max(p[1] for p in periods)
        self.fill_turnover_days(start, end)
        self.seed_balances(seed_day)
        self.backfill(start, end)
        for d in report_dates:
            self.fill_form_101(d)
