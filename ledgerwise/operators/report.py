"""Form 101: the monthly turnover sheet per second-order ledger account.

Instead of one join chain per measure (opening, turnover and closing, each for
ruble, foreign and all accounts), the plan stacks the opening-day balances,
the closing-day balances and the period's turnovers, joins them once to the
account versions open in the period, and computes every measure with one
conditional aggregate per ledger number.  The aggregate is tiny (one row per
ledger) and is joined to the small chart of accounts last.

Multiplicity follows the bank's established report: an account with k versions
open in the period counts k times; a chart row repeated in all three of
(chapter, ledger_account, characteristic) multiplies ``balance_in_total``, and
every chart row with the same ledger number multiplies the other measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike, date_lit, report_period
from ledgerwise.functions.ledger import currency_class, ledger_prefix
from ledgerwise.functions.money import scaled_sum, to_money, zero_if_null
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.temporal import END, START, overlapping
from ledgerwise.schemas import DM_F101_ROUND_F, F101_MEASURES, MONEY

OPENING, TURNOVER, CLOSING = "in", "turn", "out"


def ledger_versions(accounts: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Account versions open at some point in the period, with their ledger."""
    return overlapping(accounts, start, end).select(
        "account_rk",
        "account_number",
        "currency_code",
        START,
        END,
        ledger_prefix(F.col("account_number")).alias("ledger_account"),
    )


def ledger_accounts_in_period(chart: DataFrame, accounts: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Each chart row paired with every version of its ledger open in the period."""
    c = bounded_broadcast(chart.select("chapter", "ledger_account", "characteristic"))
    return ledger_versions(accounts, start, end).join(c, "ledger_account").select(
        "chapter", "ledger_account", "characteristic", "account_rk", "account_number", "currency_code", START, END
    )


def ledger_pairs(
    accounts: DataFrame,
    opening: DataFrame | None,
    closing: DataFrame | None,
    turnover: DataFrame | None,
    start: DateLike,
    end: DateLike,
) -> DataFrame:
    """Every balance row and period turnover paired with each open version of its account.

    ``opening`` and ``closing`` are balance rows of the opening and closing day;
    ``turnover`` is cut to ``[start, end]`` and summed per account here.  A part given as None is left
    out, for measures that need only some of the facts.  Columns:
    ledger_account, currency_class, kind, a (balance or debit in rubles),
    b (credit in rubles).
    """
    no_credit = F.lit(None).cast(MONEY).alias("b")
    parts = []
    if opening is not None:
        parts.append(opening.select("account_rk", F.lit(OPENING).alias("kind"), F.col("balance_out_rub").alias("a"), no_credit))
    if turnover is not None:
        parts.append(
            turnover.where((F.col("on_date") >= date_lit(start)) & (F.col("on_date") <= date_lit(end)))
            .groupBy("account_rk")
            .agg(to_money(F.sum("debet_amount_rub")).alias("a"), to_money(F.sum("credit_amount_rub")).alias("b"))
            .select("account_rk", F.lit(TURNOVER).alias("kind"), "a", "b")
        )
    if closing is not None:
        parts.append(closing.select("account_rk", F.lit(CLOSING).alias("kind"), F.col("balance_out_rub").alias("a"), no_credit))
    facts = parts[0]
    for p in parts[1:]:
        facts = facts.unionByName(p)
    versions = ledger_versions(accounts, start, end).select(
        "account_rk", "ledger_account", currency_class(F.col("currency_code")).alias("currency_class")
    )
    return facts.join(bounded_broadcast(versions), "account_rk").select("ledger_account", "currency_class", "kind", "a", "b")


def ledger_measures(pairs: DataFrame) -> DataFrame:
    """Per ledger number: pair counts and the 12 unscaled sums.

    ``_rub`` sums ruble accounts, ``_val`` other non-NULL codes, ``_total`` all
    pairs, so a NULL currency code counts only in the total.  Empty or all-NULL
    sums are NULL.
    """
    kind, cls = F.col("kind"), F.col("currency_class")

    def total(k, value, part):
        cond = kind == k
        if part != "total":
            cond = cond & (cls == part)
        return F.sum(F.when(cond, F.col(value)))

    def count(k, part=None):
        cond = kind == k
        if part is not None:
            cond = cond & (cls == part)
        return F.count(F.when(cond, F.lit(1)))

    aggs = [
        count(OPENING).alias("n_in"),
        count(OPENING, "rub").alias("n_in_rub"),
        count(OPENING, "val").alias("n_in_val"),
        count(TURNOVER).alias("n_turn"),
        count(CLOSING).alias("n_out"),
    ]
    for name, k, value in (
        ("balance_in", OPENING, "a"),
        ("turn_deb", TURNOVER, "a"),
        ("turn_cre", TURNOVER, "b"),
        ("balance_out", CLOSING, "a"),
    ):
        for part in ("rub", "val", "total"):
            aggs.append(total(k, value, part).alias(f"{name}_{part}"))
    return pairs.groupBy("ledger_account").agg(*aggs)


def chart_multiplicity(chart: DataFrame) -> DataFrame:
    """Distinct chart rows with ``same_rows`` (rows equal in all three keys) and
    ``ledger_rows`` (rows with that ledger number)."""
    keys = ["chapter", "ledger_account", "characteristic"]
    distinct = chart.groupBy(*keys).agg(F.count(F.lit(1)).alias("same_rows"))
    return distinct.withColumn("ledger_rows", F.sum("same_rows").over(Window.partitionBy("ledger_account")))


def ledger_multiplicity(chart: DataFrame) -> DataFrame:
    """Ledger numbers of the chart with the number of chart rows carrying each."""
    return chart.groupBy("ledger_account").agg(F.count(F.lit(1)).alias("ledger_rows"))


def _scaled(columns, count_col="ledger_rows"):
    return [scaled_sum(F.col(c), F.col(count_col)).alias(c) for c in columns]


def form_101_rows(measures: DataFrame, chart: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The report rows: chart rows whose ledger has an opening pair."""
    chart_rows = bounded_broadcast(chart_multiplicity(chart.select("chapter", "ledger_account", "characteristic")))
    rows = measures.where(F.col("n_in") > 0).join(chart_rows, "ledger_account")
    values = {}
    for m in DM_F101_ROUND_F.fieldNames()[5:]:
        if m.startswith("r_"):
            values[m] = F.lit(None).cast(MONEY)
        elif m == "balance_in_total":
            values[m] = scaled_sum(F.col(m), F.col("same_rows"))
        else:
            values[m] = scaled_sum(F.col(m), F.col("ledger_rows"))
    return rows.select(
        date_lit(start).alias("from_date"),
        date_lit(end).alias("to_date"),
        "chapter",
        F.col("ledger_account").cast("int").alias("ledger_account"),
        "characteristic",
        *[values[m].alias(m) for m in DM_F101_ROUND_F.fieldNames()[5:]],
    )


def form_101(
    chart: DataFrame,
    accounts: DataFrame,
    opening: DataFrame,
    closing: DataFrame,
    turnover: DataFrame,
    report_date: DateLike,
) -> DataFrame:
    """Form 101 for the month before ``report_date``.

    ``opening`` must hold the balance rows of the day before the period,
    ``closing`` those of its last day; ``turnover`` may hold any days.
    """
    start, end, _ = report_period(report_date)
    measures = ledger_measures(ledger_pairs(accounts, opening, closing, turnover, start, end))
    return form_101_rows(measures, chart, start, end)


def _per_ledger(measures: DataFrame, chart: DataFrame, condition, columns) -> DataFrame:
    counts = bounded_broadcast(ledger_multiplicity(chart))
    return measures.where(condition).join(counts, "ledger_account").select(
        F.col("ledger_account").cast("int").alias("ledger_account"), *_scaled(columns)
    )


def ledger_opening(measures: DataFrame, chart: DataFrame) -> DataFrame:
    """Opening balance per ledger, ruble and foreign accounts."""
    cond = (F.col("n_in_rub") + F.col("n_in_val")) > 0
    return _per_ledger(measures, chart, cond, ["balance_in_rub", "balance_in_val"])


def ledger_turnover(measures: DataFrame, chart: DataFrame) -> DataFrame:
    """Debit and credit turnover per ledger, opening balance or not."""
    cols = [f"turn_{s}_{p}" for s in ("deb", "cre") for p in ("rub", "val", "total")]
    return _per_ledger(measures, chart, F.col("n_turn") > 0, cols)


def ledger_closing(measures: DataFrame, chart: DataFrame) -> DataFrame:
    """Closing balance per ledger, ruble, foreign and all accounts."""
    cols = [f"balance_out_{p}" for p in ("rub", "val", "total")]
    return _per_ledger(measures, chart, F.col("n_out") > 0, cols)


def report_dropped_ledgers(measures: DataFrame, chart: DataFrame) -> DataFrame:
    """Chart ledgers with turnover in the period but no opening balance row,
    which the report therefore leaves out."""
    cond = (F.col("n_turn") > 0) & (F.col("n_in") == 0)
    return _per_ledger(measures, chart, cond, ["turn_deb_total", "turn_cre_total"])


def ledger_spine(report: DataFrame) -> DataFrame:
    """The report's row set with its total opening balance."""
    return report.select("from_date", "to_date", "chapter", "ledger_account", "characteristic", "balance_in_total")


def report_changes(submitted: DataFrame, restated: DataFrame) -> DataFrame:
    """Every figure that differs between two versions of one period's report.

    NULL differs from 0 but not from NULL; ``change`` counts NULL as 0.
    """
    row = ["chapter", "ledger_account", "characteristic"]

    def figures(report: DataFrame, version: str) -> DataFrame:
        measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias(version)) for m in F101_MEASURES])
        return report.select(*row, F.inline(measures))

    both = figures(submitted, "submitted").unionByName(figures(restated, "restated"), allowMissingColumns=True)
    both = both.groupBy(*row, "measure").agg(F.max("submitted").alias("submitted"), F.max("restated").alias("restated"))
    change = to_money(zero_if_null(F.col("restated")) - zero_if_null(F.col("submitted")))
    return both.where(~F.col("submitted").eqNullSafe(F.col("restated"))).withColumn("change", change)


def with_subtotals(rows: DataFrame) -> DataFrame:
    """Form 101 rows with totals for each three-digit ledger group and each chapter, by characteristic.

    A measure's total ignores NULL and is NULL if all its values are. ``level`` tells rows of ledgers, groups and
    chapters apart.
    """
    report = ["from_date", "to_date", "chapter", "characteristic"]
    measures = [m for m in F101_MEASURES if not m.startswith("r_")]
    group = (F.col("ledger_account") / 100).cast("int").alias("ledger_group")
    ledgers = rows.select(F.lit("ledger").alias("level"), *report, group, "ledger_account", *measures)
    totals = ledgers.groupingSets([[*report, "ledger_group"], report], *report, "ledger_group").agg(
        F.grouping("ledger_group").alias("whole"), *(to_money(F.sum(m)).alias(m) for m in measures)
    )
    level = F.when(F.col("whole") == 1, "chapter").otherwise("group").alias("level")
    totals = totals.select(level, *report, "ledger_group", F.lit(None).cast("int").alias("ledger_account"), *measures)
    return ledgers.unionByName(totals).select("from_date", "to_date", "level", "chapter", "characteristic", "ledger_group", "ledger_account", *measures)
