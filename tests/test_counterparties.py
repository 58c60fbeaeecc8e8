"""Estimated counterparties against exact counts, and sketches that grow by a day."""

from __future__ import annotations

from collections import defaultdict

from ledgerwise.plans import catalog
from ledgerwise.plans.jobs import LedgerJobs
from ledgerwise.sources.tables import BankTables, read_table
from ledgerwise.sources.warehouse import Warehouse


def exact(postings: list) -> dict:
    met = defaultdict(set)
    for p in postings:
        a, b = p.credit_account_rk, p.debet_account_rk
        if a is not None and b is not None and a != b:
            met[(a, p.oper_date.replace(day=1))].add(b)
            met[(b, p.oper_date.replace(day=1))].add(a)
    return {key: (len(m), len(set().union(*(o for (a, month), o in met.items() if a == key[0] and month <= key[1])))) for key, m in met.items()}


def close(found: int, true: int) -> bool:
    return abs(found - true) <= 0.05 * true


def test_counts_are_close_and_small_ones_exact(spark, data_root):
    folder = f"{data_root}/odd"
    postings = read_table(spark, folder, "ft_posting_f").where("credit_account_rk % 7 = 0 OR debet_account_rk = 101").distinct()
    jobs = LedgerJobs(Warehouse.fresh(spark, "counterparties"), BankTables.read(spark, folder))
    jobs.tables = type("Tables", (), {"postings": postings})()
    days = jobs.posting_days()
    jobs.fill_counterparties(days[:-1])
    earlier = jobs.counterparty_counts().count()
    jobs.fill_counterparties(days[-1:])
    found = {(r.account_rk, r.month): (r.counterparties, r.counterparties_to_date) for r in jobs.counterparty_counts().collect()}
    expected = exact(postings.collect())
    assert found.keys() == expected.keys() and earlier <= len(found)
    assert max(n for _, n in expected.values()) > 100
    assert all(close(found[key][i], expected[key][i]) for key in expected for i in (0, 1))


def test_ready_made_run(spark, data_root):
    assert catalog.counterparty_counts(spark, f"{data_root}/sf0.001").columns == ["month", "account_rk", "counterparties", "counterparties_to_date"]
