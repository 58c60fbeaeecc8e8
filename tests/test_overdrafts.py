"""Overdraft alerts told while made-up postings arrive out of order."""

from __future__ import annotations

from ledgerwise import schemas as S
from ledgerwise.sources.warehouse import Warehouse
from ledgerwise.streaming.overdrafts import ALERTS, OverdraftStream
from tests.golden import A, OPEN, P, d, m

START, END = d("2018-01-01"), d("2018-01-31")


def watching(spark, balances=((1, 1, m("100"), d("2017-12-31")),)) -> OverdraftStream:
    versions = [(1, "30102", A, 1, 810, START, OPEN), (2, "40702", P, 1, 810, START, OPEN)]
    accounts, seeds = spark.createDataFrame(versions, S.MD_ACCOUNT_D), spark.createDataFrame(list(balances), S.FT_BALANCE_F)
    return OverdraftStream(Warehouse.fresh(spark, "overdrafts"), accounts, seeds, START, END)


def posted(spark, *rows):
    """Postings from (day, account credited, account debited, amount)."""
    return spark.createDataFrame([(d(day), credit, debit, m(amount), m(amount)) for day, credit, debit, amount in rows], S.FT_POSTING_F)


def told(stream: OverdraftStream) -> list:
    log = stream.warehouse.read(ALERTS).orderBy("batch_id", "account_rk", "on_date").collect()
    return [(r.batch_id, r.account_rk, r.on_date.day, r.status, int(r.balance_out)) for r in log]


def test_back_dated_postings_change_and_withdraw_alerts(spark):
    stream = watching(spark)
    batches = [
        posted(spark, ("2018-01-10", 1, None, "150"), ("2018-01-12", 1, None, "5")),
        posted(spark, ("2018-01-05", None, 1, "20")),
        posted(spark, ("2018-01-04", None, 1, "33")),
        posted(spark, ("2018-02-10", 1, None, "900")),
    ]
    for number, batch in enumerate(batches):
        stream.process_batch(batch, number)
    # The third batch lifts the balance of 01-10 above zero, and 01-12 becomes the first day below it.
    expected = [(0, 1, 10, "raised", -50), (1, 1, 10, "changed", -30), (2, 1, 10, "withdrawn", -30), (2, 1, 12, "raised", -2)]
    assert told(stream) == expected
    stream.process_batch(batches[2], 2)
    assert told(stream) == expected
    assert [(r.on_date.day, int(r.previous_balance), int(r.balance_out)) for r in stream.alerts().collect()] == [(12, 3, -2)]


def test_accounts_with_two_opening_balances_and_empty_batches_give_no_alert(spark):
    stream = watching(spark, [(1, 1, m("1"), d("2017-12-31")), (1, 1, m("2"), d("2017-12-31"))])
    stream.process_batch(posted(spark, ("2018-01-10", 1, 2, "150")), 0)
    stream.process_batch(posted(spark, ("2018-01-10", 1, 2, "1")).limit(0), 1)
    assert told(stream) == [(0, 2, 10, "raised", -150)]
