"""Account statements: postings beside the balances they moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.dates import DateLike
from ledgerwise.operators.intervals import changes, with_opening
from ledgerwise.operators.joins import bounded_broadcast
from ledgerwise.operators.temporal import END, latest_valid
from ledgerwise.operators.turnover import account_turnover, postings_between


def account_statements(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, seed: DataFrame, start: DateLike, end: DateLike
) -> DataFrame:
    """One row for each side of each posting of ``[start, end]``, with the account's balance before and after that day.

    ``seed`` holds the balance rows of the day before ``start``. Sides without an account, on days on which
    it has no valid version, or of an account whose balances are ambiguous, have no row. A counterparty
    without a valid version has no number. Repeated postings repeat their rows.
    """
    postings = postings_between(postings, start, end)

    def side(name: str, own: str, other: str):
        values = F.col(f"{own}_account_rk"), F.col(f"{other}_account_rk"), F.col(f"{own}_amount")
        return F.struct(F.lit(name).alias("side"), *(v.alias(c) for v, c in zip(values, ("account_rk", "counterparty_rk", "amount"))))

    sides = F.array(side("db", "debet", "credit"), side("cr", "credit", "debet"))
    legs = postings.select(F.col("oper_date").alias("on_date"), F.inline(sides))
    active = legs.select("on_date", "account_rk").where(F.col("account_rk").isNotNull())
    numbers = latest_valid(active, accounts, "account_rk", "on_date", END, "account_number", "currency_rk")
    numbers = numbers.select("on_date", "account_rk", "version.account_number")
    # A day with postings always begins a range, so balances are looked up without listing the other days.
    ranges = changes(accounts, account_turnover(postings, accounts, rates, start, end), seed, start, end)
    held = with_opening(ranges, seed, start).where("NOT ambiguous").withColumnRenamed("from_date", "on_date")
    own = bounded_broadcast(held.join(numbers, ["on_date", "account_rk"]).select("on_date", "account_rk", "account_number", "balance_in", "balance_out").checkpoint())
    others = numbers.select("on_date", F.col("account_rk").alias("counterparty_rk"), F.col("account_number").alias("counterparty_number"))
    rows = legs.join(own, ["on_date", "account_rk"]).join(bounded_broadcast(others.checkpoint()), ["on_date", "counterparty_rk"], "left")
    return rows.select(
        "account_rk", "account_number", "on_date", "side", "amount", "counterparty_rk", "counterparty_number", "balance_in", "balance_out"
    )
