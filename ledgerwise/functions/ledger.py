"""Ledger keys and currency classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.schemas import RUBLE_CODES


def ledger_prefix(account_number: Column) -> Column:
    """Second-order ledger account: the first five characters as an integer.

    A prefix that is not a number raises an error rather than dropping the
    account from the report.
    """
    prefix = F.substring(account_number, 1, 5)
    number = prefix.try_cast("int")
    return F.when(
        account_number.isNotNull() & number.isNull(),
        F.raise_error(F.concat(F.lit("account number with a non-numeric ledger prefix: '"), account_number, F.lit("'"))).cast("int"),
    ).otherwise(number)


def is_ruble(currency_code: Column) -> Column:
    """True for ruble codes, False for other codes, NULL for a NULL code."""
    return currency_code.isin(*RUBLE_CODES)


def currency_class(currency_code: Column) -> Column:
    """'rub' for ruble codes, 'val' for any other code, NULL for a NULL code."""
    return F.when(is_ruble(currency_code), F.lit("rub")).when(~is_ruble(currency_code), F.lit("val"))
