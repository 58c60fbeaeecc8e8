"""Money arithmetic as Spark column expressions.

Spark's decimal rules lose digits silently once a result needs more than 38
digits: a raw ``sum`` of ``decimal(23,8)`` is ``decimal(33,8)``, and that times a
``decimal(14,8)`` rate would be cut to scale 6.  These helpers bring sums back to
``decimal(23,8)`` before multiplying, so every product is an exact
``decimal(38,16)`` that is rounded once, half away from zero, to 8 places.
Casting to a too-narrow decimal raises under ANSI mode, as a database would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.schemas import ACTIVE, MONEY, PASSIVE, RATE

def one_rate() -> Column:
    """The factor 1 typed as a rate."""
    return F.lit(1).cast(RATE)


def to_money(c: Column) -> Column:
    """Round to 8 places, half away from zero, as ``decimal(23,8)``."""
    return c.cast(MONEY)


def rate_factor(rate: Column) -> Column:
    """Conversion factor: the rate, or 1 when there is no usable rate."""
    return F.coalesce(rate.cast(RATE), one_rate())


def convert_to_rub(amount: Column, rate: Column) -> Column:
    """Amount valued in rubles; a missing or NULL rate counts as factor 1."""
    return to_money(to_money(amount) * rate_factor(rate))


def times_rate(amount: Column, rate: Column) -> Column:
    """Amount times the rate exactly, rounded once; NULL rate gives NULL."""
    return to_money(to_money(amount) * rate.cast(RATE))


def zero_if_null(c: Column) -> Column:
    """A missing balance or turnover counts as 0."""
    return F.coalesce(c, F.lit(0).cast(MONEY))


def type_sign(char_type: Column) -> Column:
    """+1 for an active account, -1 for a passive one, NULL for any other letter.

    Only the exact Cyrillic letters count; a Latin ``A``, a blank or NULL does not.
    """
    return F.when(char_type == F.lit(ACTIVE), F.lit(1)).when(char_type == F.lit(PASSIVE), F.lit(-1))


def signed_balance(char_type: Column, previous: Column, debit: Column, credit: Column) -> Column:
    """Closing balance: active p + d - c, passive p - d + c, otherwise NULL."""
    p, d, c = zero_if_null(previous), zero_if_null(debit), zero_if_null(credit)
    return to_money(
        F.when(char_type == F.lit(ACTIVE), p + d - c).when(char_type == F.lit(PASSIVE), p - d + c)
    )


def scaled_sum(total: Column, count: Column) -> Column:
    """A money sum multiplied by a row count, exactly, back to ``decimal(23,8)``."""
    return to_money(to_money(total) * count.cast("int"))
