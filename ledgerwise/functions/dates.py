"""Date helpers: report periods, day-first parsing and day series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    """A Python date from an ISO text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value))


def shift_days(value: DateLike, days: int) -> dt.date:
    return as_date(value) + dt.timedelta(days=days)


def add_months(value: DateLike, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day, as SQL does."""
    d = as_date(value)
    index = d.year * 12 + (d.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (first_next - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day))


def report_period(report_date: DateLike) -> tuple[dt.date, dt.date, dt.date]:
    """(from_date, to_date, opening_day) of the report due on ``report_date``.

    from = report date minus one month, to = report date minus one day, and the
    opening balance is the one of the day before ``from``.  The report date is
    not required to be the first of a month.
    """
    from_date = add_months(report_date, -1)
    to_date = shift_days(report_date, -1)
    return from_date, to_date, shift_days(from_date, -1)


def days_between(start: DateLike, end: DateLike) -> list[dt.date]:
    """Consecutive days, both ends included (a calendar, not data)."""
    a, b = as_date(start), as_date(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def date_series(start: Column, end: Column) -> Column:
    """Array of consecutive days from ``start`` to ``end``, both included."""
    return F.sequence(start, end, F.expr("interval 1 day"))


# Day-first text styles found in bank files, tried in this order; ISO last.
DAY_FIRST_PATTERNS = ("d.M.yyyy", "d-M-yyyy", "d/M/yyyy", "yyyy-M-d")


def parse_day_first(text: Column, what: str = "date") -> Column:
    """Parse day-first date text; blanks around it are ignored.

    Empty or all-blank text gives NULL.  Text that matches no style, or names an
    impossible day such as 31.02.2018, raises an error instead of turning into
    NULL or a shifted date.
    """
    t = F.trim(text)
    parsed = F.coalesce(*[F.try_to_date(t, p) for p in DAY_FIRST_PATTERNS])
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit(None).cast("date"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'"))).cast("date"))
        .otherwise(parsed)
    )
