"""Expressions that several operators need, as SQL text or as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(name: str, value: str, body: str) -> str:
    """SQL for `body` with `name` standing for `value`, which is evaluated once and not copied into a row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def spaced(text: str) -> str:
    """SQL for a text with each ASCII white space character replaced by a blank."""
    for control in "\t\n\x0b\f\r":
        text = f"replace({text}, '{control}', ' ')"
    return text


def words_of(flat: str) -> str:
    """SQL for the words of a text that `spaced` made: its runs of characters other than blanks."""
    return f"""IF(trim({flat}) = '', CAST(array() AS array<string>),
        split(trim({flat}), IF(contains({flat}, '  '), ' +', ' ')))"""


def whole_vector(vector: str | Column, dimensions: int, scale: int, largest: int) -> Column:
    """A vector's components times `scale`, rounded down to whole numbers.

    NULL if it is null, has another number of components, or has null or non-finite ones. A whole
    number beyond `largest` raises an error.
    """
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    bounded = F.transform(
        scaled, lambda x: F.when(F.abs(x) <= largest, x.cast("int")).otherwise(F.raise_error(F.lit("vector component too large")).cast("int"))
    )
    return F.when((F.size(column) == dimensions) & finite, bounded)
