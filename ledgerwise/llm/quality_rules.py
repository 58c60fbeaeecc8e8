"""Rule-based quality filter: one projection of counts and ratios checked against a table of limits.

Every measure is a built-in expression over a text's words and lines; no user function runs.
Words are maximal runs of characters other than the ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.expressions import let, spaced, words_of

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine einer für im ist mit nicht sich und von zu "
    "au avec ce dans de des du en est et il la le les ou par pas pour que qui sur un une "
    "al como con del el es las lo los no para por se su una y"
).split()


def _measures(text: str) -> str:
    """SQL for a struct of the counts that the rules use."""
    stop_words = ", ".join(f"'{w}', '{w.capitalize()}'" for w in sorted(set(STOP_WORDS)))
    by_word = f"""struct(
        CAST(size(words) AS BIGINT) AS n_words,
        CAST(length(replace(flat, ' ', '')) AS BIGINT) AS word_chars,
        CAST(size(filter(words, w -> w IN ({stop_words}))) AS BIGINT) AS n_stop_words,
        {_repeat_words("words")} AS n_repeat_words)"""
    return let("flat", spaced(text), let("words", words_of("flat"), by_word))


def _repeat_words(words: str) -> str:
    """SQL for the number of words in three-word windows that occur more than once.

    Sorting the windows by hash puts equal ones side by side.
    """
    windows = f"""sort_array(transform(slice({words}, 1, greatest(size({words}) - 2, 0)),
        (w, i) -> struct(xxhash64(w, {words}[i + 1], {words}[i + 2]) AS hash, i AS at)))"""
    positions = """sort_array(transform(filter(windows, (w, i) ->
        w.hash = get(windows, i + 1).hash OR w.hash = get(windows, i - 1).hash), w -> w.at))"""
    covered = """aggregate(transform(positions, (at, i) -> least(3, coalesce(get(positions, i + 1) - at, 3))),
        0L, (total, n) -> total + n)"""
    return let("windows", windows, let("positions", positions, covered))


@dataclass(frozen=True)
class Rule:
    """A text passes if the value of `measure`, a SQL expression, is within the limits, both included."""

    name: str
    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def passes(self) -> str:
        limits = [f"{self.name} >= {self.at_least}D"] if self.at_least > float("-inf") else []
        limits += [f"{self.name} <= {self.at_most}D"] if self.at_most < float("inf") else []
        return "(" + " AND ".join(limits or ["true"]) + ")"


LINES = """transform(array(filter(split(text, '\n'), l -> trim(BOTH ' \t\x0b\f\r' FROM l) != '')), found -> struct(
    CAST(size(found) AS BIGINT) AS n_lines,
    CAST(size(found) - size(array_distinct(found)) AS BIGINT) AS n_dup_lines))[0]"""
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
RULES = (
    Rule("mean_word_length", "try_divide(word_chars, n_words)", at_least=2, at_most=14),
    Rule("symbol_ratio", "try_divide(n_symbols, n_words)", at_most=0.1),
    Rule("exclamation_ratio", "try_divide(n_exclamations, n_words)", at_most=0.1),
    Rule("stop_word_ratio", "try_divide(n_stop_words, n_words)", at_least=0.02),
    Rule("duplicate_line_ratio", "try_divide(n_dup_lines, n_lines)", at_most=0.3),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, ratios and verdict for every row of `docs` (doc_id, text); other columns are left out.

    `base_failed` marks texts of under 50 words and those of which repeated three-word windows
    cover more than half. `kept` needs the base rules and all of `rules` to pass. A null text
    counts as empty and is not kept.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    table = docs.select("doc_id", text).select(
        "doc_id",
        F.expr(_measures("text")).alias("by_word"),
        F.expr(LINES).alias("lines"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
    )
    table = table.select("*", "by_word.*", "lines.*")
    ratios = [F.expr(f"coalesce({r.measure}, 0D)").alias(r.name) for r in rules]
    table = table.select("doc_id", *COUNTS, F.expr(BASE_FAILED).alias("base_failed"), *ratios)
    verdict = " AND ".join(["NOT base_failed", *(r.passes() for r in rules)])
    return table.withColumn("kept", F.expr(verdict))
