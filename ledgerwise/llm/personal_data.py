"""Personal data: known formats by pattern matching, further identifiers by the contexts they stand in.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual formats are the
seeds. The words around seeds form lexical patterns. Spark scores patterns and instances in turn:
a pattern by the share of its instances that are known, an unknown identifier by its patterns.
Patterns that end with a high score mark identifiers of other formats in the same contexts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed, limit_batches, small_enough

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits that starts no address is taken whole, so long runs are read once.
IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
# A word with a digit or an at sign, which may be an identifier of another format.
IDENTIFIER = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
# Groups of digits with a blank between them are one number, unless punctuation ends the first.
DIGIT_GROUP = re.compile(r"[(+]*+[0-9]++(?:[()./-]++[0-9]++)*+\)?([^\w\s@]*+)")
LEAST_DIGITS = 4
WORD = re.compile(r"\w+")
CONTEXT_CHARS = 60

SPAN = "struct<kind: string, start: int, end: int>"
FOUND = f"spans array<{SPAN}>, mentions array<struct<kind: string, start: int, end: int, value: string, left: string, right: string>>"
BROADCAST_DOCUMENTS = 500_000


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the seeds in a text, by kind and start, in code points with the end excluded."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if m[1] and all(len(p) < 9 and int(p) < 256 for p in _parts(m[1]))]
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def _parts(address: str) -> list[str]:
    return [part.lstrip("0") or "0" for part in address.split(".")]


def _may_identify(value: str) -> bool:
    return "@" in value or sum("0" <= c <= "9" for c in value) >= LEAST_DIGITS


def _with_brackets(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the bracket before or after it that belongs to one inside."""
    more = text.count("(", start, end) - text.count(")", start, end)
    return start - (more < 0 and text[start - 1 : start] == "("), end + (more > 0 and text[end : end + 1] == ")")


def _mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """Seeds, and words or numbers that may be identifiers and touch no seed, with two words before and one after."""
    taken = sorted((start, end) for _, start, end in spans)
    free, place, open_end = [], 0, None
    for m in IDENTIFIER.finditer(text):
        value = m[0].strip(".,;:!?\"'()[]{}<>")
        start = m.start() + m[0].find(value)
        end = start + len(value)
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        if place < len(taken) and taken[place][0] < end:
            continue
        group = DIGIT_GROUP.fullmatch(m[0])
        if group and open_end == m.start() - 1 and text[open_end] == " ":
            free[-1][1] = end
        else:
            free.append([start, end])
        open_end = m.end() if group and not group[1] else None
    others = [(None, *_with_brackets(text, start, end)) for start, end in free if _may_identify(text[start:end])]
    rows = []
    for kind, start, end in [*spans, *others]:
        left = WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())[-2:]
        right = WORD.findall(text[end : end + CONTEXT_CHARS].lower())[:1]
        rows.append((kind, start, end, text[start:end], " ".join(left), " ".join(right)))
    return rows


def mentions_column(text: str | Column = "text") -> Column:
    """A struct for each text: `spans` of known formats, and `mentions` of these and possible identifiers."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                spans = known_formats(text) if text else []
                rows.append((spans, _mentions(text, spans) if text else []))
            yield pd.DataFrame(rows, columns=["spans", "mentions"])

    return find(text)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def discovered_spans(mentions: DataFrame, least_known: int = 5, least_score: float = 0.8) -> DataFrame:
    """(row_key, more): spans of identifiers that only their contexts give away.

    A pattern is a kind with the two words before a mention, or with the words on both sides. It
    needs `least_known` different known instances that make up `least_score` of all its instances.
    Identifiers found by a pattern are known from then on, until no pattern finds another.
    """
    before = F.when(F.col("left").contains(" "), F.concat(F.lit("before "), "left"))
    around = F.concat_ws(" ", F.lit("around"), F.element_at(F.split("left", " "), -1), F.lit("_"), "right")
    around = F.when((F.col("left") != "") & (F.col("right") != ""), around)
    placed = mentions.select("row_key", F.inline("mentions")).select(
        "row_key", "kind", "start", "end", "value", F.explode(F.array_compact(F.array(before, around))).alias("pattern")
    )
    graph = checkpointed(placed.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    # A pattern with fewer instances than it needs known ones can never be used.
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("n")).filter(F.col("n") >= least_known)
    graph = checkpointed(graph.join(sizes, "pattern"))
    known = checkpointed(graph.filter("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score")).distinct())
    while True:
        scores = checkpointed(
            graph.drop("kind").join(known, "value").groupBy("pattern", "kind", "n").agg(F.sum("score").alias("sum"), F.count("*").alias("known"))
            .filter((F.col("known") >= least_known) & (F.col("sum") >= least_score * F.col("n")))
            .select("pattern", "kind", (F.col("sum") / F.col("n")).alias("score"))
        )
        new = graph.filter("kind IS NULL").select("pattern", "value").join(small_enough(scores, BROADCAST_DOCUMENTS), "pattern")
        new = new.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best")).select("value", "best.kind", "best.score")
        new = checkpointed(new.join(known.select("value"), "value", "left_anti"))
        if new.isEmpty():
            break
        known = checkpointed(known.unionByName(new))
    hits = placed.filter("kind IS NULL").drop("kind").join(small_enough(scores, BROADCAST_DOCUMENTS), "pattern")
    hits = hits.groupBy("row_key", "start", "end").agg(F.max(F.struct("score", "kind")).alias("best"))
    return hits.groupBy("row_key").agg(F.collect_set(F.struct("best.kind", "start", "end")).alias("more"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, more) for every row of `docs` (doc_id, text); other columns are left out.

    `spans` has the known formats by kind and start, `more` the identifiers found by context.
    A null text has none.
    """
    limit_batches(docs.sparkSession)
    found = docs.select("doc_id", _row_key(), mentions_column().alias("found"))
    found = checkpointed(found.select("doc_id", "row_key", "found.*"))
    more = checkpointed(discovered_spans(found))
    empty = F.expr(f"CAST(array() AS array<{SPAN}>)")
    joined = found.join(small_enough(more, BROADCAST_DOCUMENTS), "row_key", "left")
    return joined.select("doc_id", "spans", F.coalesce("more", empty).alias("more"))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """`text` with each span replaced by its kind in brackets; spans that overlap become one."""
    parts, done = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with the personal data in `text` replaced by placeholders such as [EMAIL]."""
    limit_batches(docs.sparkSession)
    found = docs.select(_row_key(), mentions_column().alias("found")).select("row_key", "found.mentions")
    more = checkpointed(discovered_spans(checkpointed(found.filter("size(mentions) > 0"))))

    @F.pandas_udf("string")
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, added in batches:
            yield pd.Series([
                t and redacted(t, [dict(zip(("kind", "start", "end"), s, strict=True)) for s in known_formats(t)] + list(m if m is not None else []))
                for t, m in zip(texts, added, strict=True)
            ], dtype=object)

    rows = docs.select(F.struct(*docs.columns).alias("row"), _row_key())
    rows = rows.join(small_enough(more, BROADCAST_DOCUMENTS), "row_key", "left")
    return rows.select("row.*", clean("row.text", "more").alias("clean text")).select(
        *[F.col("clean text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    )
