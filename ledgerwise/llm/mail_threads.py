"""Conversations from messages that quote each other.

Lines that start with `>` are quotations, one level for each mark. The text that a message quotes
at its first level is what the message it answers had said itself, so a hash of the normalised
passage finds that message. If several said the same, the one that had quoted what stands a level
deeper is meant, and else the latest. Paragraphs and lines are hashed too, for replies that quote only
parts. If the first level isn't found, the next one links to the nearest ancestor that is. Messages come
out without their quotations and the lines that announce them, each with its place in the thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed
from ledgerwise.llm.expressions import let

QUOTE_MARKS = r"^(\\s*>)+"
# How mail programs end the line before a quotation: "On Monday, Ann wrote:".
ANNOUNCED = r"(?i)(wrote|writes|schrieb|écrit|escribió|scritto)\\b.{0,80}:\\s*$"
IDS_PER_RUN = 50_000


def quotation_levels(messages: DataFrame) -> DataFrame:
    """Messages with `own_text` (unquoted lines) and `parts`: hashes of what stands at each level.

    A part is the whole text of a level (`whole`), once more together with the next level's
    (`paired`), a paragraph or a line; level 0 is the own text. Lines of other levels end a paragraph.
    A line that announces a quotation belongs to no level.
    """
    lines = rf"""transform(split(coalesce(text, ''), '\n'), line -> struct(
        length(regexp_replace(regexp_extract(line, '{QUOTE_MARKS}', 0), '[^>]', '')) AS level,
        regexp_replace(line, '{QUOTE_MARKS} ?', '') AS said))"""
    quoted_next = "coalesce(get(lines, i + 1).level > line.level OR trim(get(lines, i + 1).said) = '' AND get(lines, i + 2).level > line.level, false)"
    lines = let("lines", lines, f"filter(lines, (line, i) -> NOT (line.said RLIKE '{ANNOUNCED}' AND {quoted_next}))")
    own_text = r"regexp_replace(array_join(filter(lines, line -> line.level = 0).said, '\n'), '^\\s+|\\s+$', '')"

    def plain(text: str) -> str:
        return rf"lower(trim(regexp_replace({text}, '\\s+', ' ')))"

    def said_at(level: str) -> str:
        return rf"array_join(transform(lines, line -> IF(line.level = {level}, line.said, '')), '\n')"

    pieces = r"concat(array(said), split(said, '\n\\s*\n'), split(said, '\n'))"
    pieces = f"array_distinct(transform({pieces}, piece -> {plain('piece')}))"
    hashed = f"""transform({pieces}, (piece, i) ->
        struct(level, i = 0 AS whole, false AS paired, xxhash64(piece) AS part, length(piece) AS n_chars))"""
    pair = f"""array(struct(level, true AS whole, true AS paired,
        xxhash64({plain('said')}, {plain(said_at('level + 1'))}) AS part, length({plain('said')}) AS n_chars))"""
    parts = f"flatten(transform(array_distinct(lines.level), level -> {let('said', said_at('level'), f'concat({pair}, {hashed})')}))"
    parsed = messages.select("channel", "message_id", F.expr(lines).alias("lines"))
    return parsed.select("channel", "message_id", F.expr(own_text).alias("own_text"), F.expr(parts).alias("parts"))


def _said_before(parts: DataFrame) -> DataFrame:
    """Quoted parts with the messages that said the same before: `last_whole`, and `first` and `last` of any.

    A part that very many messages share is worked off in runs of message ids.
    """
    own = F.when(F.col("level") == 0, F.col("message_id"))
    own_whole = F.when(F.col("whole"), own)
    parts = parts.withColumn("run", F.expr(f"message_id DIV {IDS_PER_RUN}"))
    within = Window.partitionBy("channel", "part", "run").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("channel", "part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = parts.groupBy("channel", "part", "run").agg(F.max(own_whole).alias("w"), F.max(own).alias("l"), F.min(own).alias("f"))
    runs = runs.select("channel", "part", "run", F.max("w").over(before).alias("w"), F.max("l").over(before).alias("l"), F.min("f").over(before).alias("f"))
    here = parts.select(
        "*", F.max(own_whole).over(within).alias("last_whole"), F.max(own).over(within).alias("last"), F.min(own).over(within).alias("first")
    )
    return here.filter("level > 0").join(runs, ["channel", "part", "run"]).select(
        *parts.columns,
        F.coalesce("last_whole", "w").alias("last_whole"),
        F.coalesce("last", "l").alias("last"),
        F.coalesce("f", "first").alias("first"),
    )


def reply_threads(messages: DataFrame) -> DataFrame:
    """(channel, message_id, parent_id, thread_id, depth, text) for every row of `messages`.

    `messages` has channel, message_id (a number that rises with the time of sending, unique in its
    channel) and text; other columns are left out. A quotation is looked up in its own channel
    among earlier messages. If no message said just that, the longest paragraph or line that is known decides;
    one that several messages said, such as a greeting, does so only if nothing else is found. `thread_id`
    is the first message of the thread and `depth` the number of messages answered before, so
    ordering a thread by depth and message_id gives its reply order. A message that quotes nothing
    known, or has no message_id or channel, starts a thread. A null text counts as empty. Rows that share
    a channel and message_id count as one message that said all their texts, and each gets its place.
    """
    parsed = checkpointed(quotation_levels(messages))
    parts = parsed.select("channel", "message_id", F.inline("parts")).filter("n_chars > 0 AND channel IS NOT NULL AND message_id IS NOT NULL")
    known = _said_before(parts.distinct()).filter("last IS NOT NULL")
    known = known.withColumn("exact", F.expr("whole AND last_whole IS NOT NULL")).withColumn("parent_id", F.expr("IF(exact, last_whole, last)"))
    order = F.expr("struct(NOT exact AND first != last, level, NOT paired, NOT exact, -n_chars, -parent_id)")
    parents = known.groupBy("channel", "message_id").agg(F.min_by("parent_id", order).alias("parent_id"))
    # Every message looks past the ancestor it knows to that one's ancestor, so a round doubles the reach.
    # Only messages that may not know the first of their thread yet stay `open` and look further.
    reach = parents.select("channel", "message_id", "parent_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    reach = checkpointed(reach)
    while not reach.filter("open").isEmpty():
        step = reach.select(
            "channel", F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still_open")
        )
        moved = reach.filter("open").join(step, ["channel", "top"], "left").select(
            "channel",
            "message_id",
            "parent_id",
            F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("still_open", F.lit(False)).alias("open"),
        )
        reach = checkpointed(reach.filter("NOT open").unionByName(moved))
    return parsed.join(reach, ["channel", "message_id"], "left").select(
        "channel",
        "message_id",
        "parent_id",
        F.coalesce("top", "message_id").alias("thread_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.col("own_text").alias("text"),
    )
