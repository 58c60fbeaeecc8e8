"""Search for benchmark passages in documents, also with other numbers, names or units.

Texts are turned into templates: a word with a digit becomes `#number`, a capitalised word inside
a sentence `#name`, and a unit after a number `#unit`. Windows of template words are hashed and
joined; where most words of a window are placeholders, the original words must match too. Windows
that match at the same shift between document and item add up to one passage. Its windows with
changed slots must be consistent: a value of the item always stands for the same value in them.
Items are also looked for as they look in small or capital letters, or with every word
capitalised, where names can't be told from other words. Items shorter than a window are looked for
word by word. Only built-in expressions run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.expressions import let, spaced, words_of
from ledgerwise.llm.common import checkpointed, small_enough

# Units of measure, currencies and spans of time that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr ms hz w kw v a j kj kcal pa bar "
    "usd eur gbp dollars euros pounds cents percent degrees "
    "metres meters kilometres kilometers miles feet inches grams kilograms litres liters "
    "seconds minutes hours days weeks months years"
).split()
BROADCAST_WINDOWS = 500_000
DOCUMENT = ["doc_id", "text_hash"]  # what tells documents apart


def _template(words: str) -> str:
    """SQL for the template words of an array of words, one for each."""
    units = "|".join(sorted(UNITS, key=len, reverse=True))
    text = f"array_join({words}, ' ')"
    text = rf"regexp_replace({text}, '(?<=[\\p{{L}}\\p{{N}},;:] )\\p{{Lu}}\\p{{Ll}}++', '#name')"
    text = rf"regexp_replace({text}, '(?<![^ ])[^ 0-9]*+[0-9][^ ]*+', '#number')"
    text = rf"regexp_replace(lower({text}), '(?<=#number )({units})(?![\\p{{L}}\\p{{N}}])', '#unit')"
    return rf"split(regexp_replace({text}, '[^\\p{{L}}\\p{{M}}# ]++', ''), ' ')"


def template_windows(table: DataFrame, keys: list[str], size: int, changeable: bool = True) -> DataFrame:
    """(*keys, at, window, slots): every window of `size` template words of each text.

    `window` is a hash, `at` the place of its first word. `slots` has the original word for each
    placeholder of the window and '' for other words; it is null in a window without placeholders.
    With more placeholders than words, a template would match any list of numbers or names, so the
    hash of such a window covers its slots. So do all hashes if the slots are not `changeable`.
    """
    here = f"slice(template, at + 1, {size})"
    slot = "regexp_replace(lower(word), '^[^\\\\p{L}\\\\p{N}]+|[^\\\\p{L}\\\\p{N}]+$', '')"
    windows = f"""transform(IF(size(words) < {size}, CAST(array() AS array<int>), sequence(0, size(words) - {size})),
        at -> struct(at, xxhash64({here}) AS window,
            IF(has_slots AND (array_contains({here}, '#number') OR array_contains({here}, '#name')),
                zip_with(slice(words, at + 1, {size}), {here}, (word, kind) -> IF(startswith(kind, '#'), {slot}, '')),
                NULL) AS slots))"""
    has_slots = "array_contains(template, '#number') OR array_contains(template, '#name')"
    found = let("template", _template("words"), let("has_slots", has_slots, windows))
    found = let("flat", spaced("coalesce(text, '')"), let("words", words_of("flat"), found))
    dense = F.expr(f"2 * size(filter(slots, s -> s != '')) > {size if changeable else 0}")
    hashed = F.when(F.col("slots").isNotNull() & dense, F.xxhash64("window", "slots")).otherwise(F.col("window"))
    return table.select(*keys, F.expr(f"inline({found})")).select(*keys, "at", hashed.alias("window"), "slots")


def _passages(docs: DataFrame, items: DataFrame, window: int, least_words: int, changeable: bool) -> DataFrame:
    """Passages of items (item_id, text, item_words) in documents (doc_id, text_hash, text), by windows of one size."""
    cases = F.explode(F.array_distinct(F.array("text", F.lower("text"), F.initcap("text")))).alias("text")
    wanted = checkpointed(template_windows(items.select("item_id", cases), ["item_id"], window, changeable).distinct())
    wanted = wanted.select("item_id", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"))
    matches = template_windows(docs, DOCUMENT, window, changeable).join(small_enough(wanted, BROADCAST_WINDOWS), "window")
    pairs = F.expr("IF(item_slots <=> slots, NULL, filter(arrays_zip(item_slots, slots), p -> p.item_slots != ''))")
    copied = F.expr("IF(item_slots <=> slots, item_at, NULL)")
    # Windows in a row that hold the words needed; `copied` is sorted, so its places must rise by one.
    in_a_row = f"greatest(least({least_words}, item_words) - {window}, 0)"
    verbatim = f"exists(transform(copied, (at, i) -> coalesce(get(copied, i + {in_a_row}) = at + {in_a_row}, false)), hit -> hit)"
    return (
        matches.select(*DOCUMENT, "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", pairs.alias("pairs"), copied.alias("copied"))
        .groupBy(*DOCUMENT, "item_id", "shift")
        .agg(
            (F.count_distinct("item_at") + window - 1).alias("n_words"),
            F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
            F.sort_array(F.collect_set("copied")).alias("copied"),
        )
        .join(small_enough(items.select("item_id", "item_words"), BROADCAST_WINDOWS), "item_id")
        .filter(F.col("n_words") >= F.least(F.lit(least_words), "item_words"))
        .filter(f"size(pairs) = size(array_distinct(pairs.item_slots)) OR {verbatim}")
    )


def leaked_passages(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_words: int = 13, shortest_item: int = 4) -> DataFrame:
    """One row for each document and benchmark item whose passage it contains.

    A passage counts if its matching windows span `least_words` words, or all of a shorter item,
    and its changed slots are consistent or as many words in a row are the item's own. Columns:
    doc_id, item_id, n_words (matched), item_words, changed_slots (whether a number, name or unit
    differs from the item's). An item with fewer words than a window must be there with its own numbers and
    names; one of fewer than `shortest_item` words would be found in clean texts too, and is not looked for.
    Null texts match nothing. Documents that share a doc_id or have none are judged apart, equal ones
    together. An item_id with several texts counts as one item as long as the longest. Other columns of
    `docs` (doc_id, text) and `benchmark` (item_id, text) are left out.
    """
    n_words = F.expr(f"size({let('flat', spaced('text'), words_of('flat'))})").alias("item_words")
    items = checkpointed(benchmark.filter("text IS NOT NULL").select("item_id", "text", n_words))
    lengths = items.groupBy("item_id").agg(F.max("item_words").alias("item_words"))
    items = checkpointed(items.drop("item_words").join(lengths, "item_id").filter(F.col("item_words") >= shortest_item))
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = _passages(docs, items.filter(F.col("item_words") >= window), window, least_words, changeable=True)
    short = items.filter(F.col("item_words") < window).select("item_words").distinct().collect()
    for size in sorted(row.item_words for row in short):
        found = found.unionByName(_passages(docs, items.filter(F.col("item_words") == size), size, least_words, changeable=False))
    changed = F.expr("exists(pairs, p -> p.item_slots != p.slots)")
    passages = found.groupBy(*DOCUMENT, "item_id").agg(
        F.max("n_words").alias("n_words"),
        F.first("item_words").alias("item_words"),
        F.min_by(changed, -F.col("n_words")).alias("changed_slots"),
    )
    return passages.select("doc_id", "item_id", "n_words", "item_words", "changed_slots")
