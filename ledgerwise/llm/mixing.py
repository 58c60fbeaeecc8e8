"""Mixing of sources into a training order that gives each source its target share of words.

The words of each source's documents, one after another, fill blocks of a fixed length. For each
shard of the mix, a multinomial draw says how many blocks of each source it takes. The draws
follow what is left of the targets, so all shards together meet them. A source's slots, numbered
over all shards, go through a pseudorandom permutation of its block numbers, a new one each time
that the source is used up, and the blocks are joined to the slots by number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS_IN = "CAST(regexp_count(coalesce(text, ''), '[^\\\\x20\\\\x09-\\\\x0D]+') AS BIGINT)"
DOCUMENTS_PER_RUN = 4_000
SLOTS_PER_RUN = 10_000
FEISTEL_ROUNDS = 4
PLACED = "source string, block long, shard int, place long"


def target_words(sizes: Sequence[int], weights: Sequence[float], most_repeats: float = 3) -> list[float]:
    """Words to take from each source: shares of all words by weight, none above `most_repeats` times its size.

    What a source can't take is shared among the others, by weight again.
    """
    targets, open_sources, rest = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_sources:
        share = rest / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * share > most_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * share
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return targets


def shard_draws(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows); the columns add up to the quotas."""
    random, left, rows = np.random.default_rng(seed), np.array(quotas, np.int64), []
    ends = [int(left.sum()) * i // shards for i in range(shards + 1)]
    for size in np.diff(ends):
        drawn = np.zeros_like(left)
        while (short := size - drawn.sum()) > 0:
            room = (left - drawn) / (left - drawn).sum()
            drawn = np.minimum(drawn + random.multinomial(short, room), left)
        left -= drawn
        rows.append(drawn)
    return np.array(rows, np.int64).reshape(shards, len(left))


def permuted(numbers: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Each number's place in a pseudorandom permutation of 0 to size - 1, chosen by its key.

    A Feistel network permutes the next power of four; numbers that leave the range go through it again.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    found, keys = numbers.astype(np.uint64), keys.astype(np.uint64)
    todo = np.arange(len(found))
    while len(todo):
        left, right = found[todo] >> half, found[todo] & mask
        for turn in range(FEISTEL_ROUNDS):
            mixed = (right + keys[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        found[todo] = (left << half) | right
        todo = todo[found[todo] >= size]
    return found.astype(np.int64)


def placed_documents(docs: DataFrame) -> DataFrame:
    """`docs` with `size`, its words, and `first`, the number of words before it in its source.

    Documents stand in the order of their hashes. Sums over runs of about equal length come first,
    so that a source of any size is spread over many tasks.
    """
    runs = max(1, docs.count() // DOCUMENTS_PER_RUN)
    order = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", "text", "source", F.expr(WORDS_IN).alias("size"), order.alias("at"), F.pmod(order, F.lit(runs)).alias("run"))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "run").agg(F.sum("size").alias("held"))
    starts = starts.select(F.col("source").alias("s"), F.col("run").alias("r"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "run").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r")))
    return joined.select("doc_id", "text", "source", "size", (F.col("start") + F.col("inside")).alias("first"))


def _slots(spark: SparkSession, sources: list[tuple[str | None, int]], draws: np.ndarray, seed: int) -> DataFrame:
    """(source, block, shard, place): the block of each slot of the mix."""
    firsts = np.cumsum(draws, axis=0) - draws
    runs = [
        (name, blocks, number, shard, int(firsts[shard, number]), int(draws[shard, number]))
        for number, (name, blocks) in enumerate(sources)
        for shard in range(len(draws))
        if draws[shard, number]
    ]
    table = spark.createDataFrame(runs, "source string, blocks long, number int, shard int, first long, slots long")
    table = table.withColumn("part", F.explode(F.expr(f"sequence(0, (slots - 1) DIV {SLOTS_PER_RUN})")))
    length = F.expr(f"least({SLOTS_PER_RUN}, slots - part * {SLOTS_PER_RUN})")
    table = table.select("source", "blocks", "number", "shard", (F.col("first") + F.col("part") * SLOTS_PER_RUN).alias("first"), length.alias("slots"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in (r for batch in batches for r in batch.itertuples(index=False)):
            slots = np.arange(run.first, run.first + run.slots)
            keys = (slots // run.blocks + 1) * 1_000_003 + run.number * 7919 + seed
            blocks = permuted(slots % run.blocks, run.blocks, keys)
            places = permuted(slots, 1 << 62, np.full(len(slots), run.number * 104_729 + seed))
            yield pd.DataFrame({"source": run.source, "block": blocks, "shard": run.shard, "place": places})

    return table.repartition("source", "shard", "first").mapInPandas(place, PLACED)


def mix_sources(
    docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], block_words: int = 128, shards: int = 64, most_repeats: int = 3, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """The mix, and a table (source, source_size, target) of what it aims at.

    The mix has a row for each piece of a document in each slot: shard, place (slots in this order make the
    shard), source, block, doc_id, start (words before the piece in its document), n_words and
    text, its words joined by blanks. `weigh` gives the sources' weights; they come by code point, null last.
    No block, and so no word, is taken more than `most_repeats` times. A source's words miss its target
    by about a block. Documents without words take no part, and null is a source like any other.
    The same rows give the same mix, in whatever order they come. One row for each source reaches the driver.
    """
    spark, placed = docs.sparkSession, placed_documents(docs)
    sizes = docs.groupBy("source").agg(F.expr(f"sum({WORDS_IN})").alias("size")).collect()
    sizes = sorted(((r.source, r.size) for r in sizes), key=lambda s: (s[0] is None, s[0] or ""))
    names, words = [s[0] for s in sizes], [s[1] for s in sizes]
    targets = target_words(words, weigh(names), most_repeats)
    blocks = [-(-n // block_words) for n in words]
    quotas = [min(most_repeats * b, round(t * b / n)) if n else 0 for b, n, t in zip(blocks, words, targets, strict=True)]
    slots = _slots(spark, list(zip(names, blocks, strict=True)), shard_draws(np.array(quotas, np.int64), shards, seed), seed)
    pieces = placed.filter("size > 0").withColumn("block", F.explode(F.expr(f"sequence(first DIV {block_words}, (first + size - 1) DIV {block_words})")))
    start = F.greatest(F.col("block") * block_words - F.col("first"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("first"), "size")
    said = r"array_join(slice(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0), CAST(start + 1 AS INT), CAST(n_words AS INT)), ' ')"
    pieces = pieces.select(F.col("source").alias("s"), F.col("block").alias("b"), "doc_id", start.alias("start"), (end - start).alias("n_words"), "text")
    pieces = pieces.withColumn("text", F.expr(said))
    # Spark takes the slots for as few as the runs they come from, so it must be told not to broadcast them.
    mix = slots.hint("merge").join(pieces, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).drop("s", "b")
    aims = spark.createDataFrame(list(zip(names, words, targets, strict=True)), "source string, source_size long, target double")
    return mix.select("shard", "place", "source", "block", "doc_id", "start", "n_words", "text"), aims
