"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most d bits agree in at least 8 - d of their 8 bytes.
The inverted index therefore has one entry for each choice of 8 - d byte positions and their
values: fingerprints that meet in an entry share the guaranteed minimum of positional bytes, and
those that meet nowhere can't be near. Pairs that meet are verified by their exact distance.
Copies are folded into one fingerprint first, and an entry leaves only d bytes open, so it holds
few distinct fingerprints however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed, limit_batches
from ledgerwise.llm.components import smallest_reachable

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if the text is null or has no words.

    Words are runs of characters other than the ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint_column(text: str | Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def near_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """(low, high, distance): distinct fingerprints that differ in at most `max_distance` bits, each pair once.

    `fingerprints` has the column `fingerprint`. The distance may be 0 to 7.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("max_distance must be from 0 to 7")
    entries = []
    for number, free in enumerate(combinations(range(8), max_distance)):
        shared = sum(0xFF << 8 * byte for byte in range(8) if byte not in free)
        mask = F.lit(shared - (1 << 64) if shared >> 63 else shared)
        entries.append(F.struct(F.lit(number).alias("positions"), F.col("fingerprint").bitwiseAND(mask).alias("bytes")))
    index = fingerprints.select("fingerprint").distinct().select("fingerprint", F.inline(F.array(*entries)))
    low, high = index.withColumnRenamed("fingerprint", "low"), index.withColumnRenamed("fingerprint", "high")
    distance = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    near = (F.col("low") < F.col("high")) & (distance <= max_distance)
    # The index is many times larger than the fingerprints that Spark would judge it by, so it must not be broadcast.
    return low.join(high.hint("merge"), ["positions", "bytes"]).filter(near).select("low", "high", distance.alias("distance")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text); other columns are left out.

    Documents are linked if their fingerprints differ in at most `max_distance` bits;
    `component_id` is the smallest doc_id that links reach. Rows with a null doc_id get the
    component of their fingerprint, which is null if no row of the component has a doc_id.
    """
    limit_batches(docs.sparkSession)
    prints = checkpointed(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")))
    first = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    pairs = near_pairs(first, max_distance).select("low", "high")
    groups = smallest_reachable(pairs)
    member = F.coalesce("component", "fingerprint")
    named = first.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", member.alias("component")
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
