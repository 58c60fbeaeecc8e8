"""Assignment of documents to shards of limited size by extendible hashing.

A shard is a prefix of the hash's bits. The directory starts with one shard, and only a shard that
holds too many bytes is split on the next bit, so documents that arrive later go to the same shard
until it is full. The bytes are first added up by long prefixes, and the directory is made from
these sums alone. Only built-in expressions run.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed, small_enough

HASH_BITS = 64
SPARE_BITS = 4
BROADCAST_CELLS = 500_000


def _prefix(hash_column: str, bits: int | Column, of: int = HASH_BITS) -> Column:
    """The first `bits` of a number of `of` bits; no bits give 0."""
    shift = F.lit(of) - bits
    shifted = F.call_function("shiftrightunsigned", F.col(hash_column), shift.cast("int"))
    return F.when(shift == HASH_BITS, F.lit(0).cast("long")).otherwise(shifted)


def _directory(rows: DataFrame, least_bits: int, bits: int, max_bytes: int) -> DataFrame:
    """(cell, depth, shard_bytes): for each prefix of `bits`, the shortest prefix of it that fits.

    `depth` is null where even the cell is too large and can still be split.
    """
    cells = checkpointed(
        rows.groupBy(_prefix("hash", F.lit(bits)).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count_distinct("hash").alias("n_keys")
        )
    )
    levels = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(least_bits), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("bucket", _prefix("cell", F.col("depth"), bits))
    sums = levels.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("shard_bytes")).filter(F.col("shard_bytes") <= max_bytes)
    fits = levels.join(sums, ["depth", "bucket"]).groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("fit"))
    alone = F.when(F.col("n_keys") == 1, F.struct(F.lit(bits).alias("depth"), F.col("n_bytes").alias("shard_bytes")))
    return cells.join(fits, "cell", "left").select("cell", F.coalesce("fit", alone).alias("fit")).select("cell", "fit.*")


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """(doc_id, n_bytes, shard, shard_bytes) for every row of `docs` (doc_id, text); other columns are left out.

    `shard` is the hash prefix as a string of 0 and 1, and no text is counted in two shards. A null
    text has 0 bytes. Rows with equal doc_id and text share a hash and stay together; they and a
    single text over the limit make the only shards larger than `max_bytes`.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = checkpointed(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("hash"), n_bytes))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    least, bits = 0, min(HASH_BITS, ceil(log2(max(1, total / max_bytes))) + SPARE_BITS)
    left, found = rows, []
    while True:
        directory = checkpointed(_directory(left, least, bits, max_bytes))
        settled = small_enough(directory.filter("depth IS NOT NULL"), BROADCAST_CELLS)
        cell = _prefix("hash", F.lit(bits)).alias("cell")
        found.append(left.select("*", cell).join(settled, "cell").drop("cell"))
        open_cells = directory.filter("depth IS NULL").select("cell")
        if bits == HASH_BITS or open_cells.isEmpty():
            break
        left = checkpointed(left.select("*", cell).join(small_enough(open_cells, BROADCAST_CELLS), "cell").drop("cell"))
        least, bits = bits + 1, min(HASH_BITS, 2 * bits)
    placed = found[0]
    for more in found[1:]:
        placed = placed.unionByName(more)
    bits_text = F.lpad(F.bin("hash"), HASH_BITS, "0")
    return placed.select("doc_id", "n_bytes", F.substring(bits_text, F.lit(1), F.col("depth")).alias("shard"), "shard_bytes")
