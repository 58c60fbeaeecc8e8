"""Packing of tokenized documents into sequences of a fixed length.

Every document is tokenized once and cut into full sequences and a rest. Only the rests are packed, by
first-fit decreasing, separately in random groups, so any number of groups can run at once. Within a group a tournament tree over the sequences' free space finds the first one
that a rest fits into.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import Memo, checkpointed, limit_batches

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_GAP = re.compile(r"\s ")
ID_BYTES = 4
END_OF_TEXT = {"<|endoftext|>": 50256}  # a text that spells this token gets its id
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SEQUENCES_PER_GROUP = 1 << 32
FULL_SEQUENCES = 1 << 62  # numbers from here on are those of sequences with one piece
OUTPUT_DOCUMENTS = 500


class Tokenizer:
    """Token ids of a byte-level vocabulary file (.tiktoken), as little-endian 32-bit numbers.

    A token never runs across a space that follows a visible character, so the ids of a text are
    those of its stretches from space to space, and those of frequent stretches are remembered.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self._after_space = Memo(lambda stretch: self._encode(" " + stretch), entry_chars=120)

    def _encode(self, text: str) -> bytes:
        spelled = any(token in text for token in END_OF_TEXT)
        ids = self._encoding.encode(text, allowed_special="all") if spelled else self._encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if WIDE_GAP.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._after_space.__getitem__, rest))


def tokenized_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids, followed by `end_id`, cut into pieces of `length` and a shorter rest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = Tokenizer(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in (b[at : at + OUTPUT_DOCUMENTS] for b in batches for at in range(0, len(b), OUTPUT_DOCUMENTS)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = (tokenizer.encode(text) if text else b"") + end
                total = len(ids) // ID_BYTES
                for start in range(0, total, length):
                    piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    row = (doc_id, start, len(piece) // ID_BYTES, zlib.crc32(piece), total)
                    rows.append((*row, piece) if with_ids else row)
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES + ", ids binary" * with_ids)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each size; sizes go from large to small into the first bin with room."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node of the tree holds the most room of any bin below it
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    length: int = 2048,
    end_id: int = 1,
    group_documents: int = 4096,
    with_ids: bool = False,
    seed: int = 7,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence of at most `length` tokens.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32 (checksum of
    the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset (tokens before the
    piece in its sequence), and the `ids` themselves, as these bytes, if asked for. A null text counts as empty and
    consists of `end_id` alone. Columns other than doc_id and text are left out.
    """
    limit_batches(docs.sparkSession)
    # Numbers and groups are drawn for stored rows, so that they stay the same if a task is run again.
    pieces = checkpointed(tokenized_pieces(docs, vocabulary, length, end_id, with_ids))
    full, rests = pieces.filter(F.col("length") == length), pieces.filter(F.col("length") < length)
    full = full.select("*", (F.monotonically_increasing_id() + FULL_SEQUENCES).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    groups = max(1, ceil(rests.count() / group_documents))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        first = int(group["part"].iloc[0]) * SEQUENCES_PER_GROUP
        return group.drop(columns="part").assign(sequence_id=first + bins, offset=offsets)

    result = PIECES + ", ids binary" * with_ids + ", sequence_id long, offset long"
    packed = rests.withColumn("part", F.floor(F.rand(seed) * groups).cast("int")).groupBy("part").applyInPandas(pack, result)
    return full.unionByName(packed)
