"""Token counts of texts under a unigram piece vocabulary.

A text is cut into words at white space, each starting with the word mark. A word's tokens are
those of its most probable segmentation into pieces. The distinct new words of a batch form a
trie that is walked depth first: the forward score of a prefix is computed once for all words
that begin with it, and each word's end holds its token count. Only the path to the current
word is in memory, so the trie may be of any size.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerwise.llm.common import limit_batches

WORD_MARK = "▁"
REMEMBERED_CHARS = 12_000_000
ENTRY_CHARS = 60  # what an entry takes beside its word


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece in a sentencepiece file.

    The file orders its pieces by merge rank; by Zipf's law the probability falls with the rank.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [
        (-model.get_score(i), model.id_to_piece(i))
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    weight = math.log(sum(1 / (rank + 1) for rank, _ in pieces))
    return {piece: -math.log(rank + 1) - weight for rank, piece in pieces}


def count_tokens(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """Number of tokens of each distinct word.

    A character outside the vocabulary costs one token for each of its UTF-8 bytes. Among
    segmentations of equal probability the one with the longest last piece counts.
    """
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - 10
    counts: dict[str, int] = {}
    scores, tokens, previous = [0.0], [0], ""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((word, previous)))
        del scores[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            best, used = scores[end - 1] + unknown * size, tokens[end - 1] + size
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                piece = pieces.get(word[start:end])
                if piece is not None and scores[start] + piece >= best:
                    best, used = scores[start] + piece, tokens[start] + 1
            scores.append(best)
            tokens.append(used)
        counts[word], previous = tokens[-1], word
    return counts


def token_count_column(model_file: str, text: str | Column = "text") -> Column:
    """The number of tokens of each text; 0 for a null or blank one."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, known, held = piece_scores(model_file), {}, 0
        for texts in batches:
            texts = [t or "" for t in texts]
            new = set()
            for text in texts:
                new.update(text.split())
            if held > REMEMBERED_CHARS:
                known, held = {}, 0
            new.difference_update(known)
            held += sum(map(len, new)) + ENTRY_CHARS * len(new)
            marked = count_tokens((WORD_MARK + w for w in new), pieces)
            known.update((w[len(WORD_MARK) :], n) for w, n in marked.items())
            yield pd.Series([sum(map(known.__getitem__, t.split())) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens) for every row of `docs`; other columns are left out."""
    limit_batches(docs.sparkSession)
    return docs.select("doc_id", token_count_column(model_file).alias("n_tokens"))
