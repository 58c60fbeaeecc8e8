"""Language identification: known words first, shorter and shorter character n-grams for the rest.

Each known word carries its log frequency in every language. A word the model has never seen is
scored by its longest character n-grams that the model knows, going from four characters down to
one. A document's language is the one with the highest total over all words of the whole text;
of languages with equal totals, the first by name.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import Memo, limit_batches

UNDETERMINED = "und"
WORD = regex.compile(r"\p{L}+")
GRAM_LENGTHS = (4, 3, 2, 1)
RESULT = "lang_pred string, score double"
Scores = tuple[float, ...]


@dataclass(frozen=True)
class WordModel:
    """Log frequencies by language: `words` by word, `grams` by character n-gram of each length."""

    languages: tuple[str, ...]
    words: dict[str, Scores]
    grams: dict[int, dict[str, Scores]]


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, Scores]:
    if not counts:
        return {}
    table = np.array(list(counts.values())) + 0.1
    table = np.log(table / table.sum(axis=0))
    return dict(zip(counts, map(tuple, table.tolist()), strict=True))


def _grams(word: str, length: int) -> list[str]:
    edged = f"^{word}$"
    return [edged[i : i + length] for i in range(len(edged) - length + 1)]


def fit_word_model(labelled: DataFrame, max_documents: int = 5_000, max_words: int = 15_000) -> WordModel:
    """Learn from rows (doc_id, text, lang).

    Of each language, reads at most about `max_documents` rows, chosen by a hash of the row, and
    keeps the `max_words` most frequent words, which bounds what reaches the driver and leaves rare
    languages their words. Rows with a null text or lang teach nothing.
    """
    known = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    every = {lang: -(-n // max_documents) for lang, n in known.groupBy("lang").count().collect()}
    if not every:
        return WordModel((), {}, {n: {} for n in GRAM_LENGTHS})
    step = F.create_map(*(F.lit(x) for pair in every.items() for x in pair))[F.col("lang")]
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = (
        known.filter(F.pmod(F.xxhash64("doc_id", "text"), step) == 0)
        .select("lang", words)
        .filter("word != ''")
        .groupBy("lang", "word")
        .count()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
        .filter(F.col("place") <= max_words)
        .select("lang", "word", "count")
        .collect()
    )
    languages = tuple(sorted({row["lang"] for row in counts}))
    place = {lang: i for i, lang in enumerate(languages)}
    by_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for lang, word, n in counts:
        by_word[word][place[lang]] += n
    by_gram: dict[int, dict[str, np.ndarray]] = {
        n: defaultdict(lambda: np.zeros(len(languages))) for n in GRAM_LENGTHS
    }
    for word, per_language in by_word.items():
        for length, table in by_gram.items():
            for gram in _grams(word, length):
                table[gram] += per_language
    return WordModel(languages, _log_frequencies(by_word), {n: _log_frequencies(t) for n, t in by_gram.items()})


def word_scores(model: WordModel, word: str) -> Scores:
    """Log frequency of one lower-case word in each language, by n-grams if the word is unknown."""
    if word in model.words:
        return model.words[word]
    for length in GRAM_LENGTHS:
        table = model.grams[length]
        known = [table[g] for g in _grams(word, length) if g in table]
        if known:
            return tuple(sum(scores) / len(known) for scores in zip(*known, strict=True))
    return (0.0,) * len(model.languages)


def language_column(spark: SparkSession, model: WordModel, text: str | Column = "text") -> Column:
    """A struct (lang_pred, score) for each text.

    `score` is the language's share of the probability. A text that is null or has no letters,
    and any text when the model knows no language, gives `und` and 0.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value

        def chunk_scores(chunk: str) -> bytes:
            found = [word_scores(model, w) for w in WORD.findall(chunk)]
            return b"".join(array("f", scores).tobytes() for scores in found)

        memo = Memo(chunk_scores, entry_chars=60 + 4 * len(model.languages))

        def best(text: str | None) -> tuple[str, float]:
            scores = b"".join(map(memo.__getitem__, text.lower().split())) if text and model.languages else b""
            if not scores:
                return UNDETERMINED, 0.0
            total = np.frombuffer(scores, np.float32).reshape(-1, len(model.languages)).sum(axis=0, dtype=np.float64)
            share = np.exp(total - total.max())
            return model.languages[int(share.argmax())], float(share.max() / share.sum())

        for texts in batches:
            yield pd.DataFrame([best(t) for t in texts], columns=["lang_pred", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, model: WordModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`; other columns are left out."""
    found = language_column(docs.sparkSession, model)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
