"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes (spark, folder) and returns a DataFrame; the folder holds `documents`,
`benchmark`, `labels` and `embeddings` as <name>.parquet.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import personal_data as P
from ledgerwise.llm.centroid_clusters import centroid_clusters
from ledgerwise.llm.common import checkpointed, read_table
from ledgerwise.llm.decontamination import leaked_passages
from ledgerwise.llm.language import WordModel, fit_word_model, identify_languages
from ledgerwise.llm.mixing import WORDS_IN, mix_sources
from ledgerwise.llm.packing import pack_documents
from ledgerwise.llm.quality_model import fit_quality_model, quality_column
from ledgerwise.llm.quality_rules import quality_verdicts
from ledgerwise.llm.sharding import assign_shards
from ledgerwise.llm.simhash import near_duplicates
from ledgerwise.llm.token_counts import document_token_counts
from ledgerwise.llm.whitening import whitened_vectors

TOKENIZER_DIR = "TOKENIZER_DIR"
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)  # of the sources in turn


def _held_out(folds: int, fold: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def language_model(docs: DataFrame) -> WordModel:
    """Word model of the documents outside the held-out third."""
    return fit_word_model(docs.filter(~_held_out(3, 1)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the model learns from two thirds and `held_out` marks the rest."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, language_model(docs))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return document_token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item's passage, as it is or with other numbers, names and units."""
    return leaked_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, each shard at most 64 MiB of text."""
    return assign_shards(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; the model learns from four fifths of the labels."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), _held_out(5, 0)
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = fit_quality_model(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_column(spark, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def _span_list(spans: Column) -> Column:
    """Spans as kind:start:end, by kind and start, joined by commas."""
    order = F.array(*map(F.lit, P.KINDS))
    ranked = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    named = F.transform(F.sort_array(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(named, ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the known formats, and all spans."""
    found = P.find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in P.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_span_list(F.col("spans")), 256).alias("base_sha256"),
        _span_list(F.concat("spans", "more")).alias("spans"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its squared distance, the inertias and a digest of the centroid."""
    found, centroids = centroid_clusters(read_table(spark, folder, "embeddings"))
    found = checkpointed(found)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(k, n, sum(inertia.values()), digests[k]) for k, n in inertia.items()]  # one for each cluster
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, whitened; one row for each component."""
    found, fit = whitened_vectors(read_table(spark, folder, "embeddings"))
    explained = [float(share) for share in fit.explained] if fit else []
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    rows = found.select("vec_id", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.count if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    docs = read_table(spark, folder, "documents")
    weights = SOURCE_WEIGHTS
    mix, aims = mix_sources(docs, lambda sources: [weights[i % len(weights)] for i in range(len(sources))])
    taken = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    sized = docs.select("doc_id", F.expr(WORDS_IN).alias("size"), F.col("source").alias("of"))
    found = sized.join(F.broadcast(aims), F.col("of").eqNullSafe(F.col("source"))).join(taken, F.col("doc_id") == F.col("taken_id"), "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
