"""From raw documents to training sequences, in stages.

Each stage takes (spark, docs, folder) and returns the documents that go on to the next one; the
last returns the packed sequences. `folder` holds the other tables, such as `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import checkpointed, read_table, without_ids
from ledgerwise.llm.decontamination import leaked_passages
from ledgerwise.llm.language import UNDETERMINED, language_column
from ledgerwise.llm.packing import pack_documents
from ledgerwise.llm.personal_data import redact_personal_data
from ledgerwise.llm.queries import language_model, tokenizer_file
from ledgerwise.llm.simhash import near_duplicates

LEAST_LANGUAGE_SCORE = 0.5


def row_key() -> Column:
    """A number that tells documents apart by doc_id and text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(row, row_key): whole documents, whatever their columns are called, with their keys."""
    return docs.select(F.struct(*docs.columns).alias("row"), row_key())


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters or of unclear language go."""
    found = language_column(spark, language_model(docs))
    judged = docs.select(F.struct(*docs.columns).alias("row"), found.alias("found"))
    kept = judged.filter((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return kept.select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, or any if none has one.

    Rows are told apart by doc_id and text, so ids may be missing or repeated.
    """
    ranked = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key())
    groups = near_duplicates(docs.select(ranked.alias("doc_id"), "text"), shingle_words=3, max_distance=2)
    groups = checkpointed(groups.select("doc_id.row_key", (F.col("doc_id") == F.col("component_id")).alias("first")))
    kept = without_ids(keyed_rows(docs), groups.filter("NOT first").select("row_key"), "row_key")
    repeated = checkpointed(groups.filter("first").groupBy("row_key").count().filter("count > 1").select("row_key"))
    if not repeated.isEmpty():
        copies = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
        kept = without_ids(kept, repeated, "row_key").unionByName(copies.select(kept.columns))
    return kept.select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark passage, each judged by its own text, whatever its doc_id."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    leaked = leaked_passages(keyed, read_table(spark, folder, "benchmark")).select("doc_id")
    return without_ids(keyed_rows(docs), leaked, "row_key").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by placeholders and n_chars to match."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), group_documents=1024, with_ids=True)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`; each stage's result is kept in the checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
