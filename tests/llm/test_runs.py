"""Ready-made runs and the pipeline over a folder of small tables made up for the tests."""

from __future__ import annotations

import os
import re
import zlib

import pytest

import corpus_pipeline
from ledgerwise.llm import queries as Q
from tests.llm import brute_force as B
from tests.llm.test_corpus_operators import sentence

GERMAN = "der die das und nicht mit wir haben einen schönen Tag in der Stadt"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, row string"


def with_german(seed: int) -> str:
    return f"{GERMAN} {sentence(seed, 60)} {GERMAN.swapcase()}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    item = "what did the baker of Arden sell to Bella on the first day of the market in spring"
    contact = "write to ann.lee@mail.example.com or +1 555 010 4477"
    texts = [f"the and of with {sentence(i, 40)} for the people" for i in range(60)] + [with_german(i) for i in range(60)]
    texts += [texts[3], f"{texts[4]} {item}", f"the and of with {contact} {sentence(99, 30)} <|endoftext|> the end", None, "", "½ ²"]
    rows = [(i, t, "en" if i < 60 or i > 119 else "de", "web", len(t or ""), "mine", "x") for i, t in enumerate(texts)]
    rows[122] = (122, texts[122], "en", "web", 1, "mine", "x")
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)] + [(120, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, dict(enumerate(texts))


def test_held_out_documents_get_their_language(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in Q.document_languages(spark, path).collect()}
    assert len(found) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())
    assert all(found[i].lang_pred == ("en" if i < 60 else "de") for i in range(120))
    assert {found[i].lang_pred for i in (123, 124, 125)} == {"und"}


def test_held_out_documents_get_their_quality(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in Q.document_quality(spark, path).collect()}
    assert len(found) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) for i, r in found.items())
    assert all((found[i].score > 0.5) == (i < 60) for i in range(120))


def test_personal_data_digests_equal_the_plain_ones(spark, folder):
    path, texts = folder
    for row in Q.document_personal_data(spark, path).collect():
        spans = B.known_formats(texts[row.doc_id])
        assert row.base_sha256 == B.digest(spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]


def test_pieces_have_the_tokenizers_ids(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    path, texts = folder
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ[Q.TOKENIZER_DIR], "byte_bpe_50k.json"))
    rows = Q.packed_sequences(spark, path).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)) and row.doc_tokens == len(ids)
    assert 50256 in plain.encode(texts[122], add_special_tokens=False).ids


def test_leaks_are_removed_by_row(spark, folder):
    path, texts = folder
    rows = [(1, texts[121]), (1, texts[0]), (None, texts[121]), (None, texts[1]), (2, texts[2])]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, row_key string")
    kept = corpus_pipeline.without_benchmark(spark, docs, path)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.row_key) for r in kept.collect()} == {(*rows[i], "mine") for i in (1, 3, 4)}


def test_columns_named_like_keys_survive_deduplication(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, docs, folder[0])
    assert kept.columns == docs.columns and {(r.row_key, r.row) for r in kept.collect()} == {("mine", "x")}
    assert {3, 120} & {r.doc_id for r in kept.collect()} == {3}


def test_the_whole_pipeline(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, path).collect()}
    assert left == set(texts) - {123, 124, 125}
    rows = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in rows} == left - {120, 121}
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ[Q.TOKENIZER_DIR], "byte_bpe_50k.json"))
    ids = next(bytes(r.ids) for r in rows if r.doc_id == 122)
    said = tokenizer.decode([int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids) - 4, 4)], skip_special_tokens=False)
    assert said == re.sub(r"ann\.lee@mail\.example\.com", "[EMAIL]", texts[122]).replace("+1 555 010 4477", "[PHONE]")
