"""Each corpus operator against a plain version of it, on small tables made for the tests.

The texts, numbers and addresses are made up; odd rows (null, empty, repeated, very long) are
there on purpose.
"""

from __future__ import annotations

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group
from ledgerwise.llm import personal_data as P
from ledgerwise.llm.decontamination import leaked_passages
from ledgerwise.llm.language import UNDETERMINED, fit_word_model, identify_languages
from ledgerwise.llm.mail_threads import reply_threads
from ledgerwise.llm.packing import first_fit_decreasing, pack_documents
from ledgerwise.llm.quality_model import fit_quality_model, quality_column
from ledgerwise.llm.quality_rules import quality_verdicts
from ledgerwise.llm.sharding import assign_shards
from ledgerwise.llm.simhash import near_duplicates, near_pairs
from ledgerwise.llm.token_counts import count_tokens
from tests.llm import brute_force as B

SCHEMA = "doc_id long, text string, fingerprint string, score int, words string, hash string, part string"
LABELLED = "doc_id long, text string, lang string"
SYLLABLES = "ra ne to li ku sa me vo di pa".split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(words))


TEXTS = [
    None,
    "",
    " \t\n ",
    "!!! ???",
    "Word",
    "two Words",
    sentence(1, 60),
    sentence(1, 60),
    sentence(1, 60) + " more",
    sentence(2, 3000),
    "again and again " * 40,
    "line one\n\nline one\r\nline two\x0b\n" * 3,
    "x" * 50_000,
    "tab\tand  two blanks   and   wide ones <|endoftext|> É ñ 漢字 🙂",
    "write to ann.lee@mail.example.com or 10.0.0.256, 10.0.0.25, +1 (555) 010-4477, 4111 1111 1111 1111.",
    "1.2.3.4.5.6.7.8 a@b@c.de x@y a@b.c.d_e@f.gh 0000000000000 +12345678 007.08.9.1",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, a repeated row, a row without an id, and columns named like results."""
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(6, TEXTS[6]), (None, TEXTS[6])]
    return spark.createDataFrame([(*row, "x", 1, "x", "x", "x") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_quality_rules_count_like_the_plain_version(docs, nothing):
    found = quality_verdicts(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        expected = B.rule_counts(TEXTS[6 if row.doc_id is None else row.doc_id])
        assert {k: row[k] for k in expected} == expected
        failed = expected["n_words"] < 50 or 100 * expected["n_repeat_words"] > 50 * expected["n_words"]
        assert row.base_failed == failed and not (failed and row.kept)
    assert quality_verdicts(nothing).count() == 0


def test_near_duplicates_equal_all_pairs(docs, nothing):
    prints = {i: B.simhash(t) for i, t in enumerate(TEXTS)}
    groups = B.components(prints, 2)
    for row in near_duplicates(docs).collect():
        like = 6 if row.doc_id is None else row.doc_id
        assert (int(row.fingerprint, 16), row.component_id) == (prints[like], groups[like])
    assert near_duplicates(nothing).count() == 0


def test_the_driver_never_holds_fingerprints_or_links(spark):
    pairs = near_pairs(spark.range(0, 64).select(F.col("id").alias("fingerprint")), 2)
    named = near_duplicates(spark.createDataFrame([(i, sentence(i, 9)) for i in range(9)], "doc_id long, text string"))
    for found in (pairs, named):
        assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == sum((a ^ b).bit_count() <= 2 for a in range(64) for b in range(a))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three = (sentence(i, 60) for i in (1, 2, 3))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (2, three), (4, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_of_each_group(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r.doc_id or 0) == [(None, two), (1, one), (2, three)]


def test_known_formats_equal_the_plain_patterns(docs, nothing):
    alphabet = ["1", "25", ".", " ", "-", "@", "a", "b.c", "+", "(", "4111111111111111"]
    texts = [t or "" for t in TEXTS] + ["".join(random.Random(i).choices(alphabet, k=25)) for i in range(3000)]
    for text in texts:
        assert P.known_formats(text) == B.known_formats(text), text
    assert P.find_personal_data(docs).count() == docs.count()
    assert P.find_personal_data(nothing).count() == 0


def test_contexts_of_known_numbers_give_away_other_ones(spark):
    texts = [f"{sentence(i, 5)} my phone number is +1 555 010 {1000 + i} thanks" for i in range(8)]
    texts += ["well my phone number is 555-0199 thanks", "the year was 2018 thanks"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.more] for r in P.find_personal_data(docs).collect()}
    assert more[8] == [("phone", "555-0199")]
    assert not any(more[i] for i in more if i != 8)
    cleaned = {r.doc_id: r.text for r in P.redact_personal_data(docs).collect()}
    assert cleaned[8] == "well my phone number is [PHONE] thanks" and cleaned[9] == texts[9]


def test_found_numbers_make_further_contexts_usable(spark):
    texts = [f"my phone number is +1 555 010 {1000 + i}" for i in range(100)]
    texts += [f"{start} 555-01{i}" for i in range(10, 20) for start in ("my phone number is", "ring the line")]
    texts += [f"text me under +1 555 010 {2000 + i}" for i in range(4)]
    texts += ["ring the line 555-0130", "text me under 555-0130", "text me under 555-0140"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.more] for r in P.find_personal_data(docs).collect()}
    assert all(more[i] == ([] if "+" in t else [t.split()[-1]]) for i, t in enumerate(texts))


def test_numbers_in_groups_or_at_the_end_are_found_by_context(spark):
    texts = [f"my phone number is +1 555 010 {1000 + i} {sentence(i, 3)}" for i in range(16)]
    texts += ["my phone number is 555-0199", "my phone number is (555) 010-4477.", "4477 (12) 10.0.0.1 5678, 1234"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    more = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.more] for r in P.find_personal_data(docs).collect()}
    assert {i: found for i, found in more.items() if found} == {16: ["555-0199"], 17: ["(555) 010-4477"]}
    assert [m[3] for m in P._mentions(texts[18], P.known_formats(texts[18]))] == ["10.0.0.1", "4477 (12)", "5678", "1234"]


def test_packing_keeps_every_token_once(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    packed = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", length=256, group_documents=5, with_ids=True).toPandas()
    for doc_id, pieces in packed[packed.doc_id != 6].groupby("doc_id"):
        expected = [*plain.encode(TEXTS[int(doc_id)] or "", add_special_tokens=False).ids, 1]
        pieces = pieces.sort_values("start")
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == expected
        assert [zlib.crc32(ids) for ids in pieces["ids"]] == pieces["ids_crc32"].tolist()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    assert pack_documents(nothing, f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_first_fit_takes_the_first_sequence_with_room():
    sizes = np.array(random.Random(3).choices(range(1, 100), k=200))
    room, expected = [], {}
    for item in np.argsort(-sizes, kind="stable").tolist():
        place = next((i for i, free in enumerate(room) if free >= sizes[item]), len(room))
        room += [100] * (place == len(room))
        expected[item] = (place, 100 - room[place])
        room[place] -= sizes[item]
    bins, offsets = first_fit_decreasing(sizes, 100)
    assert [expected[i] for i in range(200)] == list(zip(bins, offsets))


def test_token_counts_equal_the_best_of_all_segmentations():
    pieces = {"a": -3.0, "b": -3.1, "ab": -4.0, "ba": -4.5, "aba": -5.2, "bb": -7.0}
    words = ["".join(w) for n in range(1, 7) for w in product("ab", repeat=n)]

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        ways = [(best(word[: -len(p)]), s) for p, s in pieces.items() if word.endswith(p)]
        return max((round(before[0] + s, 9), before[1] + 1) for before, s in ways)

    counts = count_tokens(words, pieces)
    assert all(counts[w] == best(w)[1] for w in words)
    assert count_tokens(["aéb"], pieces) == {"aéb": 4}


def test_language_of_unseen_words_comes_from_their_letters(spark, docs):
    rows = [(f"the thing was with them {sentence(i, 3)}", "en") for i in range(20)]
    rows += [(f"der Zeitung nicht schön {sentence(i, 3)}", "de") for i in range(20)] + [(None, "en"), ("rien", None)]
    model = fit_word_model(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], LABELLED))
    texts = ["The things", "NICHT Zeitungen", None, "12 ?!", "½ ² ①"]
    tests = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(tests, model).collect()} == dict(enumerate(["en", "de", *[UNDETERMINED] * 3]))
    untaught = fit_word_model(spark.createDataFrame([], LABELLED))
    assert {r.lang_pred for r in identify_languages(docs, untaught).collect()} == {UNDETERMINED}


def test_quality_model_tells_held_out_texts_apart(spark, docs):
    rows = [(i, sentence(i, 40), 1) for i in range(60)] + [(100 + i, sentence(i, 40).replace(" ", "### "), 0) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = table.select("doc_id", "label").filter("doc_id % 5 != 0")
    weights = fit_quality_model(table, labels, steps=500)
    scored = table.filter("doc_id % 5 = 0").select("label", quality_column(spark, weights).alias("score")).collect()
    assert all((r.score > 0.5) == bool(r.label) for r in scored)
    assert all(0 <= r.score <= 1 for r in docs.select(quality_column(spark, weights).alias("score")).collect())


def test_benchmark_items_are_found_with_other_numbers_and_names(spark, docs, nothing):
    item = "a train leaves the town of Arden at 9 and rides 40 km to meet Bella who waits 40 minutes for it there"
    changed = item.replace("40", "75").replace("Bella", "Carla")
    mixed = item.replace("40 km", "75 km")
    texts = [f"{sentence(1, 30)} {item} {sentence(2, 9)}", f"so {changed}", f"so {mixed}", sentence(5, 200), None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "very short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in leaked_passages(table, benchmark).collect()}
    assert found == {(0, 7): False, (1, 7): True}
    assert leaked_passages(docs, benchmark).count() == 0 == leaked_passages(nothing, benchmark).count()


def test_benchmark_items_full_of_numbers_are_found_if_copied(spark):
    item = "Sort 12 7 30 5 18 9 and 22 in rising order then name the third"
    texts = [f"{sentence(1, 9)}. {item}", item.replace("12 7 30 5 18 9", "11 8 31 6 17 2"), "1 2 3 4 5 6 7 8 9 10 11 12 13 14"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_words) for r in leaked_passages(table, benchmark).collect()] == [(0, 7, 16)]


def test_long_copies_with_one_inconsistent_name_are_found(spark):
    item = f"we asked Bella about it {sentence(1, 20)} and then Bella went home with all of them"
    texts = [item.replace("then Bella", "then Carla"), item.replace("Bella", "Carla")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {(r.doc_id, r.changed_slots) for r in leaked_passages(table, benchmark).collect()} == {(0, True), (1, True)}


def test_shards_fit_and_are_split_only_where_needed(docs, nothing):
    rows = assign_shards(docs, max_bytes=4000).collect()
    assert len(rows) == docs.count()
    held: dict[str, int] = {}
    for row in rows:
        assert row.n_bytes == len((TEXTS[6 if row.doc_id is None else row.doc_id] or "").encode())
        held[row.shard] = held.get(row.shard, 0) + row.n_bytes
    assert all(held[r.shard] == r.shard_bytes and (r.shard_bytes <= 4000 or r.n_bytes > 4000) for r in rows)
    assert not any(a != b and b.startswith(a) for a in held for b in held)
    parents = {s[:-1] for s in held if s}
    assert all(sum(n for s, n in held.items() if s.startswith(p)) > 4000 for p in parents)
    assert assign_shards(nothing).count() == 0


def test_replies_are_linked_by_what_they_quote(spark):
    texts = {
        1: "Shall we meet?\nOn Friday.",
        2: "Yes.\n> Shall we  meet?\n> On Friday.",
        3: "Where?\n> Yes.\n>> Shall we meet?\n>> On Friday.",
        4: "New topic",
        5: "Old one\n> text nobody wrote\n> > Shall we meet?\n> > On Friday.",
        6: None,
    }
    mail = spark.createDataFrame([("list", i, t, "x") for i, t in texts.items()], "channel string, message_id long, text string, depth string")
    found = {r.message_id: (r.parent_id, r.thread_id, r.depth, r.text) for r in reply_threads(mail).collect()}
    assert found == {
        1: (None, 1, 0, texts[1]),
        2: (1, 1, 1, "Yes."),
        3: (2, 1, 2, "Where?"),
        4: (None, 4, 0, "New topic"),
        5: (1, 1, 1, "Old one"),
        6: (None, 6, 0, ""),
    }


def test_replies_that_quote_parts_are_linked(spark):
    texts = {
        1: "Hello all,\nthe hall is free\non Friday.\n\nWho brings the chairs?",
        2: "Hello all,\nthe bus leaves at noon.",
        3: "I do.\n> Who brings the chairs?",
        4: "Good.\n> Hello all,\n> the bus leaves at noon.\n> [...]",
        5: "Fine.\n> the hall is free on\n> Friday.\nAnd me?\n> Who brings the chairs?",
        6: "Late.\n> Hello all,\n> nobody wrote this\n>> I do.",
        7: "Good.",
        8: "Why?\n> the bus leaves at noon.",
        9: "Good.\nBye.",
        10: "Thanks.\n> Bye.",
    }
    mail = spark.createDataFrame([("list", i, t) for i, t in texts.items()], "channel string, message_id long, text string")
    found = {r.message_id: r.parent_id for r in reply_threads(mail).collect()}
    assert found == {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 3, 7: None, 8: 2, 9: None, 10: 9}


def test_equal_answers_are_told_apart_by_what_they_answer(spark):
    texts = {
        1: "Is the hall free?",
        2: "Yes.\n\nOn Mon, 1 Jan, Ann wrote:\n> Is the hall free?",
        3: "Is the bus full?",
        4: "Yes.\n\nOn Tue, 2 Jan, Ben wrote:\n\n> Is the bus full?",
        5: "Thanks!\n\nOn Tue, 2 Jan, Eve wrote:\n> Yes.\n>\n> On Tue, 2 Jan, Ben wrote:\n>> Is the bus full?",
        6: "Good.\n> Yes.\n>> Is the hall free?",
        7: "Which one?\n> Yes.",
        8: "Ann wrote:\nno quotation here",
    }
    mail = spark.createDataFrame([("list", i, t) for i, t in texts.items()], "channel string, message_id long, text string")
    found = {r.message_id: (r.parent_id, r.text) for r in reply_threads(mail).collect()}
    assert {i: f[0] for i, f in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: 4, 6: 2, 7: 4, 8: None}
    assert [found[i][1] for i in (2, 4, 5, 8)] == ["Yes.", "Yes.", "Thanks!", texts[8]]


def test_threads_equal_the_plain_version(spark):
    pick = random.Random(4)
    own, parent, quoted = ["start"], [None], [""]
    for i in range(1, 400):
        parent.append(pick.choice([None, *range(max(0, i - 30), i)]))
        own.append(pick.choice(["yes", "no", "why", f"point {i}", f"note {i} {sentence(i, 3)}"]))
        quoted.append("" if parent[i] is None else own[parent[i]])
    mail, expected = [], {}
    for i, answered in enumerate(parent):
        lines = [own[i]] + ([] if answered is None else [f"> {own[answered]}"])
        lines += [f">> {quoted[answered]}"] if answered is not None and quoted[answered] else []
        same = [j for j in range(i) if answered is not None and (own[j], quoted[j]) == (own[answered], quoted[answered])]
        expected[i], text = max(same, default=None), "\n".join(lines)
        mail += [("a", i, text), ("b", i * 10_000, text)]  # the second channel needs several runs of ids
    mail += [mail[-1], (None, 1, "> yes"), ("a", None, "> yes")]
    found = reply_threads(spark.createDataFrame(mail, "channel string, message_id long, text string")).collect()
    assert len(found) == len(mail) and all(r.parent_id is None for r in found if r.channel is None or r.message_id is None)
    assert {r.message_id: r.parent_id for r in found if r.channel == "a" and r.message_id is not None} == expected
    assert {r.message_id // 10_000: r.parent_id and r.parent_id // 10_000 for r in found if r.channel == "b"} == expected
    assert reply_threads(spark.createDataFrame([], "channel string, message_id long, text string")).count() == 0


def test_a_rare_language_keeps_its_words(spark):
    rows = [(i, sentence(i, 30), "en") for i in range(300)] + [(900 + i, "quixo zarvu plimk", "xx") for i in range(2)]
    model = fit_word_model(spark.createDataFrame(rows, LABELLED), max_documents=20, max_words=50)
    tests = spark.createDataFrame([(1, "zarvu quixo"), (2, sentence(7, 9))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(tests, model).collect()} == {1: "xx", 2: "en"}


def test_copies_of_benchmark_items_in_any_letter_case_are_found(spark):
    item = "In the town of Arden the baker Bella sold 40 loaves to Carla before noon on Monday"
    texts = [item.lower(), item.upper(), item.title(), f"{sentence(3, 20)} {item}", sentence(4, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in leaked_passages(docs, benchmark).collect()) == [0, 1, 2, 3]


def test_short_benchmark_items_are_found_word_for_word(spark):
    texts = ["so who first drew a map of Arden ? nobody", "who first drew a map of Berne ?", "name 3 primes", "so NAME 3 MORE PRIMES now", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "Who first drew a map of Arden"), (8, "Name 3 more primes"), (9, "primes")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaked_passages(docs, benchmark).collect()) == [(0, 7), (3, 8)]


def test_documents_with_a_shared_or_no_id_are_judged_apart(spark):
    item = sentence(11, 20)
    docs = spark.createDataFrame([(1, item), (1, sentence(12, 20)), (None, item), (None, f"so {item}"), (2, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.doc_id for r in leaked_passages(docs, benchmark).orderBy("doc_id").collect()] == [None, None, 1]


def test_repeats_in_long_texts_are_counted_exactly(spark):
    text = " ".join(f"w{i % 70_000}" for i in range(100_000))
    row = quality_verdicts(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_repeat_words == B.rule_counts(text)["n_repeat_words"] == 60_000


def test_one_label_for_each_id_teaches(spark):
    docs = spark.createDataFrame([(1, "good text")] * 50 + [(2, "bad !!"), (None, "x"), (3, None)], "doc_id long, text string")
    labels = [(1, 1), (1, None), (2, 0), (None, 1), (3, 1)]
    assert len(fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, label int"), steps=50))
    assert not fit_quality_model(docs, spark.createDataFrame([], "doc_id long, label int")).any()
