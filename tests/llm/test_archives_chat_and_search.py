"""Archives, chat transcripts, exact search and language identification on small tables."""

import hashlib
import random

import numpy as np

from ironledger.llm.chat_snapshots import complete_conversations
from ironledger.llm.language_id import identified_languages, learned_languages
from ironledger.llm.top_scores import best_in_blocks, top_scores
from ironledger.llm.warc_archives import read_archives, write_archives
from ironledger.session import new_work_dir


def test_archives_read_back(spark):
    large, exact = "<p>é</p>\r\n\r\n" * 200, "y" * 1000
    pages = [(1, "http://a/1", large), (2, None, large), (3, "http://a/\r\n3", large), (4, "u", None), (5, "u", ""), (6, "u", "WARC/1.1\r\n\r\n"),
             (7, "u", exact), (8, "u", exact), (9, "u", "z" * 999), (10, "u", "z" * 999), (11, "u", "\r\n\r\n")]
    folder = new_work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3), folder)
    rows = {r.id: r for r in read_archives(spark, folder).collect()}
    assert rows.keys() == {p[0] for p in pages}
    refers = {1: 3, 2: 3, 7: 8}
    for page, _, html in pages:
        payload, row = (html or "").encode(), rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", refers[page]) if page in refers else ("response", None))
        assert row.payload == (None if page in refers else payload)


def test_conversations_that_begin_longer_ones_go(spark):
    # Chat turns made up for the test.
    logs = {1: ["hi", "hello"], 2: ["hi", "hello", "more"], 3: ["hi", "hello", "other"], 4: ["hi", "hello", "more"], 5: ["hello", "hi"], 6: [None], 7: ["", "x"],
            8: ["hi", "hel"]}
    turns = [(conv, n, "user" if n % 2 == 0 else None, text, "x") for conv, texts in logs.items() for n, text in enumerate(texts)]
    turns += [turns[2]] * 3
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, position string").repartition(4)
    rows = {r.conv_id: r for r in complete_conversations(table).collect()}
    assert rows.keys() == {2, 3, 4, 5, 7, 8}
    assert (rows[2].n_turns, rows[2].text) == (3, "<|user|>\nhi\n<|unknown|>\nhello\n<|user|>\nmore\n")
    assert complete_conversations(table.limit(0)).count() == 0


def test_turns_of_one_number_come_in_one_order(spark):
    # Chat turns made up for the test; each odd conversation lacks the last turn that the one before has.
    full = {n: [(0, "user", f"{n}a"), (0, "user", f"{n}b"), (0, "bot", f"{n}c"), (1, "user", "end")] for n in range(0, 40, 2)}
    turns = [(n, *t) for n, said in full.items() for t in said] + [(n + 1, *t) for n, said in full.items() for t in said[:3]]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    kept = complete_conversations(table).collect()
    assert {r.conv_id for r in kept} == full.keys()
    # What a rendered conversation begins with is also left out when it is logged by itself.
    first = [(r.conv_id, r.text.split("<|")[1:3]) for r in kept]
    shorter = [(n + 1, 0, *turn.rstrip("\n").split("|>\n")) for n, parts in first for turn in parts]
    again = table.where("conv_id % 2 = 0").union(spark.createDataFrame(shorter, table.schema))
    assert {r.conv_id for r in complete_conversations(again).collect()} == full.keys()


def test_turns_without_an_id_are_one_conversation(spark):
    # Chat turns made up for the test.
    turns = [(None, 0, "user", "hi"), (None, 1, "bot", "yes"), (1, 0, "user", "hi"), (2, 0, "user", "no")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    assert {r.conv_id: r.n_turns for r in complete_conversations(table).collect()} == {None: 2, 2: 1}


def by_sorting(ids, vectors, queries, k):
    out = []
    for query in queries:
        scores = sorted((-int(vectors[query] @ vectors[i]), i) for i in ids if i != query)[:k]
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return out


def test_search_equals_sorting_all(spark):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(np.floor(rng.normal(size=(700, 8)) * 3)))
    vectors |= {n: vectors[0] for n in range(700, 760)}  # ties
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in vectors.items()], "id long, vector array<double>").repartition(5)
    found = sorted(tuple(r) for r in top_scores(rows, rows.where("id % 20 = 0"), k=7).collect())
    assert found == by_sorting(vectors, vectors, [n for n in vectors if n % 20 == 0], 7)
    few = rows.where("id < 3")
    assert top_scores(few, few, k=7).count() == 6
    assert top_scores(rows.limit(0), rows.limit(0)).count() == 0


def test_blocks_below_the_bound_do_not_change_the_result():
    rng = np.random.default_rng(3)
    rows = np.floor(rng.normal(size=(300, 6)) * 5)
    ids = np.arange(300)
    small = best_in_blocks(ids[:9], rows[:9], ids, rows, 5, block_rows=16)
    whole = best_in_blocks(ids[:9], rows[:9], ids, rows, 5, block_rows=300)
    assert all((a == b).all() for a, b in zip(small, whole, strict=True))


def test_languages_are_told_apart(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = learned_languages(documents.where("doc_id % 3 <> 1"))
    found = identified_languages(documents.where("doc_id % 3 = 1"), network, ["doc_id", "lang"]).collect()
    labelled = [r for r in found if r.lang is not None and r.lang_pred != "und"]
    assert len(labelled) > 200 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang == r.lang_pred for r in labelled) >= 0.95 * len(labelled)


def test_texts_without_letters_are_unknown(documents_of):
    rng = random.Random(4)
    words = {"aa": ["tok", "rak", "kot"], "bb": ["mel", "lim", "sel"]}
    labels = [rng.choice(["aa", "bb"]) for _ in range(60)] + [None, "aa", "bb"]
    texts = [" ".join(rng.choices(words[x], k=30)) for x in labels[:60]] + [None, "12 !?", ""]
    table = documents_of(texts, lang=labels)
    found = {r.doc_id: r for r in identified_languages(table, learned_languages(table), ["doc_id"]).collect()}
    assert [found[n].lang_pred for n in range(63)] == [*labels[:60], "und", "und", "und"]
    assert identified_languages(table, learned_languages(table.limit(0)), ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_every_language_is_learned(documents_of):
    labels = [f"l{n}" for n in range(230) for _ in range(1 + n % 3)]
    table = documents_of([f"{x} word" for x in labels], lang=labels)
    assert set(learned_languages(table).labels) == set(labels)
    assert set(learned_languages(table, most_documents=20).labels) == set(labels)
