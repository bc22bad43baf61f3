"""The stages from documents to packed sequences keep what they should."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tables_dir, tokenizers_dir):
    rng = random.Random(8)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    words = [w for r in docs.where("lang = 'en'").limit(50).collect() for w in (r.text or "").split()]
    passage = " ".join(rng.choices(words, k=90))
    fresh = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    # Documents made up for the test: a near copy, a shared passage, one without letters and one without text.
    texts = [fresh[0], fresh[0] + " end", f"{fresh[1]} {passage}", f"{passage} {fresh[2]}", "123 456", None, fresh[3]]
    added = spark.createDataFrame([(10**9 + n, t, None, "test", len(t or "")) for n, t in enumerate(texts)], docs.schema)
    state, seen = docs.union(added), []
    for _, stage in corpus_pipeline.STAGES:
        state = stage(spark, state, tables_dir)
        seen.append({r.doc_id - 10**9: r for r in state.where("doc_id >= 1000000000").collect()})
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert state.columns == docs.columns
    languages, distinct, cut, packed = seen
    assert languages.keys() == {0, 1, 2, 3, 6}
    assert distinct.keys() == {0, 2, 3, 6}
    assert cut.keys() == packed.keys() == {0, 2, 3, 6}
    assert passage not in cut[2].text and fresh[1] in cut[2].text and fresh[2] in cut[3].text
    assert cut[0].text == fresh[0]


def invented(spark, rows):
    """A table of documents made up for the tests, from (doc_id, text, lang)."""
    return spark.createDataFrame([(i, t, lang, "test", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_shared_passages_of_over_50_words_are_cut(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=n)) for n in (2, 3, 4) for _ in range(80)]
    long, short, *own = (" ".join(rng.choices(words, k=k)) for k in (51, 45, 80, 80, 80, 80))
    assert 150 < len(short) < len(long) < 250
    docs = invented(spark, [(0, f"{own[0]} {long}", "en"), (1, f"{long} {own[1]}", "en"), (2, f"{own[2]} {short}", "en"), (3, f"{short} {own[3]}", "en")])
    cut = {r.doc_id: r.text.strip() for r in corpus_pipeline.without_shared_passages(spark, docs, "").collect()}
    assert cut == {0: own[0], 1: own[1], 2: f"{own[2]} {short}", 3: f"{short} {own[3]}"}


def test_repeated_rows_and_null_ids_pass_all_stages(spark, tokenizers_dir):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=n)) for n in (4, 5, 6) for _ in range(80)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(5)]
    passage = " ".join(rng.choices(words, k=60))
    rows = [(1, texts[0], "en"), (1, texts[0], "en"), (2, texts[1], "en"), (None, texts[2], "en"), (None, texts[2], "en"),
            (None, f"{texts[3]} {passage}", "en"), (3, f"{passage} {texts[4]}", "en"), (None, texts[1] + " end", "en")]
    state = invented(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        state = stage(spark, state, "")
        if name == "repeated_passages":
            left = sorted((r.doc_id or 0, r.text.strip()) for r in state.collect())
            assert left == sorted([(1, texts[0]), (2, texts[1]), (0, texts[2]), (0, texts[3]), (3, texts[4])])
    assert sorted(r.doc_id or 0 for r in state.where("start = 0").collect()) == [0, 0, 1, 2, 3]


def test_documents_stay_where_no_language_is_labelled(spark):
    docs = invented(spark, [(1, "some words", None), (2, "漢字", None), (3, "12 !?", None), (4, None, None), (5, "34", "en")])
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.with_language(spark, docs, "").collect()) == [(1, None), (2, None)]


def test_run_writes_every_stage(spark, small_tables_dir, tokenizers_dir):
    assert corpus_pipeline.run(spark, small_tables_dir).where("length > 0").count() > 0


def test_real_replacement_characters_stay(spark):
    rng = random.Random(2)
    own, passage = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(70)) for _ in range(2))
    docs = spark.createDataFrame([(1, f"� {own}é{passage}"), (2, passage)], "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("test"), "n_chars": F.length("text")})
    cut = {r.doc_id: r.text for r in corpus_pipeline.without_shared_passages(spark, docs, "").collect()}
    assert cut == {1: f"� {own}é"}


def test_language_stage_moves_each_text_once(spark):
    docs = invented(spark, [(1, "some words", "en"), (2, None, "en"), (3, "12", None), (4, "des mots", "fr")])
    found = corpus_pipeline.with_language(spark, docs, "")
    assert {(r.doc_id, r.text, r.lang) for r in found.collect()} == {(1, "some words", "en"), (4, "des mots", "fr")}
    plan = found._jdf.queryExecution().analyzed().toString()
    carried = next(line for line in plan.splitlines() if "AS carried#" in line)
    assert "doc_id" in carried and "struct(" in carried and ", text, text#" not in carried
