"""Every column of the whole-table queries, against the tokenizer libraries or a plain computation."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ironledger.llm import table_queries as tq
from ironledger.session import new_work_dir


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the tests: odd ones, a long one, and two that share a passage of 450 bytes."""
    rng = random.Random(12)
    made = [" ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(n)) for n in (90, 120, 60, 5000)]
    shared = (made[3][200:900]).encode()[:450].decode(errors="ignore")
    return dict(enumerate([None, "", " ", "5 ½ ²", "It's <s> 12 </s>.\n\n Été", "漢字 😀", *made, f"{made[0]} {shared}", "x" * 30_000, made[1]], start=3))


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = new_work_dir(spark, "query-tests")
    rows = [(i, t, ["en", "de"][i % 2], "test", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_token_queries(spark, folder, texts, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    def fresh(name):
        made = Tokenizer.from_file(f"{tokenizers_dir}/{name}")
        made.no_truncation()
        made.no_padding()
        return made

    words, pieces, packer = fresh("word_bpe_49k.json"), SentencePieceProcessor(model_file=f"{tokenizers_dir}/piece_bpe_32k.model"), fresh("byte_bpe_50k.json")
    coded = {r.doc_id: tuple(r)[1:] for r in tq.codec_digests(spark, folder).collect()}
    counted = {r.doc_id: tuple(r)[1:] for r in tq.document_tokens(spark, folder).collect()}
    assert coded.keys() == counted.keys() == texts.keys()
    for i, text in texts.items():
        ids = words.encode(text or "", add_special_tokens=False).ids
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), words.decode(ids, skip_special_tokens=False)))
        assert coded[i] == (len(ids), *digests)
        n = len(pieces.encode(text or ""))
        assert counted[i] == (len((text or "").encode()), n, n > 4096)

    placed = tq.packed_pieces(spark, folder).collect()
    for i, text in texts.items():
        ids, at = [*packer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for piece in sorted((r for r in placed if r.doc_id == i), key=lambda r: r.start):
            own = np.array(ids[piece.start:piece.start + piece.length], dtype="<u4")
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(own.tobytes()))
            at += piece.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in placed}:
        at = 0
        for piece in sorted((r for r in placed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 1024


def test_passages_and_languages(spark, folder, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(r[n:n + 400] for r in raw.values() for n in range(len(r) - 399))
    found = {r.doc_id: r for r in tq.passage_removal(spark, folder).collect()}
    for i, r in raw.items():
        gone = bytearray(len(r))
        for n in range(len(r) - 399):
            if seen[r[n:n + 400]] > 1:
                gone[n:n + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        spans = sum(g and (n == 0 or not gone[n - 1]) for n, g in enumerate(gone))
        assert tuple(found[i])[1:5] == (len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert found[i].text == kept.decode(errors="replace")
    assert sum(r.n_spans for r in found.values()) >= 5

    named = {r.doc_id: r for r in tq.document_languages(spark, folder).collect()}
    assert {i for i, r in named.items() if r.held_out} == {i for i in texts if zlib.crc32(str(i).encode()) % 3 == 1}
    assert {i for i, r in named.items() if r.lang_pred == "und"} == {i for i, t in texts.items() if not any(c.isalpha() for c in t or "")}
    assert all(0 <= r.score <= 1 for r in named.values())


def test_vector_and_page_queries(spark, folder):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(120, 16)).astype("float32")
    vectors[7], vectors[60] = vectors[5] * 2, vectors[5] + 0.01
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(200, None), (220, [float("nan")] * 16)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    whole = np.floor(vectors.astype(float) * 64).astype(int)
    best = []
    for query in range(0, 120, 20):
        scores = sorted((-int(whole[query] @ whole[n]), n) for n in range(120) if n != query)[:20]
        best += [(query, rank, n, -score) for rank, (score, n) in enumerate(scores, 1)]
    found = tq.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == best

    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    groups = {r.vec_id: r for r in tq.embedding_groups(spark, folder).collect()}
    assert [groups[n].n_links for n in range(120)] == links.tolist() and links[5] == 2
    assert {n: groups[n].component_id for n in (5, 7, 60, 200, 220)} == {5: 5, 7: 5, 60: 5, 200: 200, 220: 220}
    assert all(r.kept == (r.vec_id == r.component_id) for r in groups.values())

    pages = {1: "é" * 500, 2: "é" * 500, 3: "a" * 999, 4: "a" * 999, 5: None, 6: "é" * 500}
    spark.createDataFrame([(n, f"http://x/{n}", t) for n, t in pages.items()], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    expected = [(n, len((t or "").encode()), hashlib.sha1((t or "").encode()).hexdigest(), *(("revisit", 6) if n < 3 else ("response", None))) for n, t in pages.items()]
    assert sorted(map(tuple, tq.archived_pages(spark, folder).collect())) == expected
