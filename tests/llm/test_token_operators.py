"""Encoding, counting and packing agree with the tokenizer libraries, and whole documents come back."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ironledger.llm.byte_ids import id_encoder
from ironledger.llm.packing import combinations, packed, packed_documents, repeat_counts
from ironledger.llm.token_counts import token_counts
from ironledger.llm.word_codec import WordEncoder, encoded_and_decoded


@pytest.fixture(scope="module")
def texts(spark, small_tables_dir, odd_texts):
    return [r.text for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()] + odd_texts.few


def library(path):
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(path)
    made.no_truncation()
    made.no_padding()
    return made


def test_codec_equals_the_library(documents_of, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    made = library(path)
    for row in encoded_and_decoded(documents_of(texts), path).collect():
        ids = made.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids))), texts[row.doc_id]
        assert row.decoded == made.decode(ids, skip_special_tokens=False)


def test_words_split_at_forced_boundaries_encode_alike(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    made = library(path)
    with open(path, "rb") as file:
        encoder = WordEncoder(file.read())

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Z", "Cc"]), min_size=1, max_size=12), max_size=5))
    def same(words):
        words = [w for w in words if w.split() == [w]]
        assert encoder.encode(words) == [made.encode(w, add_special_tokens=False).ids for w in words]
    same()


def test_counts_equal_the_library(documents_of, texts, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    made = SentencePieceProcessor(model_file=path)
    for row in token_counts(documents_of(texts), path).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(made.encode(text))), text[:80]


def test_packing_holds_every_id_once(documents_of, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    made = library(path)
    rows = packed_documents(documents_of(texts), path).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length > 0
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert documents.keys() == set(range(len(texts)))
    for doc, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), dtype="<u4").tolist()
        assert ids == [*made.encode(texts[doc] or "", add_special_tokens=False).ids, 0], texts[doc]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    short = 0
    for pieces in sequences.values():
        end = 0
        for piece in sorted(pieces, key=lambda r: r.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 1024
        short += end < 1024
    assert short <= 3  # one for each partition


def test_ids_equal_the_library_for_any_text(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    made = library(path)
    with open(path, "rb") as file:
        encode = id_encoder(file.read())

    @settings(max_examples=400, deadline=None)
    @given(st.text(max_size=60))
    def same(text):
        assert encode(text).tolist() == made.encode(text, add_special_tokens=False).ids
    same()
    blank = "a" + " " * 1_200_000 + "b"
    assert encode(blank).tolist() == made.encode(blank, add_special_tokens=False).ids


def test_combinations_fill_the_window_and_match_the_histogram():
    ways = combinations(10, {1, 3, 4, 6, 7, 5})
    assert all(sum(length * n for length, n in way.items()) == 10 for way in ways)
    assert {3: 1, 7: 1} in ways and {5: 2} in ways and {3: 2, 4: 1} in ways
    counts = repeat_counts([{3: 1, 7: 1}, {5: 2}], {3: 40, 7: 40, 5: 10})
    assert counts == pytest.approx([40, 5], abs=0.1)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 63), max_size=80))
def test_packed_pieces_cover_all_lengths(lengths):
    sequences = packed(lengths, 64)
    assert all(sum(n for _, _, n in s) == 64 for s in sequences[:-1])
    seen = defaultdict(set)
    for piece, start, length in (p for s in sequences for p in s):
        spot = set(range(start, start + length))
        assert not spot & seen[piece]
        seen[piece] |= spot
    assert all(seen[n] == set(range(length)) for n, length in enumerate(lengths))


def test_empty_table(documents_of, tokenizers_dir):
    none = documents_of([])
    assert encoded_and_decoded(none, os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0
    assert token_counts(none, os.path.join(tokenizers_dir, "piece_bpe_32k.model")).count() == 0
    assert packed_documents(none, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0
