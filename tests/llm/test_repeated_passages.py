"""Removed passages equal those found by looking up every window."""

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from ironledger.llm.repeated_passages import whole_characters, without_repeated_passages
from ironledger.llm.suffix_runs import front_coded, merged


def by_windows(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = [i for i in range(len(r)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((len(r), sum(gone), len(spans), bytes(b for b, g in zip(r, gone, strict=True) if not g)))
    return out


def found(table, **options):
    rows = without_repeated_passages(table, **options).collect()
    return [(r.n_bytes, sum(s.stop - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_equal_to_all_windows(documents_of):
    rng = random.Random(5)
    shared = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(30, 160))) for _ in range(12)]
    texts = [None, "", "short", "a" * 39, "b" * 40, "c" * 41, "ab" * 60, shared[0]]
    for _ in range(250):
        parts = [rng.choice(shared)[rng.randint(0, 20):] if rng.random() < 0.5 else "".join(rng.choice("abcdefé ") for _ in range(rng.randint(0, 90)))
                 for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    texts += [texts[20]] * 300
    assert found(documents_of(texts), length=40, gram=12) == by_windows(texts, 40)


def test_standard_length(documents_of):
    rng = random.Random(6)
    passage, almost = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (400, 399))
    texts = [f"one{passage}", f"{passage}two", f"x{almost}y", f"z{almost}w", "q" * 401, "r" * 400]
    assert found(documents_of(texts)) == by_windows(texts, 400)


def test_split_characters_go_as_a_whole():
    text = "aéé\ufffdb".encode()
    assert whole_characters(text, [(2, 3)]) == [(1, 3)]
    assert whole_characters(text, [(2, 4), (6, 7)]) == [(1, 8)]
    assert whole_characters(text, [(0, 1), (8, 9)]) == [(0, 1), (8, 9)]


def test_no_documents(documents_of):
    assert without_repeated_passages(documents_of([])).count() == 0


@given(st.lists(st.lists(st.binary(max_size=6), max_size=8), max_size=6))
def test_merged_runs_are_sorted_and_know_their_prefixes(runs):
    runs = [sorted(run) for run in runs]
    out = list(merged([front_coded(run) for run in runs]))
    assert [text for _, text, _, _ in out] == sorted(text for run in runs for text in run)
    before = b""
    for shared, text, run, index in out:
        assert runs[run][index] == text
        assert text[:shared] == before[:shared] and text[shared:shared + 1] != before[shared:shared + 1] or text == before
        before = text
