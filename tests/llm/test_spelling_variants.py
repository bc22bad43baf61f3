"""Near words equal those found by trying every edit."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ironledger.llm import spelling_variants as sv

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))


def edits(word, letters=LETTERS):
    cut = {word[:i] + word[i + 1:] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    swapped = {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    return (cut | put | swapped) - {word}


def by_edits(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = {}
    for word, n in words.items():
        near = edits(word) & words.keys()
        most, form = min(((-words[w], w) for w in near), default=(0, None))
        rows[word] = (form, n, len(near), -most) if -most >= 5 * n else (None, n, len(near), None)

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {(w, row[0], root(w), *row[1:]) for w, row in rows.items()}


@given(st.text("abé", min_size=1, max_size=7), st.lists(st.text("abé", min_size=1, max_size=7), unique=True, max_size=40))
def test_scan_of_a_sorted_list(word, words):
    words = sorted(words)
    shared = [0, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    assert [words[n] for n in sv.one_edit_away(word, words, shared[:len(words)])] == sorted(edits(word, "abé") & set(words))


@pytest.mark.parametrize("most_words", [4096, 4])
def test_equal_to_all_edits(documents_of, monkeypatch, most_words):
    monkeypatch.setattr(sv, "MOST_WORDS", most_words)
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeö") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    texts = [None, "", "12 -- ×÷", "Chains CHAINS " * 200, "chainss " * 30, "chainsss " * 5, "tielong " * 5 + "tielonga " * 30 + "tielongb " * 30]
    for stem in stems:
        variants = [stem, *rng.sample(sorted(edits(stem, "abcdeö")), 6)]
        texts += [f"{v.capitalize()}, " * rng.choice([2, 5, 7, 40]) for v in variants]
    found = [tuple(r) for r in sv.spelling_variants(documents_of(texts, word=texts, n=texts)).collect()]
    assert len(found) == len(set(found)) and set(found) == by_edits(texts)
    assert {r[0]: r[2] for r in found}["chainsss"] == "chains"


def test_no_documents(documents_of):
    assert sv.spelling_variants(documents_of([])).count() == 0
