"""Near-duplicate groups equal those of a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from ironledger.llm.near_dup_text import near_duplicate_documents
from ironledger.llm.near_dup_vectors import FOUND, HammingTables, near_duplicate_vectors, pairs_at


def groups(ids, links):
    """The smallest id that each id reaches over links."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(one, other):
    common = sum((one & other).values())
    return common / ((sum(one.values()) + sum(other.values()) - common) or 1)


@pytest.fixture(scope="module")
def copies():
    """Texts made up for the test: exact copies, copies with a few changed words, chains and short texts."""
    rng = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    texts = [None, "", "  ", "one two", "One  two", "one two three", "a b c d e a b c d e a b c d e", "a b c d e a b c d e"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(30, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            changed = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 6, 20])):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append("\n".join(changed).upper())
    texts += [texts[8]] * 1500  # one large group of exact copies
    return texts


def test_texts_equal_brute_force(documents_of, copies):
    found = {r.doc_id: r for r in near_duplicate_documents(documents_of(copies)).collect()}
    first = {}
    for n, text in enumerate(copies):
        first.setdefault(text, n)
    bags = {n: bag(text) for text, n in first.items()}
    close = [(a, b, similarity(bags[a], bags[b])) for a in bags for b in bags if a < b]
    want = groups(bags, [(a, b) for a, b, s in close if s >= 0.8])
    for n, text in enumerate(copies):
        expected = want[first[text]] if bags[first[text]] else n
        assert (found[n].group_id, found[n].kept) == (expected, n == expected), (text or "")[:60]
    assert len(found) == len(copies)


def test_no_documents(documents_of):
    assert near_duplicate_documents(documents_of([])).count() == 0
    assert [tuple(r) for r in near_duplicate_documents(documents_of([None])).collect()] == [(0, 0, True)]


def test_all_texts_of_a_repeated_id_count(spark):
    rng = random.Random(9)
    own = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)) for _ in range(60)]
    # Each id under 30 has two texts; documents from 100 and 200 on are near copies of either.
    rows = [(n % 30, text) for n, text in enumerate(own)] + [(100 + n, own[n] + " end") for n in range(30)] + [(200 + n, own[30 + n] + " end") for n in range(30)]
    found = {r.doc_id: r.group_id for r in near_duplicate_documents(spark.createDataFrame([*rows, (None, "x"), (None, "y")], "doc_id long, text string")).collect()}
    assert found == {**{n + more: n for n in range(30) for more in (0, 100, 200)}, None: None}


def by_pairs(vectors, least=0.9):
    usable = {n: np.array(v, dtype=float) for n, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = list(usable)
    unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)]
    count = Counter(a for a, _ in links)
    return count, groups(range(len(vectors)), links)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 32))
    vectors = [(centres[rng.integers(60)] + rng.normal(size=32) * rng.choice([0, 0.1, 0.25, 0.8])).tolist() for _ in range(900)]
    vectors += [vectors[0]] * 1300  # more copies than one block holds
    vectors += [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1e-300] * 32, [1e300] * 32]
    table = spark.createDataFrame([(n, v, 1) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>, id int")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    count, component = by_pairs([v if n < len(vectors) - 2 else [1.0] * 32 for n, v in enumerate(vectors)])
    assert len(found) == len(vectors)
    assert sum(r.n_links for r in found.values()) >= 0.99 * sum(count.values())
    assert all(found[n].n_links <= count[n] for n in found)
    same = sum(found[n].component_id == component[n] and found[n].kept == (n == component[n]) for n in found)
    assert same >= 0.99 * len(found)


def test_recall_over_all_embeddings(spark, tables_dir):
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    rows = sorted(table.collect(), key=lambda r: r.vec_id)
    count, _ = by_pairs([r.embedding for r in rows])
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    assert sum(found.values()) >= 0.98 * sum(count.values())
    assert all(found[r.vec_id] <= count[n] for n, r in enumerate(rows))


def test_recall_where_vectors_share_a_direction(spark):
    rng = np.random.default_rng(4)
    one, away = rng.normal(size=(2, 1500, 63))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    near = 1 - 0.0995 / 0.36  # a cosine of 0.9005 once the common part is added
    rows = np.concatenate([one, near * one + np.sqrt(1 - near * near) * away])
    vectors = np.column_stack([np.full(len(rows), 0.8), 0.6 * rows]).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    count, _ = by_pairs(vectors)
    assert sum(r.n_links for r in near_duplicate_vectors(table).collect()) >= 0.95 * sum(count.values()) > 2800


def test_few_vectors(spark):
    shape = "vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], shape)).count() == 0
    assert [tuple(r) for r in near_duplicate_vectors(spark.createDataFrame([(4, [1.0, 2.0])], shape)).collect()] == [(4, 0, 4, True)]
    pair = near_duplicate_vectors(spark.createDataFrame([(4, [1.0, 2.0]), (9, [2.0, 4.0])], shape)).collect()
    assert sorted(map(tuple, pair)) == [(4, 1, 4, True), (9, 1, 4, False)]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (None, [1.0, 0.0]), (4, [1.0, 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 0, None, True), (4, 2, 1, False)]))


@pytest.mark.parametrize("common", [0.0, 0.8])
def test_buckets_stay_level_as_the_table_grows(common):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = np.column_stack([np.full(len(vectors), common), np.sqrt(1 - common * common) * vectors])
    largest = []
    for rows in (2_000, 20_000):
        tables = HammingTables(vectors[:2_000], 0.9, rows)
        largest.append(np.mean([np.unique(part, return_counts=True)[1].max() for part in tables.parts(vectors[:rows]).T]))
        one, other, _ = pairs_at(0.9, vectors[-2_000:])
        assert (tables.parts(one) == tables.parts(other)).any(axis=1).mean() >= FOUND - 0.03
    assert largest[1] < 3 * largest[0]


def test_vectors_that_share_a_direction_form_no_group_without_links(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(4_000, 64))
    vectors = np.column_stack([np.full(len(vectors), 0.8), 0.6 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)])
    count, component = by_pairs(vectors.tolist())
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(table).collect()
    assert all(r.n_links <= count[r.vec_id] for r in found)
    assert sum(r.component_id == component[r.vec_id] for r in found) >= 0.99 * len(found)
