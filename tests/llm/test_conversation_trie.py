"""Nodes equal those of a tree built from every beginning of every conversation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ironledger.llm import conversation_trie as ct


def by_beginnings(conversations):
    """Expected nodes from {id: [(role, text), ...]}."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0

    def ends(path):
        ids = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    return Counter((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path], saved[path], ends(path))
                   for path, ids in members.items())


@pytest.mark.parametrize(("most_turns", "id_range"), [(1 << 16, 1 << 16), (6, 3)])
def test_equal_to_all_beginnings(spark, monkeypatch, most_turns, id_range):
    monkeypatch.setattr(ct, "MOST_TURNS", most_turns)
    monkeypatch.setattr(ct, "ID_RANGE", id_range)
    rng = random.Random(4)
    # Turns made up for the test; "ab" + "c" and "a" + "bc" must stay apart.
    made = [("user", "hi"), ("user", ""), ("", "userhi"), ("a", "bc"), ("ab", "c"), ("user", "é" * 40), ("bot", "x" * 70_000)]
    plain = {n: [rng.choice(made) for _ in range(rng.randint(0, 5))] for n in range(120)}
    plain |= {n: [made[0]] * 30 + [rng.choice(made)] * (n % 2) for n in range(200, 260)}
    rows = [(n, turns, "extra") for n, turns in plain.items()]
    rows += [rows[7], rows[7], (None, [made[0]], "no id"), (500, None, "no turns"), (501, [(None, None), ("user", None)], "nulls")]
    expected = by_beginnings(plain | {500: [], 501: [("", ""), ("user", "")]})
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, path string").repartition(4)
    assert Counter(tuple(r) for r in ct.conversation_trie(table).collect()) == expected


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert ct.conversation_trie(table).count() == 0
