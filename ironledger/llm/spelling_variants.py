"""Words one letter away from a much more frequent one."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.llm.links import whole_groups
from ironledger.llm.stages import Stages

LEAST_LETTERS, LEAST_OCCURRENCES, TIMES = 6, 5, 5
#: What separates words: all but the letters a to z and those from U+00C0 to U+00FF.
NO_LETTERS = "[^a-zÀ-ÿ]+"
#: Lists of more words are split before they are scanned.
MOST_WORDS = 4096
_LIST = ["size", "turns", "head", "tail", "common"]
_FAR = 2


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n): how often each word of six letters or more occurs, A to Z in lower case."""
    words = F.split(F.translate(F.col(text_column).cast("string"), ascii_uppercase, ascii_lowercase), NO_LETTERS)
    return (documents.select(F.explode(words).alias("word")).where(F.length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def one_edit_away(word: str, words: list[str], shared: list[int]) -> list[int]:
    """Which of the sorted ``words`` differ from ``word`` by one letter inserted, deleted or replaced.

    ``shared[i]`` is the number of letters that words i - 1 and i begin with in
    common. The scan keeps a row of the edit matrix per letter, of which only the
    three cells next to the diagonal can be within one edit, and goes on from the
    last row that still holds. Once a row has no such cell, all words that begin
    with the same letters are skipped."""
    beside = f"\0{word}\0\0"
    rows, found, at = [(_FAR, 0, 1)], [], 0
    while at < len(words):
        other = words[at]
        del rows[shared[at] + 1:]
        low, mid, high = rows[-1]
        for depth in range(len(rows) - 1, len(other)):
            if depth > len(word):
                low = mid = high = _FAR
            else:
                letter = other[depth]
                below = min(mid + 1, low + (beside[depth] != letter))
                mid = min(mid + (beside[depth + 1] != letter), high + 1, below + 1)
                high = min(high + (beside[depth + 2] != letter), mid + 1)
                low = below
            if low >= _FAR and mid >= _FAR and high >= _FAR:
                start = other[:depth] + chr(ord(other[depth]) + 1)
                at = bisect_left(words, start, at + 1)
                break
            rows.append((low, mid, high))
        else:
            longer = len(word) - len(other)
            if abs(longer) < 2 and (low, mid, high)[longer + 1] == 1:
                found.append(at)
            at += 1
    return found


def _turns(size: int, shared: int, splits: int) -> int:
    """Of the lists that two words share after so many splits, the one that is to report them.

    ``size`` is the length of the longer word and ``shared`` what both begin with
    in common. The bits of the result, after a leading one, say of each split
    whether the words have its first half in common (1) or have to differ there."""
    turns, head, tail = 1, 0, 0
    for _ in range(splits):
        half = (size - head - tail) // 2
        if shared >= head + half:
            turns, head = 2 * turns + 1, head + half
        else:
            turns, tail = 2 * turns, tail + half
    return turns


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a list with a near word in it: how many there are, and the best of them."""
    for table, starts in whole_groups(batches, _LIST):
        words, counts = table["word"].to_pylist(), table["n"].to_pylist()
        lists = list(zip(*(table[c].to_pylist() for c in _LIST[:4]), strict=True))
        near: dict[tuple[int, str], list] = defaultdict(list)
        for start, stop in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            size, turns, head, tail = lists[start]
            backwards = tail > head
            own = sorted((w[::-1] if backwards else w, w, n) for w, n in zip(words[start:stop], counts[start:stop], strict=True))
            order = [w for w, _, _ in own]
            shared = [0, *(len(commonprefix(pair)) for pair in zip(order[:-1], order[1:], strict=True))]
            for turned, word, n in own:
                if len(word) < size:
                    continue
                for other in one_edit_away(turned, order, shared):
                    _, second, m = own[other]
                    if _turns(size, len(commonprefix((word, second))), turns.bit_length() - 1) == turns:
                        near[start, word].append((-m, second))
                        if len(second) < size:
                            near[start, second].append((-n, word))
        if near:
            best = [min(found) for found in near.values()]
            yield pa.record_batch([pa.array([w for _, w in near]), pa.array([len(found) for found in near.values()], pa.int64()),
                                   pa.array([-n for n, _ in best], pa.int64()), pa.array([w for _, w in best])],
                                  names=["word", "n_near", "form_n", "form"])


def _split(rows: DataFrame) -> DataFrame:
    """Two words one edit apart share either the first or the last half of the letters that a list leaves open."""
    half = F.floor((F.col("size") - F.col("head") - F.col("tail")) / 2).cast("int")
    first = F.struct((F.col("turns") * 2 + 1).alias("turns"), (F.col("head") + half).alias("head"), "tail")
    last = F.struct((F.col("turns") * 2).alias("turns"), "head", (F.col("tail") + half).alias("tail"))
    return rows.select("word", "n", "size", F.explode(F.array(first, last)).alias("half")).select("word", "n", "size", "half.*").withColumn(
        "common", F.xxhash64(F.expr("left(word, head)"), F.expr("right(word, tail)")))


def near_words(stages: Stages, vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for each word of (word, n) with others one edit away; the form has the largest n.

    Words of equal length, or one letter apart, meet in lists that share half of
    their letters. Lists of over ``MOST_WORDS`` are halved again, down to a single
    open letter, so no list outgrows its task whatever the vocabulary."""
    whole = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"),
                              F.lit(1).cast("long").alias("turns"), F.lit(0).alias("head"), F.lit(0).alias("tail"))
    rows, ready, turn = _split(whole), [], 0
    while True:
        large = stages.put(rows.groupBy(_LIST).agg(F.count(F.lit(1)).alias("words"))
                           .where((F.col("words") > MOST_WORDS) & (F.col("size") - F.col("head") - F.col("tail") > 1)).drop("words"), f"large_{turn}")
        if large.isEmpty():
            break
        ready.append(rows.join(large, _LIST, "left_anti"))
        rows, turn = _split(rows.join(large, _LIST, "left_semi")), turn + 1
    for other in ready:
        rows = rows.unionByName(other)
    found = (rows.select(*_LIST, "word", "n").repartition(*_LIST).sortWithinPartitions(*_LIST)
             .mapInArrow(_neighbours, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form"))


def _with_roots(stages: Stages, words: DataFrame) -> DataFrame:
    """Follows forms to the last one; each turn doubles the steps that a word has behind it."""
    roots, turn = stages.put(words.where("form is not null").select("word", F.col("form").alias("root")), "roots_0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        turn += 1
        roots = stages.put(roots.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root")), f"roots_{turn}")


def spelling_variants(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Groups spelling variants in the vocabulary of the documents.

    Returns per word of at least six letters and five occurrences: ``n``, its
    occurrences; ``n_near``, the words one letter away; ``form``, the most
    frequent of these (of equal ones the first in order) if it occurs at least
    five times as often as the word, with ``form_n``; and ``root``, the last in
    the chain of forms, or the word itself. Null and empty texts hold no words,
    repeated rows count each time, and other columns are ignored."""
    stages = Stages(documents.sparkSession, "spelling")
    vocabulary = stages.put(word_counts(documents, text_column).where(F.col("n") >= LEAST_OCCURRENCES), "vocabulary")
    frequent = F.col("form_n") >= TIMES * F.col("n")
    words = vocabulary.join(near_words(stages, vocabulary), "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n"))
    return _with_roots(stages, stages.put(words, "words")).select("word", "form", "root", "n", "n_near", "form_n")
