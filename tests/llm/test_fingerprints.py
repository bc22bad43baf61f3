"""Fingerprints equal those counted byte by byte, and stay close where texts are close."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from ironledger.llm import fingerprints as fp


def by_hand(text):
    raw, tables = (text or "").encode(), [t.tolist() for t in fp._TABLES]
    counts = Counter(tables[0][a] ^ tables[1][b] ^ tables[2][c] for a, b, c in zip(raw, raw[1:], raw[2:]))
    ordered = sorted(counts[n] for n in range(fp.BUCKETS))
    bits = "".join("01"[counts[n] > ordered[part * fp.BUCKETS // 4 - 1]] for part in (1, 2, 3) for n in range(fp.BUCKETS))
    return f"{int(bits, 2):0{fp.DIGITS - 2}x}"


def test_equal_to_counts_by_hand(documents_of, odd_texts):
    texts = [*odd_texts.few, odd_texts.few[5], "long " * 300_000]
    rows = fp.document_fingerprints(documents_of(texts), {"text": "mark"}, ["doc_id", "id"]).collect()
    marks = {r.doc_id: r.mark for r in rows}
    assert len(rows) == len(texts) and {r.id for r in rows} == {"x"}
    assert [marks[n][2:] for n in range(len(texts))] == [by_hand(t) for t in texts]
    assert marks[0] == marks[1] and marks[5] == marks[len(odd_texts.few)]
    assert {len(m) for m in marks.values()} == {fp.DIGITS}


def test_several_columns_and_likeness(spark):
    words = [f"w{n * n % 997}" for n in range(600)]
    text, edited, other = " ".join(words), " ".join(words[:540]), " ".join(f"{n ** 3 % 991:x}q" for n in range(600))
    rows = spark.createDataFrame([(text, edited, other), (None, "", "")], "a string, b string, c string")
    marked = fp.document_fingerprints(rows, {"a": "x", "b": "y", "c": "z"}, [])
    same, near, far = (fp.likeness(F.col("x"), F.col(c)).alias(f"to_{c}") for c in "xyz")
    found = marked.select(same, near, far).collect()
    assert found[0].to_x == 1 and found[0].to_y > 0.7 > 0.4 > found[0].to_z >= 0
    assert tuple(found[1]) == (1, 1, 1)


def test_no_documents(documents_of):
    assert fp.document_fingerprints(documents_of([]), {"text": "mark"}, ["doc_id"]).count() == 0
    assert fp.quartile_digests(pa.array(["", None])).shape == (2, fp.DIGITS // 2)
