"""Short fingerprints of texts, which stay close where texts are close."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger.llm.batches import binary_column, flat_bytes, slices
from ironledger.llm.shingles import mix

BUCKETS = 256
#: Hexadecimal digits: two for the length class, then one bit per bucket for each quartile.
DIGITS = 2 + 3 * BUCKETS // 4
#: What one length class counts as, in bits, and the number of bits from which texts have nothing in common.
LENGTH_BITS, UNRELATED_BITS = 4, 288
_TABLES = [mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)).astype(np.uint8) for seed in (1, 2, 3)]


def quartile_digests(texts: pa.Array) -> np.ndarray:
    """A row of bytes per text, from counts of its byte triplets.

    Each triplet is hashed to one of 256 buckets. The digest says of each bucket
    whether its count exceeds the lower quartile, the median and the upper
    quartile of all buckets, after a byte that grows with the logarithm of the
    length. Null counts as empty; texts without triplets differ by length only."""
    raw, offsets = flat_bytes(texts)
    one, two, three = (table[raw] for table in _TABLES)
    buckets = one[:-2] ^ two[1:-1] ^ three[2:]
    counts = np.stack([np.bincount(buckets[a:max(a, b - 2)], minlength=BUCKETS) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    limits = np.partition(counts, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1], axis=1)[:, BUCKETS // 4 - 1::BUCKETS // 4][:, :3]
    above = np.packbits(counts[:, None, :] > limits[:, :, None], axis=2).reshape(len(counts), -1)
    sizes = np.round(4 * np.log2(1 + np.diff(offsets))).astype(np.uint8)
    return np.column_stack([sizes, above])


def _digests_of(columns: list[str], keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, columns[0]):
            texts = pa.concat_arrays([batch.column(c) for c in columns]).dictionary_encode()
            # Equal texts, as where one column repeats another's next row, are read once.
            distinct = pa.record_batch([texts.dictionary], names=["text"])
            known = pa.concat_arrays([binary_column(quartile_digests(part.column(0))) for part in slices(iter([distinct]), "text")])
            found, size = known.take(texts.indices), batch.num_rows
            yield pa.record_batch([*(batch.column(k) for k in keep), *(found.slice(n * size, size) for n in range(len(columns)))],
                                  names=[*keep, *columns])
    return run


def document_fingerprints(documents: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """Fingerprints one or more text columns of each row.

    ``texts`` names the new column for each text column, ``keep`` the columns to
    carry along; repeated rows stay apart. Equal texts have equal fingerprints,
    and null has that of the empty text. ``likeness`` compares two of them."""
    columns = list(texts)
    read = documents.select(*keep, *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_text_{n}") for n, c in enumerate(columns)))
    names = [f"_text_{n}" for n in range(len(columns))]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in read.select(*keep).schema), *(f"{n} binary" for n in names)])
    found = read.mapInArrow(_digests_of(names, keep), schema)
    return found.select(*keep, *(F.lower(F.hex(name)).alias(texts[column]) for name, column in zip(names, columns, strict=True)))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, 0 from a fixed number of differing bits on."""
    def number(of: Column, start: int, digits: int) -> Column:
        return F.conv(F.substring(of, start, digits), 16, 10).cast("long")

    bits = LENGTH_BITS * F.abs(number(one, 1, 2) - number(other, 1, 2))
    for start in range(3, DIGITS, 12):
        bits = bits + F.bit_count(number(one, start, 12).bitwiseXOR(number(other, start, 12)))
    return F.greatest(F.lit(0.0), 1 - bits / F.lit(float(UNRELATED_BITS)))
