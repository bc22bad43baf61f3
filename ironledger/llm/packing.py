"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.batches import slices
from ironledger.llm.byte_ids import id_encoder
from ironledger.llm.fragments import shared_file

WINDOW = 1024
#: Document ends that are packed together; more of them leave less padding, and take more memory.
POOL = 16_384


def combinations(window: int, lengths: set[int]) -> list[dict[int, int]]:
    """Ways to fill a window exactly with two pieces, or with three of which two are equal."""
    ways = [{a: 1, window - a: 1} if 2 * a < window else {a: 2} for a in sorted(lengths) if 2 * a <= window]
    ways += [{a: 2, window - 2 * a: 1} for a in sorted(lengths) if 2 * a < window and 3 * a != window]
    return [way for way in ways if way.keys() <= lengths]


def repeat_counts(ways: list[dict[int, int]], histogram: dict[int, int], sweeps: int = 30) -> list[float]:
    """Non-negative least squares: how often to use each way so that the pieces used match the histogram.

    Takes one way at a time to its best count, and goes round again."""
    left = {length: float(count) for length, count in histogram.items()}
    counts = [0.0] * len(ways)
    for _ in range(sweeps):
        moved = 0.0
        for k, way in enumerate(ways):
            step = sum(n * left[a] for a, n in way.items()) / sum(n * n for n in way.values())
            step = max(step, -counts[k])
            if step:
                counts[k] += step
                moved = max(moved, abs(step))
                for a, n in way.items():
                    left[a] -= n * step
        if moved < 0.01:
            break
    return counts


def packed(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, length) that hold all pieces; only the last may be short.

    Repeat counts are rounded and used as far as there are pieces. What is left
    goes in greedily, longest first; where nothing fits a gap, a piece is cut."""
    stacks: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for piece, length in enumerate(lengths):
        stacks[length].append((piece, 0))
    ways = combinations(window, set(stacks))
    sequences = []
    for way, count in zip(ways, repeat_counts(ways, {a: len(s) for a, s in stacks.items()}), strict=True):
        for _ in range(min(round(count), *(len(stacks[a]) // n for a, n in way.items()))):
            sequences.append([(*stacks[a].pop(), a) for a, n in way.items() for _ in range(n)])
    sizes = sorted(a for a, stack in stacks.items() if stack)
    room, sequence = window, []
    while sizes:
        at = int(np.searchsorted(sizes, room, side="right")) - 1
        length = sizes[at]  # the longest that fits, or, as at is -1 then, the longest of all
        piece, start = stacks[length].pop()
        if not stacks[length]:
            sizes.pop(at)
        used = min(length, room)
        sequence.append((piece, start, used))
        if used < length:
            rest = length - used
            if not stacks[rest]:
                sizes.insert(int(np.searchsorted(sizes, rest)), rest)
            stacks[rest].append((piece, start + used))
        room -= used
        if not room:
            sequences.append(sequence)
            room, sequence = window, []
    return [*sequences, sequence] if sequence else sequences


def _packer(file, window: int, end_id: int):
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces, strict=True)) or [[]] * len(names)
        return pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(file.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 33
        pool: list[tuple] = []

        def settle() -> pa.RecordBatch:
            nonlocal sequence_id, pool
            done = []
            for sequence in packed([len(p[3]) // 4 for p in pool], window):
                offset = 0
                for piece, start, length in sequence:
                    doc, at, total, ids = pool[piece]
                    done.append((doc, at + start, length, total, sequence_id, offset, ids[4 * start:4 * (start + length)]))
                    offset += length
                sequence_id += 1
            pool = []
            return rows(done)

        for batch in slices(batches, "text"):
            whole = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text or "").tobytes() + end
                total = len(ids) // 4
                full = total - total % window
                for at in range(0, full, window):
                    whole.append((doc, at, window, total, sequence_id, 0, ids[4 * at:4 * (at + window)]))
                    sequence_id += 1
                if full < total:
                    pool.append((doc, full, total, ids[4 * full:]))
            yield rows(whole)
            if len(pool) >= POOL:
                yield settle()
        if pool:
            yield settle()
    return run


def packed_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                     window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Tokenizes documents, ends each with ``end_id``, and packs them into sequences of ``window`` ids.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (where in the
    sequence it lies) and ``ids`` (unsigned little-endian 32-bit numbers). A
    null or empty text is just its end. Rows of equal ids are documents of
    their own; other columns are ignored.

    Whole windows of a long document are sequences by themselves. The ends are
    pooled by the thousand within a task and combined there: nothing is
    shuffled, and only the last sequence of a pool can be short."""
    file = shared_file(documents.sparkSession, tokenizer_path)
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_packer(file, window, end_id),
                        "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
            .withColumnRenamed("id", id_column))
