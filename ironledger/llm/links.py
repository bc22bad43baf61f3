"""Groups of linked rows: candidates from shared buckets, blocks of pairs, components.

The near-duplicate operators share these steps. Pairs are compared inside
tasks and never become rows: a task reports only enough links to keep what it
found connected, at most one per row that it read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.stages import Stages

BLOCK = 1024
#: Groups of up to so many rows are compared together, all groups of a batch at once.
FEW = 12
EDGE = "a long, b long"


def in_blocks(rows: DataFrame, keys: list[str], count: str, size: int = BLOCK) -> DataFrame:
    """Deals each group of ``keys`` into blocks and sends every pair of blocks to a place of its own.

    ``count`` names the column with the group's size. Adds ``side``, the row's
    own block, and ``p`` and ``q``, the pair of blocks (p <= q) it goes to; a
    group within ``size`` rows has the one pair (0, 0). Any two rows of a group
    meet with different sides in one place, or with equal sides where p = q."""
    pieces = F.ceil(F.col(count) / F.lit(size)).cast("int")
    return (rows.withColumn("side", F.pmod(F.xxhash64("id"), pieces).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), pieces - 1)))
            .withColumn("p", F.least("side", "_other")).withColumn("q", F.greatest("side", "_other"))
            .drop("_other", count)
            .repartition(*keys, "p", "q").sortWithinPartitions(*keys, "p", "q"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from sorted batches, with the first row of each group (and the end)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and not _same_key(held[-1], batch, keys):
            yield _with_starts(pa.Table.from_batches(held), keys)
            held = []
        starts = _with_starts(pa.Table.from_batches([batch]), keys)[1]
        if len(starts) > 2:
            done = pa.Table.from_batches([*held, batch.slice(0, int(starts[-2]))])
            yield _with_starts(done, keys)
            held = []
            batch = batch.slice(int(starts[-2]))
        held.append(batch)
    if held:
        yield _with_starts(pa.Table.from_batches(held), keys)


def _same_key(one: pa.RecordBatch, other: pa.RecordBatch, keys: list[str]) -> bool:
    return all(one.column(k)[one.num_rows - 1] == other.column(k)[0] for k in keys)


def _with_starts(table: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return table, np.append(np.flatnonzero(new), table.num_rows)


def spanning_links(near: np.ndarray) -> np.ndarray:
    """Index pairs (root, member) that connect what the symmetric boolean matrix connects."""
    left = np.ones(len(near), dtype=bool)
    links = []
    for root in range(len(near)):
        if not left[root]:
            continue
        left[root] = False
        front = near[root] & left
        while front.any():
            left &= ~front
            found = np.flatnonzero(front)
            links.append(np.column_stack([np.full(len(found), root), found]))
            front = near[found].any(axis=0) & left
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=np.int64)


def facing(sides: np.ndarray, p: int, q: int) -> np.ndarray:
    """Which pairs of rows this pair of blocks is to compare."""
    return np.ones((len(sides), len(sides)), dtype=bool) if p == q else sides[:, None] != sides[None, :]


def edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def close_codes(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links rows of a bucket whose two-word codes differ in at most ``radius`` bits."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "p", "q"]):
            ids, side, p, q = (table.column(c).to_numpy() for c in ("id", "side", "p", "q"))
            codes = np.column_stack([table.column(c).to_numpy().view(np.uint64) for c in ("code1", "code2")])
            size = np.diff(starts)
            group = np.repeat(np.arange(len(size)), np.where(size <= FEW, size, 0))
            small = np.flatnonzero(np.repeat(size <= FEW, size))
            found = [np.zeros((0, 2), dtype=np.int64)]
            for step in range(1, min(FEW, len(small))):
                same = np.flatnonzero(group[step:] == group[:-step])
                if not len(same):
                    break
                one, other = small[same], small[same + step]
                near = np.bitwise_count(codes[one] ^ codes[other]).sum(axis=1, dtype=np.int64) <= radius
                near &= (p[one] == q[one]) | (side[one] != side[other])
                found.append(np.column_stack([ids[one], ids[other]])[near])
            for start, stop in zip(starts[:-1][size > FEW], starts[1:][size > FEW], strict=True):
                own = codes[start:stop]
                far = sum(np.bitwise_count(own[:, None, k] ^ own[None, :, k]).astype(np.int16) for k in (0, 1))
                near = (far <= radius) & facing(side[start:stop], p[start], q[start])
                found.append(ids[start:stop][spanning_links(near)])
            links = np.concatenate(found)
            if len(links):
                yield edge_batch(links[:, 0], links[:, 1])
    return link


def bucket_links(stages: Stages, rows: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between rows that share a bucket and have close codes.

    ``rows`` has (bucket, id, code1, code2), one row per bucket an id is in.
    Buckets of one row are left out before anything else moves; large ones are
    dealt out in blocks, so no task holds a whole hot bucket."""
    shared = stages.put(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shared_buckets")
    together = in_blocks(rows.join(shared, "bucket"), ["bucket"], "members")
    return together.mapInArrow(close_codes(radius), EDGE).distinct()


def components(stages: Stages, links: DataFrame, label: str) -> DataFrame:
    """(id, component) for every linked id; the component is its smallest id.

    Alternates two steps until nothing changes: each id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Every
    pass shuffles the remaining links only, and their number never grows."""
    stars = stages.put(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{label}_0")
    state, turn = None, 0
    while True:
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == state or not now[0]:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct())
        state, turn = now, turn + 1
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        # An id with several smaller neighbours keeps its own link to the smallest, as v = m is among them.
        stars = stages.put(smaller.distinct(), f"{label}_{turn}")
        stages.drop(f"{label}_{turn - 1}")
