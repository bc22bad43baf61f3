"""Near-duplicate embeddings through learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.llm.batches import list_column
from ironledger.llm.links import BLOCK, EDGE, components, edge_batch, facing, in_blocks, spanning_links, whole_groups
from ironledger.llm.shingles import mix
from ironledger.llm.stages import Stages
from ironledger.llm.top_scores import finite_vectors, matrix

COSINE = 0.9
#: Bits of the code that are compared before vectors are; its parts, taken from all bits, are the buckets.
CODE_BITS = 128
#: Of sample pairs at the threshold, this share has to meet in a bucket.
FOUND = 0.98
#: Moving a vector's row to one more bucket costs as much as comparing so many codes.
CODES_PER_MOVE = 100


def balanced_rotations(sample: np.ndarray, bits: int, turns: int = 20, rows: int = 2000, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) whose signs are balanced codes, by iterative quantisation.

    Takes the principal axes of the centred sample and turns them, step by
    step, to where the values lie closest to their own signs. A code longer
    than the vectors comes from several rotations, each learned from its own
    draw of ``rows`` vectors and its own start."""
    random = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    spread, axes = np.linalg.eigh(np.cov(sample - centre, rowvar=False).reshape(sample.shape[1], -1))
    axes = axes[:, spread >= 1e-12 * spread[-1]]
    parts: list[np.ndarray] = []
    for _ in range(-(-bits // axes.shape[1])):
        values = (sample[random.integers(len(sample), size=min(rows, len(sample)))] - centre) @ axes
        rotation = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(np.where(values @ rotation >= 0, 1.0, -1.0).T @ values)
            rotation = (left @ right).T
        parts.append(axes @ rotation)
    return centre, np.concatenate(parts, axis=1)[:, :bits]


def pairs_at(least: float, sample: np.ndarray, count: int = 2000, seed: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of the sample, others at cosine ``least`` to them, and which of those lie towards another of the sample."""
    random = np.random.default_rng(seed)
    one = sample[random.integers(len(sample), size=count)]
    inside = np.arange(count) % 2 == 0
    away = np.where(inside[:, None], sample[random.integers(len(sample), size=count)], random.normal(size=one.shape))
    away -= (away * one).sum(axis=1, keepdims=True) * one
    size = np.linalg.norm(away, axis=1)
    some = size > 1e-6
    return one[some], least * one[some] + np.sqrt(1 - least * least) * away[some] / size[some, None], inside[some]


class HammingTables:
    """A learned code, cut into ``tables`` parts of ``width`` bits, each of which is a key of a row.

    Wide parts make small buckets but need many tables to find as much. The
    width is the cheapest for ``rows`` vectors, so buckets stay level as the
    table grows. How often pairs at the threshold agree is measured on the
    sample, after centring, as that widens angles where vectors share a
    direction. Where no width finds enough of them, all rows share one bucket."""

    def __init__(self, sample: np.ndarray, least: float, rows: int):
        one, other, inside = pairs_at(least, sample)
        kinds = [kind for kind in (inside, ~inside) if kind.any()]
        self.centre, self.code = balanced_rotations(sample, 4 * CODE_BITS)
        differ = np.concatenate([self._signs(one[i:i + 256]) != self._signs(other[i:i + 256]) for i in range(0, len(one), 256)] or [np.zeros((0, 4 * CODE_BITS))])
        self.radius = int(np.quantile(differ[:, :CODE_BITS].sum(axis=1), 0.995)) if kinds else CODE_BITS
        agree = 1 - differ.mean(axis=1)
        counts = np.unique(np.ceil(1.1 ** np.arange(120)))

        def needed(width: int) -> float:
            missed = np.log1p(-np.minimum(agree ** width, 1 - 1e-12))
            enough = [n for n in counts if all(np.exp(n * missed[kind]).mean() <= (1 - FOUND) / 2 for kind in kinds)]
            return enough[0] if enough else np.inf

        widths = range(int(np.log2(max(rows, 1))) + 1)
        self.width = min(widths, key=lambda width: needed(width) * (1 + rows / 2 ** width / CODES_PER_MOVE))
        while True:
            self.tables = int(needed(self.width))
            self.centre, self.code = balanced_rotations(sample, max(CODE_BITS, self.tables * self.width))
            met = np.concatenate([(self.parts(one[i:i + 256]) == self.parts(other[i:i + 256])).any(axis=1) for i in range(0, len(one), 256)] or [np.zeros(0)])
            if not self.width or all(met[kind].mean() >= FOUND for kind in kinds):
                break
            self.width -= 1

    def _signs(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.code >= 0

    def _cut(self, signs: np.ndarray) -> np.ndarray:
        return (signs[:, :self.tables * self.width].reshape(len(signs), self.tables, self.width) @ 2.0 ** np.arange(self.width)).astype(np.uint64)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        return self._cut(self._signs(vectors))

    def coded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, buckets, code1, code2) of each vector."""
        names = mix(np.arange(1, self.tables + 1, dtype=np.uint64))
        rows = max(1, (1 << 20) // self.code.shape[1])
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                signs = self._signs(matrix(batch.column("vector")))
                words = np.packbits(signs[:, :CODE_BITS], axis=1).view(np.int64)
                buckets = mix(self._cut(signs) ^ names).reshape(-1).view(np.int64)
                yield pa.record_batch([
                    batch.column("id"), list_column(pa.array(buckets), np.arange(len(signs) + 1) * self.tables),
                    pa.array(words[:, 0].copy()), pa.array(words[:, 1].copy())], names=["id", "buckets", "code1", "code2"])


PLACE = ["bucket", "p", "q"]


def _close(radius: int):
    """Keeps rows whose code differs from another one in their bucket in at most ``radius`` bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, PLACE):
            side, p, q = (table.column(c).to_numpy() for c in ("side", "p", "q"))
            codes = np.column_stack([table.column(c).to_numpy().view(np.uint64) for c in ("code1", "code2")])
            end = np.repeat(starts[1:], np.diff(starts))
            close, one, step = np.zeros(len(codes), dtype=bool), np.arange(len(codes)), 1
            while len(one := one[one + step < end[one]]):
                near = np.bitwise_count(codes[one] ^ codes[one + step]).sum(axis=1, dtype=np.int64) <= radius
                near &= (p[one] == q[one]) | (side[one] != side[one + step])
                close[one[near]] = close[one[near] + step] = True
                step += 1
            yield from table.select([*PLACE, "side", "id"]).filter(pa.array(close)).to_batches()
    return run


def _groups_near(batches: Iterator[pa.RecordBatch], keys: list[str], least: float) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each group's rows, with the matrix of which pairs have a cosine of ``least`` or more."""
    for table, starts in whole_groups(batches, keys):
        side, p, q = (table.column(c).to_numpy() for c in ("side", "p", "q"))
        vectors = matrix(table.column("vector"))
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            own = vectors[start:stop]
            near = (own @ own.T >= least) & facing(side[start:stop], p[start], q[start])
            np.fill_diagonal(near, False)
            yield table.slice(start, stop - start), near


def _linked(least: float):
    """Enough true links to hold together what is linked within each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, near in _groups_near(batches, PLACE, least):
            if near.any():
                ids, links = rows.column("id").to_numpy(), spanning_links(near)
                yield edge_batch(ids[links[:, 0]], ids[links[:, 1]])
    return run


def _counted(least: float):
    """Each vector's links within its component; a vector that stands for copies counts as often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, near in _groups_near(batches, ["component", "p", "q"], least):
            yield pa.record_batch([rows.column("id").combine_chunks(), pa.array(near @ rows.column("copies").to_numpy())], names=["id", "n"])
    return run


def near_duplicate_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           least: float = COSINE, sample_rows: int = 10_000) -> DataFrame:
    """Links vectors of a cosine of ``least`` or more, in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (true for that one). Vectors that are null, empty or zero, or hold
    null or non-finite components, have no links. All vectors have one length;
    other columns are ignored. Rows that repeat an id count as one vector, even
    if their vectors differ, and share its result; rows without an id have no links.

    Equal vectors are compared once. The code is learned from at most
    ``sample_rows`` vectors, picked by a hash of their id, and then indexes all
    of them. Rows that share a part of the code and have close codes are
    compared by their vectors, and only true links form components. Links are
    then counted over each whole component, in blocks, so no pair becomes a row."""
    stages = Stages(rows.sparkSession, "near-dup-vectors")
    finite = finite_vectors(rows, id_column, vector_column).where("id IS NOT NULL")
    largest = F.array_max(F.transform("vector", F.abs))  # scaled first, so that squares neither vanish nor overflow
    scaled = finite.where(largest > 0).select("id", F.transform("vector", lambda x: x / largest).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = stages.put(scaled.select("id", norm.alias("norm"), "vector").select(
        "id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
        .withColumn("key", F.struct(F.xxhash64("vector").alias("one"), F.xxhash64(F.lit(1), "vector").alias("two"))), "unit")
    keys = unit.groupBy("id").agg(F.min("key").alias("key"))
    members = stages.put(keys.join(keys.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "key"), "members")
    vectors = stages.put(unit.join(members.where("id = first").select("id", "key", "copies"), ["id", "key"])
                         .dropDuplicates(["id"]).select("id", "copies", "vector"), "vectors")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    result = members.select("id", "first", "copies")
    if sample.num_rows > 1:
        tables = HammingTables(matrix(sample["vector"]), least, vectors.count())
        coded = stages.put(vectors.select("id", "vector").mapInArrow(tables.coded, "id long, buckets array<long>, code1 long, code2 long"), "codes")
        placed = coded.select(F.explode("buckets").alias("bucket"), "id", "code1", "code2")
        large = stages.put(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > BLOCK), "large_buckets")
        dealt = in_blocks(placed.join(large, "bucket", "left").fillna(1, "members"), ["bucket"], "members")
        close = stages.put(dealt.mapInArrow(_close(tables.radius), "bucket long, p int, q int, side int, id long"), "close")
        together = close.join(vectors, "id").repartition(*PLACE).sortWithinPartitions(*PLACE)
        groups = components(stages, together.mapInArrow(_linked(least), EDGE), "links")
        sized = stages.put(groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component"), "groups")
        counts = (in_blocks(sized.join(vectors, "id"), ["component"], "members").mapInArrow(_counted(least), "id long, n long")
                  .groupBy("id").agg(F.sum("n").alias("n")))
        result = result.join(groups.join(counts, "id").withColumnRenamed("id", "first"), "first", "left")
    else:
        result = result.withColumns({"component": F.col("first"), "n": F.lit(0)})
    result = result.select("id", F.coalesce("component", "first").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select(F.col(id_column).cast("long").alias("id")).join(result, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
