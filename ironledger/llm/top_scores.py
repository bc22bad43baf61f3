"""Exact top-k search by inner product, a block of rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.llm.stages import Stages

BLOCK_ROWS = 256
BLOCKS = 32


def finite_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) as doubles, without vectors that are null, empty or hold null or non-finite components."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where("size(vector) > 0").where(~bad))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int,
                   block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's ``k`` best rows other than itself, ties to smaller ids.

    A block is a range of rows with the largest and smallest value of each
    component. Summing the better product of each component bounds the scores
    in it; each query takes blocks from the highest bound on, and stops when
    the next bound is below its k-th score. Whole numbers below 2**53 in size
    make all sums exact."""
    starts = np.arange(0, len(ids), block_rows)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    top_scores = np.full((len(queries), k), -np.inf)
    top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(starts)):
        turn_block = order[:, turn]
        active = np.flatnonzero(bounds[np.arange(len(queries)), turn_block] >= top_scores[:, -1])
        if not len(active):
            break
        for block in np.unique(turn_block[active]):
            own = active[turn_block[active] == block]
            part = slice(starts[block], starts[block] + block_rows)
            scores = queries[own] @ rows[part].T
            scores[query_ids[own][:, None] == ids[part][None, :]] = -np.inf
            # Only rows that reach the k-th score matter.
            some = (scores >= top_scores[own, -1:]).any(axis=1)
            own, scores = own[some], scores[some]
            if not len(own):
                continue
            all_scores = np.concatenate([top_scores[own], scores], axis=1)
            all_ids = np.concatenate([top_ids[own], np.broadcast_to(ids[part], scores.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            top_scores[own] = np.take_along_axis(all_scores, best, axis=1)
            top_ids[own] = np.take_along_axis(all_ids, best, axis=1)
    found = top_scores > -np.inf
    return np.broadcast_to(query_ids[:, None], found.shape)[found], top_ids[found], top_scores[found]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of id, a range of several blocks to a row."""
    held: list[pa.RecordBatch] = []
    count = 0

    def close(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        return pa.record_batch([pa.array([table["id"].to_pylist()], pa.list_(pa.int64())),
                                pa.array([matrix(table["vector"]).reshape(-1)], pa.list_(pa.float64()))], names=["ids", "vectors"])

    for batch in batches:
        while batch.num_rows:
            room = BLOCKS * BLOCK_ROWS - count
            held.append(batch.slice(0, room))
            count += held[-1].num_rows
            batch = batch.slice(held[-1].num_rows)
            if count == BLOCKS * BLOCK_ROWS:
                yield close(held)
                held, count = [], 0
    if held:
        yield close(held)


def _searched(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, queries, ids, vectors = (batch.column(name)[row].values.to_numpy()
                                                for name in ("asked", "queries", "ids", "vectors"))
                queries, ids, scores = best_in_blocks(
                    asked, queries.reshape(len(asked), -1), ids, vectors.reshape(len(ids), -1), k)
                yield pa.record_batch([pa.array(queries), pa.array(ids), pa.array(scores.astype(np.int64))],
                                      names=["query_id", "id", "score"])
    return run


def top_scores(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` rows of the highest inner product, exactly.

    Both tables have a unique ``id`` and a ``vector`` of whole numbers, as
    doubles and of one length; a query never finds the row of its own id.
    Returns (query_id, rank from 1, id, score), fewer than ``k`` if there are
    not enough rows. Equal scores go to the smaller id.

    Rows lie in ranges of ids, many blocks to a range, and queries in groups of
    the same make. Each group visits each range once and brings back its best
    ``k``, so what moves is blocks, never pairs of rows."""
    shape = "ids array<long>, vectors array<double>"
    stages = Stages(rows.sparkSession, "top-scores")
    ranges = stages.put(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_ranges, shape)
                        .select(F.monotonically_increasing_id().alias("range"), "ids", "vectors"), "ranges")
    groups = queries.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_ranges, shape).select(
        F.col("ids").alias("asked"), F.col("vectors").alias("queries"))
    # The list of ranges has one number for thousands of rows.
    numbers = [r[0] for r in ranges.select("range").collect()]
    visits = groups.withColumn("range", F.explode(F.lit(numbers).cast("array<long>"))).join(ranges, "range")
    found = visits.select("asked", "queries", "ids", "vectors").mapInArrow(_searched(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
