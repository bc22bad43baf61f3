"""Building blocks of the cleanse: new rows, audit columns, renames, soft deletes.

A snapshot is loaded by content: rows are hashed, copies collapse to one,
rows whose hash is already stored are skipped (deleted ones count as
stored), and every stored hash the snapshot lacks is flagged deleted, while
a flagged hash that returns is revived with its first audit values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.operators.events import ntz
from ironledger.operators.snapshots import hashed


def candidate_rows(rows: DataFrame, event_col: str | None = None,
                   spec: S.DatasetSpec = S.RESULTS) -> DataFrame:
    """One row per hash of ``rows`` (the dataset's raw columns), with the
    lowest ``event_col`` holding it when given.

    Copies of a hash differ at most in NULL versus ''; ``max`` per column
    settles that deterministically (it prefers ''). The aggregation combines
    map-side before the shuffle on ``row_hash``."""
    aggs = [F.max(c).alias(c) for c in spec.source_columns]
    if event_col:
        aggs.append(F.min(event_col).alias(event_col))
    return hashed(rows, spec.source_columns).groupBy("row_hash").agg(*aggs)


def unseen(candidates: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Candidates whose hash is not stored. Hashes are never NULL, so a left
    anti join is exact (``NOT IN`` would plan a null-aware broadcast)."""
    return candidates.join(stored_hashes.select("row_hash"), "row_hash", "left_anti")


def to_cleansed_names(df: DataFrame, spec: S.DatasetSpec = S.RESULTS) -> DataFrame:
    """Renames the raw columns to the cleansed names (an explicit map: no
    generic rule gives 'weightclass_kg' from 'WeightClassKg')."""
    return df.withColumnsRenamed(
        {raw: clean for raw, clean in spec.cleansed_names.items() if raw != clean})


def with_audit(df: DataFrame, job_name: str, job_id: str, job_run_id: str, now,
               source_system: str = S.SOURCE_SYSTEM, source_table: str = S.RAW_TABLE) -> DataFrame:
    """Constant audit columns; the run's clock is passed in, so reruns agree."""
    return df.withColumns({
        "source_system": F.lit(source_system),
        "source_table": F.lit(source_table),
        "inserted_at": ntz(now),
        "job_name": F.lit(job_name),
        "job_id": F.lit(job_id),
        "job_run_id": F.lit(job_run_id),
    })


def deleted_hashes(stored_hashes: DataFrame, keep_hashes: DataFrame) -> DataFrame:
    """Stored hashes absent from the keep set (the whole newest snapshot).

    Using the whole snapshot rather than only its new rows is what lets a
    returning row be revived and leaves present rows unflagged."""
    return stored_hashes.select("row_hash").join(
        keep_hashes.select("row_hash").distinct(), "row_hash", "left_anti")
