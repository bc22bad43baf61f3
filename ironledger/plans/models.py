"""Materialized models and table exports.

A model is rebuilt whole from its query on every run (overwrite), never
patched. Exports write a whole table as Parquet from the executors; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_ROWS = 50


def result_age(cleansed: DataFrame, limit: int = MODEL_ROWS) -> DataFrame:
    """row_hash, name, age, date of the ``limit`` stored rows with the
    smallest hashes, deleted rows included. Ordering by hash makes the
    sample repeatable; the planner runs it as a per-partition top-k
    (TakeOrderedAndProject), so no full sort happens."""
    return (cleansed.select("row_hash", "name", "age", "date")
            .orderBy(F.col("row_hash")).limit(limit))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Overwrites the model at ``path`` with ``df`` and returns the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Writes every row and column of ``df`` to a new Parquet folder and
    reads the folder back (types, NULLs and bit patterns survive)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
