"""Reading the pipeline's tables from a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every column of the Parquet dataset ``<tables_dir>/<name>.parquet``.

    Column pruning and filter pushdown happen when callers select and filter
    the returned DataFrame; nothing here forces a full read."""
    return spark.read.parquet(table_path(tables_dir, name))
