"""Streaming file sources over folders of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Bytes of data files in a micro-batch, where their number is left open.
BATCH_BYTES = 2**30


def parquet_stream(spark: SparkSession, folder: str, glob: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New data files of the Parquet datasets in ``folder`` whose names match ``glob``, as a stream.

    A dataset is one file or a folder of files. A file source tracks which
    files it has read in its checkpoint, so a restarted query reads each file
    once. Without ``max_files_per_trigger`` batches are bounded by size, so
    they stay few however many files a dataset has."""
    # Spark streams a single file only where its path is a pattern, so a plain name is made one.
    pattern = glob if set(glob) & set("*?[{") else f"[{glob[0]}]{glob[1:]}"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.format("parquet").schema(schema).option(*limit).load(os.path.join(folder, pattern))
