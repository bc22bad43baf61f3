"""Validation of landed CSV files whose lines arrive on a stream.

A file's lines may arrive across several micro-batches. Each batch appends
its lines to a staging table, then re-validates the files it touched from
all their staged lines and appends their verdicts, tagged with the batch
id. The current verdict of a file is its latest one; once the stream has
consumed everything, that is the final verdict, one per file. Replays are
harmless: staged lines are de-duplicated by (file_path, line_index) when
read, and a replayed batch writes the same verdicts again under the same id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ironledger.operators.landed_files import file_verdicts

LINES_SCHEMA = "file_path string, line_index bigint, line string"


def start_validation_stream(lines: DataFrame, work_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    staged_path = os.path.join(work_dir, "staged_lines")
    verdicts_path = os.path.join(work_dir, "verdicts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("file_path", "line_index", "line").write.mode("append").parquet(staged_path)
        touched = batch.select("file_path").distinct()
        staged = spark.read.schema(LINES_SCHEMA).parquet(staged_path)
        lines_of_touched = staged.join(F.broadcast(touched), "file_path", "left_semi")
        (file_verdicts(lines_of_touched).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(verdicts_path))

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def current_verdicts(spark: SparkSession, work_dir: str) -> DataFrame:
    """file_path, header_ok, records, invalid_records from each file's latest verdict."""
    verdicts = spark.read.parquet(os.path.join(work_dir, "verdicts"))
    latest = Window.partitionBy("file_path").orderBy(F.desc("batch_id"))
    return (verdicts.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
            .select("file_path", "header_ok", "records", "invalid_records"))
