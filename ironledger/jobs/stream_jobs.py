"""Streaming jobs run to completion over the tables folder, with a restart.

Each report starts its stream over the table's Parquet files, lets it
consume everything (``availableNow``), starts it again from the same
checkpoint to show a restart repeats nothing, and returns the final result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.jobs.cleanse_jobs import CLEANSE_RUN, new_store
from ironledger.jobs.ingest_reports import INGEST_AT, LANDING_BUCKET, PRODUCER, RESULTS_PREFIX
from ironledger.jobs.snapshot_reports import raw_table
from ironledger.plans.ingest import IngestLogTable, IngestRun
from ironledger.session import new_work_dir
from ironledger.sources import archives as A
from ironledger.sources.tables import read_table
from ironledger.streaming import cleanse as SC
from ironledger.streaming import ingest as SI
from ironledger.streaming import landed_files as SV
from ironledger.streaming import notices as SN
from ironledger.streaming.sources import parquet_stream

STREAM_CONSUMER = "results_stream"
RESTARTS = 2


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return parquet_stream(spark, tables_dir, f"{name}.parquet", read_table(spark, tables_dir, name).schema)


def stream_arrival_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification lines from the notice stream, once per notice id across restarts."""
    work = new_work_dir(spark, "arrivals-stream")
    out, ckpt = os.path.join(work, "messages"), os.path.join(work, "checkpoint")
    for _ in range(RESTARTS):
        notices = _table_stream(spark, tables_dir, "object_notices")
        SN.start_arrival_sink(notices, LANDING_BUCKET, RESULTS_PREFIX, out, ckpt).awaitTermination()
    return spark.read.parquet(out).select("notice_id", "event_time", "bucket", "object_key", "message")


def stream_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed table kept current from the ingest-log stream, in runs
    of at most five events; row_hash, first_event_id, is_deleted."""
    store = new_store(spark, "cleanse-stream")
    ckpt = os.path.join(store.root, "stream-checkpoint")
    raw = raw_table(spark, tables_dir)
    for _ in range(RESTARTS):
        log = _table_stream(spark, tables_dir, "ingest_log")
        SC.start_cleanse_stream(log, lambda: read_table(spark, tables_dir, "ingest_log"), store, raw,
                                CLEANSE_RUN, STREAM_CONSUMER, ckpt).awaitTermination()
    return store.row_events()


def stream_ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives ingested from the inbox stream: per fingerprint, its number
    of archives and whether it was seen before, had no CSV, or was ingested."""
    work = new_work_dir(spark, "ingest-stream")
    log = IngestLogTable(spark, os.path.join(work, "metadata", "ingest_log"))
    before = read_table(spark, tables_dir, "ingest_log")
    log.append(before)
    base = before.agg(F.max("event_id")).first()[0]
    run = IngestRun(producer=PRODUCER, now=INGEST_AT, run_id="ingest-stream")
    for _ in range(RESTARTS):
        archives = _table_stream(spark, tables_dir, "source_archives")
        SI.start_ingest_stream(archives, log, os.path.join(work, "landing"), run,
                               os.path.join(work, "runs"), os.path.join(work, "checkpoint")
                               ).awaitTermination()
    known = (before.where(F.col("event_producer") == PRODUCER)
             .select(F.col("file_md5_hash").alias("md5")).distinct().withColumn("known", F.lit(True)))
    new_events = (log.read().where(F.col("event_id") > F.lit(-1 if base is None else int(base)))
                  .groupBy(F.col("file_md5_hash").alias("md5"))
                  .agg(F.count(F.lit(1)).alias("events")))
    per_md5 = (A.with_member(read_table(spark, tables_dir, "source_archives")).groupBy("md5")
               .agg(F.count(F.lit(1)).alias("archives"), F.max("member").alias("member")))
    status = (F.when(F.col("known").isNotNull(), "seen")
              .when(F.col("events").isNotNull(), "ingested")
              .when(F.col("member").isNull(), "no_csv")
              .otherwise("pending"))
    return (per_md5.join(known, "md5", "left").join(new_events, "md5", "left")
            .select("md5", F.col("archives").cast("bigint"), status.alias("status")))


def stream_validate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, the final verdict once its lines have streamed in:
    header_ok, records and invalid_records (NULL counts when rejected)."""
    work = new_work_dir(spark, "validate-stream")
    for _ in range(RESTARTS):
        lines = _table_stream(spark, tables_dir, "landed_lines")
        SV.start_validation_stream(lines, work, os.path.join(work, "checkpoint")).awaitTermination()
    return SV.current_verdicts(spark, work)
