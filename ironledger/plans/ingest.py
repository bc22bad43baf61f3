"""Archive ingest: fingerprint, skip known archives, land the CSV, log an event.

A run over an inbox listing:

  1. fingerprints every archive (MD5 of the whole bytes) and finds its first
     CSV member, reading metadata only;
  2. classifies each archive, in path order: 'seen' when the producer already
     logged the fingerprint or an earlier path with the same fingerprint is
     ingested in this run; else 'no_csv' without a member; else 'ingested';
  3. numbers the ingested archives after the log's largest event id;
  4. lands each ingested member's bytes unchanged under
     ``<root>/<dataset>/year=YYYY/month=MM/day=DD/<md5>-<base name>``
     (so equal member names never overwrite);
  5. appends one ingest-log event per landed archive.

The classification is written to a run folder before anything is landed, so
later steps (and the caller) read fixed results instead of re-evaluating a
plan whose inputs the run itself changes. The log append comes last: a
consumer never sees an event whose file is not fully landed, and a rerun
after a failure lands the same bytes at the same place again.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions.payload import encode_payload
from ironledger.functions.timefmt import format_ts, landing_prefix
from ironledger.operators.events import NO_EVENT, ntz
from ironledger.sources import archives as A

_log = logging.getLogger("ironledger.ingest")

STATUS_SEEN = "seen"
STATUS_NO_CSV = "no_csv"
STATUS_INGESTED = "ingested"

INGEST_LOG_SCHEMA = ("event_id bigint, ingest_ts timestamp_ntz, event_producer string, "
                     "event_type string, source_system string, file_md5_hash string, payload string")


class IngestLogTable:
    """An append-only ingest log stored as Parquet at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], INGEST_LOG_SCHEMA)
        return self.spark.read.schema(INGEST_LOG_SCHEMA).parquet(self.path)

    def append(self, events: DataFrame) -> None:
        cols = [c.split()[0] for c in INGEST_LOG_SCHEMA.split(", ")]
        # A run logs a few events: one file per run.
        (events.select(*cols).withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp_ntz"))
         .coalesce(1).write.mode("append").parquet(self.path))


@dataclass(frozen=True)
class IngestRun:
    producer: str
    now: datetime
    run_id: str
    source_system: str = S.SOURCE_SYSTEM
    dataset: str = S.LANDING_DATASET


def classify(members: DataFrame, ingest_log: DataFrame, producer: str) -> DataFrame:
    """path, md5, member, status, rank (1.. among ingested, in path order).

    ``members`` (path, md5, member) is read several times, so it should be stored."""
    known = (ingest_log.where(F.col("event_producer") == F.lit(producer))
             .select(F.col("file_md5_hash").alias("md5")).distinct()
             .withColumn("logged", F.lit(True)))
    # The first path of each fingerprint; an aggregate (combined map-side)
    # rather than a window, so many copies of one archive never meet in one task.
    firsts = members.groupBy("md5").agg(F.min("path").alias("first_path"))
    meta = members.join(known, "md5", "left").join(firsts, "md5")
    status = (F.when(F.col("logged").isNotNull(), STATUS_SEEN)
              .when(F.col("member").isNull(), STATUS_NO_CSV)
              .when(F.col("path") != F.col("first_path"), STATUS_SEEN)
              .otherwise(STATUS_INGESTED))
    meta = meta.withColumn("status", status)
    # Event numbers order only the newly ingested archives by path: one row
    # per new fingerprint of this run, never the (possibly many) copies.
    ranks = (meta.where(F.col("status") == STATUS_INGESTED).select("path")
             .withColumn("rank", F.row_number().over(Window.orderBy("path"))))
    return meta.join(ranks, "path", "left").select("path", "md5", "member", "status", "rank")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as Spark's readers name the files below it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def landed_location(root: str, prefix: Column) -> Column:
    """Where an archive's member lands; needs its columns md5 and member."""
    return F.concat(F.lit(root.rstrip("/") + "/"), prefix, F.lit("/"), F.col("md5"), F.lit("-"),
                    F.substring_index("member", "/", -1))


def report_without_csv(members: DataFrame, path: str) -> DataFrame:
    """Writes (path, md5) of all archives that hold no CSV member to a table of
    errors at ``path``, logs how many there are, and returns the table."""
    members.where("member is null").select("path", "md5").write.parquet(path)
    errors = members.sparkSession.read.schema("path string, md5 string").parquet(path)
    if count := errors.count():
        _log.error("%d archive(s) hold no CSV member; they are listed in %s", count, path)
    return errors


def run_ingest(spark: SparkSession, archives: DataFrame, log: IngestLogTable, landing_root: str,
               run: IngestRun, work_dir: str) -> DataFrame:
    """One ingest run; returns path, md5, status, member, event_id per archive."""
    current_log = log.read()
    latest = current_log.agg(F.max("event_id").alias("m")).first()["m"]
    base_id = NO_EVENT if latest is None else int(latest)

    members_path = os.path.join(work_dir, "members")
    A.with_member(archives).write.mode("errorifexists").parquet(members_path)
    classified_path = os.path.join(work_dir, "classified")
    prefix = landing_prefix(run.dataset, ntz(run.now))
    (classify(spark.read.parquet(members_path), current_log, run.producer)
     .withColumn("event_id", (F.lit(base_id) + F.col("rank")).cast("bigint"))
     .withColumn("target", F.when(
         F.col("status") == STATUS_INGESTED,
         landed_location(qualified(spark, landing_root), prefix)))
     .write.mode("errorifexists").parquet(classified_path))
    classified = spark.read.parquet(classified_path)
    summary = summarize(classified).first().asDict()
    _log.info("ingest run %s: %s", run.run_id, summary)
    if summary["no_csv"]:
        report_without_csv(classified.where(F.col("status") == STATUS_NO_CSV), os.path.join(work_dir, "errors"))

    to_land = (archives.select("path", "content")
               .join(classified.where(F.col("status") == STATUS_INGESTED)
                     .select("path", "member", "target"), "path"))
    landed_path = os.path.join(work_dir, "landed")
    A.land_members(to_land).write.mode("errorifexists").parquet(landed_path)
    landed = spark.read.parquet(landed_path)

    ts_text = format_ts(ntz(run.now))
    events = (classified.join(landed.select("path", "location"), "path")
              .select("event_id",
                      ntz(run.now).alias("ingest_ts"),
                      F.lit(run.producer).alias("event_producer"),
                      F.lit(S.NEW_FILE_EVENT).alias("event_type"),
                      F.lit(run.source_system).alias("source_system"),
                      F.col("md5").alias("file_md5_hash"),
                      encode_payload(ts_text, F.lit(run.producer), F.lit(S.NEW_FILE_EVENT),
                                     F.lit(run.source_system), F.col("md5"),
                                     F.col("location")).alias("payload")))
    log.append(events)
    ingested = F.col("status") == STATUS_INGESTED
    return classified.select("path", "md5", "status",
                             F.when(ingested, F.col("member")).alias("member"),
                             F.when(ingested, F.col("event_id")).alias("event_id"))


def summarize(outcome: DataFrame) -> DataFrame:
    """archives, ingested, seen, no_csv and the run status."""
    return (outcome.agg(F.count(F.lit(1)).alias("archives"),
                        F.count_if(F.col("status") == STATUS_INGESTED).alias("ingested"),
                        F.count_if(F.col("status") == STATUS_SEEN).alias("seen"),
                        F.count_if(F.col("status") == STATUS_NO_CSV).alias("no_csv"))
            .withColumn("status", F.when(F.col("no_csv") > 0, "FAILURE")
                        .when(F.col("ingested") > 0, "SUCCESS").otherwise("NO NEW DATA")))
