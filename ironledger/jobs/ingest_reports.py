"""Reports over downloaded archives (``source_archives``) and storage notices."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions.timefmt import landing_key
from ironledger.jobs.log_reports import CLEANSE_CONSUMER
from ironledger.operators import notices as N
from ironledger.operators.events import ntz, process_entries
from ironledger.plans import ingest as I
from ironledger.plans.checked_load import load_checked
from ironledger.plans.cleanse import run_reported
from ironledger.plans.outbox import Outbox, folder_sink
from ironledger.plans.store import CleansedStore, Run
from ironledger.session import new_work_dir
from ironledger.sources import archives as A
from ironledger.sources.raw import listed_files, read_raw_records
from ironledger.sources.tables import read_table

# Ingest run time (UTC) and producer of the archive reports.
INGEST_AT = datetime(2024, 7, 1, 18, 0, 0)
PRODUCER = S.INGEST_PRODUCER
# Landing bucket and key prefix that announce a new results file.
LANDING_BUCKET = "lz-raw-results-0001"
RESULTS_PREFIX = "meet_results"


def source_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_archives")


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_log")


def archive_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 of every archive's whole bytes, with its length."""
    return A.fingerprints(source_archives(spark, tables_dir))


def archive_csv_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archive's first CSV member as numbered text lines, text unchanged.
    Archives without one are written to a table of errors and logged."""
    archives = source_archives(spark, tables_dir)
    I.report_without_csv(A.with_member(archives), os.path.join(new_work_dir(spark, "extract"), "errors"))
    return A.extract_lines(archives)


def archives_without_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives holding no CSV member: the extract's errors."""
    return I.report_without_csv(A.with_member(source_archives(spark, tables_dir)), os.path.join(new_work_dir(spark, "extract"), "errors"))


def landing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-partitioned landing key of each archive's member at ingest time."""
    meta = A.with_member(source_archives(spark, tables_dir)).where(F.col("member").isNotNull())
    return meta.select("path", "member",
                       landing_key(S.LANDING_DATASET, ntz(INGEST_AT), F.col("member")).alias("landing_key"))


def archive_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each archive's fingerprint was logged by the ingest producer, and by anyone."""
    log = ingest_log(spark, tables_dir)
    by_producer = (log.groupBy(F.col("file_md5_hash").alias("md5"))
                   .agg(F.max(F.col("event_producer") == F.lit(PRODUCER)).alias("seen")))
    return (A.fingerprints(source_archives(spark, tables_dir)).join(by_producer, "md5", "left")
            .select("path", "md5", F.coalesce("seen", F.lit(False)).alias("seen"),
                    F.col("seen").isNotNull().alias("seen_any")))


def _run(label: str) -> I.IngestRun:
    return I.IngestRun(producer=PRODUCER, now=INGEST_AT, run_id=label)


def next_ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events that an ingest run appends to the log, numbered after its
    latest id; the location names where each archive's member has landed."""
    _, log, outcome = _ingest_once(spark, tables_dir, "next-events")
    return (outcome.select("event_id", "path").join(log.read(), "event_id")
            .select("event_id", "path", "ingest_ts", "event_producer", "event_type",
                    "source_system", "file_md5_hash", "payload"))


def _ingest_once(spark: SparkSession, tables_dir: str, label: str, runs: int = 1):
    work = new_work_dir(spark, label)
    log = I.IngestLogTable(spark, os.path.join(work, "metadata", "ingest_log"))
    log.append(ingest_log(spark, tables_dir))
    archives = source_archives(spark, tables_dir)
    outcome = None
    for i in range(runs):
        outcome = I.run_ingest(spark, archives, log, os.path.join(work, "landing"),
                               _run(f"{label}-{i}"), os.path.join(work, "runs", str(i)))
    return work, log, outcome


def ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints archives, skips known ones, lands each new member by
    ingest date and logs an event; one row per archive with its status."""
    _, _, outcome = _ingest_once(spark, tables_dir, "ingest")
    return outcome


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives seen, ingested and failed in one run, and the run status."""
    _, _, outcome = _ingest_once(spark, tables_dir, "ingest-summary")
    return I.summarize(outcome)


def reingest_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second of two ingest runs over the same inbox: nothing is landed
    or logged again."""
    _, _, outcome = _ingest_once(spark, tables_dir, "reingest", runs=2)
    return outcome.select("path", "status")


def inbox_to_cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load: ingests the archives, then cleanses the CSVs that the new
    events name into an empty table. Returns each stored row's hash, the first
    event and archive that held it, and whether the newest file lacks it."""
    work, log, outcome = _ingest_once(spark, tables_dir, "daily-load")
    store = CleansedStore(spark, os.path.join(work, "store"))
    run = Run(CLEANSE_CONSUMER, CLEANSE_CONSUMER, "daily-load", INGEST_AT)
    store.append_process_entries(process_entries(ingest_log(spark, tables_dir), CLEANSE_CONSUMER, "earlier", INGEST_AT))
    if outcome.where("event_id is not null").limit(1).count():
        landing = os.path.join(work, "landing", S.LANDING_DATASET)
        summary = run_reported(store, log.read(), read_raw_records(spark, landing), run, CLEANSE_CONSUMER,
                               landed=listed_files(spark, landing))
        if summary.error:
            raise RuntimeError(summary.error)
    return (store.row_events().withColumnRenamed("first_event_id", "event_id")
            .join(outcome.select("event_id", "path"), "event_id")
            .select("row_hash", "event_id", "path", "is_deleted"))


def validated_inbox_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every archive's CSV, checks it as a file and loads its valid records
    once; the others are quarantined. Returns what became of each record."""
    work = new_work_dir(spark, "checked-load")
    store = CleansedStore(spark, os.path.join(work, "store"))
    run = Run("checked_load", "checked_load", "checked-load", INGEST_AT)
    return load_checked(store, source_archives(spark, tables_dir), os.path.join(work, "landing"), os.path.join(work, "run"), run)


def arrival_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends one notification line per new landed results file, found in storage
    notices, and returns what the channel received. Posting them again sends nothing."""
    work = new_work_dir(spark, "arrivals")
    channel = os.path.join(work, "channel")
    found = N.arrival_notifications(read_table(spark, tables_dir, "object_notices"), LANDING_BUCKET, RESULTS_PREFIX)
    Outbox(spark, os.path.join(work, "outbox"), folder_sink(channel)).post(found.withColumnRenamed("notice_id", "key"))
    columns = "notice_id string, event_time string, bucket string, object_key string, message string"
    if found.isEmpty():
        return spark.createDataFrame([], columns)
    return spark.read.parquet(channel).withColumnRenamed("key", "notice_id").select(*found.columns)


ARRIVAL_NOTIFICATIONS_SQL = f"""
WITH p AS (SELECT notice_id, TRY_CAST(body AS JSON) AS j FROM object_notices),
f AS (SELECT notice_id, j->>'$."detail-type"' AS dt, j->>'$.source' AS src, j->>'$.time' AS event_time,
             j->>'$.detail.bucket.name' AS bucket, j->>'$.detail.object.key' AS object_key
      FROM p WHERE j IS NOT NULL)
SELECT DISTINCT notice_id, event_time, bucket, object_key,
       'New file uploaded to bucket ' || bucket || ' with key ' || object_key || ' at ' || event_time AS message
FROM f WHERE dt = 'Object Created' AND src = 'aws.s3' AND bucket = '{LANDING_BUCKET}'
  AND starts_with(object_key, '{RESULTS_PREFIX}')
"""

ARCHIVE_SEEN_SQL = f"""
SELECT path, md5(content) AS md5,
       coalesce(bool_or(l.event_producer = '{PRODUCER}'), false) AS seen,
       count(l.file_md5_hash) > 0 AS seen_any
FROM source_archives a LEFT JOIN ingest_log l ON l.file_md5_hash = md5(a.content)
GROUP BY path, content
"""
