"""Reports over the ingest and process logs, and over what the logged
events load from the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.jobs.snapshot_reports import HASH_SQL, raw_table
from ironledger.operators import events as E
from ironledger.operators import loads as L
from ironledger.plans import cleanse as P
from ironledger.plans.store import CleansedStore, Run
from ironledger.session import new_work_dir
from ironledger.sources.tables import read_table

# The consumer whose progress the cleanse reports track.
CLEANSE_CONSUMER = "results_spark"
# Event looked up by the lookup report.
LOOKUP_EVENT_ID = 9
# Evaluation time of the producer freshness report (UTC).
FRESHNESS_AT = datetime(2024, 7, 8, 0, 0, 0)
# Moment of the time-travel report (UTC).
AS_OF_MOMENT = datetime(2024, 6, 15, 0, 0, 0)


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_log")


def process_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "process_log")


# DuckDB: the landed file of an event, NULL unless the payload holds a JSON
# string at top-level key s3_location.
FILE_SQL = ("CASE WHEN json_valid(payload) AND json_type(payload, '$.s3_location') = 'VARCHAR' "
            "THEN json_extract_string(payload, '$.s3_location') END")
EVENT_FILES_SQL = f"SELECT event_id, {FILE_SQL} AS file FROM ingest_log"


def latest_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest ingest event id, -1 for an empty log."""
    return E.latest_event_id(ingest_log(spark, tables_dir))


LATEST_EVENT_ID_SQL = "SELECT CAST(coalesce(max(event_id), -1) AS BIGINT) AS latest_event_id FROM ingest_log"


def consumer_hwm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer's high-water mark (the cleanse consumer included), -1 if none."""
    return E.consumer_marks(process_log(spark, tables_dir), [CLEANSE_CONSUMER])


CONSUMER_HWM_SQL = f"""
SELECT event_consumer, CAST(coalesce(max(event_id), -1) AS BIGINT) AS hwm
FROM (SELECT event_consumer, event_id FROM process_log
      UNION ALL SELECT '{CLEANSE_CONSUMER}', NULL) GROUP BY 1
"""


def consumer_current_hwm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The process log, one row per process id, with the current mark derived."""
    return E.current_hwm_by_process(process_log(spark, tables_dir))


CONSUMER_CURRENT_HWM_SQL = """
WITH d AS (SELECT process_id, max(event_consumer) AS c, max(event_id) AS e FROM process_log GROUP BY 1),
m AS (SELECT event_consumer, max(event_id) AS hwm FROM process_log GROUP BY 1)
SELECT process_id, c AS event_consumer, e AS event_id, hwm AS current_event_hwm
FROM d JOIN m ON m.event_consumer = d.c
"""


def pending_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer, the logged events after its mark."""
    return E.pending_events(ingest_log(spark, tables_dir), process_log(spark, tables_dir),
                            [CLEANSE_CONSUMER])


PENDING_EVENTS_SQL = f"""
WITH marks AS ({CONSUMER_HWM_SQL})
SELECT m.event_consumer, i.event_id FROM marks m JOIN ingest_log i ON i.event_id > m.hwm
"""


def payload_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's landed file, or 'invalid' when its payload names none."""
    return E.payload_locations(ingest_log(spark, tables_dir))


PAYLOAD_LOCATIONS_SQL = f"SELECT event_id, coalesce({FILE_SQL}, 'invalid') AS filename FROM ingest_log"


def invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events naming no landed file, once the cleanse has recorded them as processed."""
    store = CleansedStore(spark, new_work_dir(spark, "invalid-events"))
    invalid = E.invalid_events(ingest_log(spark, tables_dir))
    run = Run(CLEANSE_CONSUMER, CLEANSE_CONSUMER, "invalid-events", FRESHNESS_AT)
    P.cleanse_events(store, raw_table(spark, tables_dir), invalid.select("event_id", F.lit(None).cast("string").alias("file")), run, CLEANSE_CONSUMER)
    return invalid.join(store.process_log().select("event_id"), "event_id", "left_semi")


INVALID_EVENTS_SQL = f"SELECT event_id, event_producer, event_type FROM ingest_log WHERE ({FILE_SQL}) IS NULL"


def event_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingest event by id, with its landed file."""
    return E.event_lookup(ingest_log(spark, tables_dir), LOOKUP_EVENT_ID)


EVENT_LOOKUP_SQL = (
    f"SELECT event_id, ingest_ts, event_producer, file_md5_hash, coalesce({FILE_SQL}, 'invalid') "
    f"AS filename FROM ingest_log WHERE event_id = {LOOKUP_EVENT_ID}")


def ingest_ts_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's time as six-digit text, checked against the payload's time."""
    return E.ingest_ts_roundtrip(ingest_log(spark, tables_dir))


INGEST_TS_ROUNDTRIP_SQL = """
WITH p AS (SELECT event_id, ingest_ts,
                  CASE WHEN json_valid(payload) AND json_type(payload, '$.ingest_ts') = 'VARCHAR'
                       THEN json_extract_string(payload, '$.ingest_ts') END AS t
           FROM ingest_log)
SELECT event_id, strftime(ingest_ts, '%Y-%m-%d %H:%M:%S.%f') AS ingest_ts_text, t AS payload_ts_text,
       CASE WHEN t IS NULL THEN NULL ELSE coalesce(TRY_CAST(t AS TIMESTAMP) = ingest_ts, false) END AS matches
FROM p
"""


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staleness of each producer's newest file landing: warn after 8 days,
    error after 15."""
    log = ingest_log(spark, tables_dir).where(F.col("event_type") == "new_file")
    return E.freshness(log, "event_producer", "ingest_ts", FRESHNESS_AT).select(
        "event_producer", "last_loaded_at", "age_days", "status")


SOURCE_FRESHNESS_SQL = """
SELECT event_producer, max(ingest_ts) AS last_loaded_at,
       epoch_us(TIMESTAMP '2024-07-08 00:00:00' - max(ingest_ts)) / 86400000000.0 AS age_days,
       CASE WHEN epoch_us(TIMESTAMP '2024-07-08 00:00:00' - max(ingest_ts)) > 15 * 86400000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2024-07-08 00:00:00' - max(ingest_ts)) > 8 * 86400000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM ingest_log WHERE event_type = 'new_file' GROUP BY 1
"""


# --- loads derived from the log and the raw table ------------------------

def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event with a file: its source rows and the rows it adds when the
    log is loaded in order into an empty table."""
    return L.load_counts(ingest_log(spark, tables_dir), raw_table(spark, tables_dir))


EVENT_HASHES_SQL = f"""
ev AS (SELECT event_id, file FROM ({EVENT_FILES_SQL}) WHERE file IS NOT NULL),
fh AS (SELECT source_file, {HASH_SQL} AS row_hash, count(*) AS copies
       FROM meet_results_raw WHERE source_file IN (SELECT file FROM ev) GROUP BY 1, 2),
eh AS (SELECT ev.event_id, fh.* FROM ev JOIN fh ON fh.source_file = ev.file),
firsts AS (SELECT row_hash, min(event_id) AS first_event_id, max(event_id) AS last_event_id,
                  count(DISTINCT source_file) AS files_present FROM eh GROUP BY 1)
"""

LOAD_COUNTS_SQL = f"""
WITH {EVENT_HASHES_SQL}
SELECT ev.event_id,
       CAST(coalesce((SELECT sum(copies) FROM fh WHERE fh.source_file = ev.file), 0) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM firsts WHERE first_event_id = ev.event_id) AS BIGINT) AS rows_to_load
FROM ev
"""


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded file in event order: source, distinct, new, deleted and
    revived rows against everything loaded before."""
    return L.snapshot_changes(ingest_log(spark, tables_dir), raw_table(spark, tables_dir))


SNAPSHOT_CHANGES_SQL = f"""
WITH {EVENT_HASHES_SQL},
evp AS (SELECT *, lag(event_id) OVER (ORDER BY event_id) AS prev_event_id FROM ev),
hold AS (SELECT eh.*, lag(event_id) OVER (PARTITION BY row_hash ORDER BY event_id) AS holder_before FROM eh)
SELECT e.event_id, e.file AS source_file,
       CAST(coalesce((SELECT sum(copies) FROM fh WHERE fh.source_file = e.file), 0) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM fh WHERE fh.source_file = e.file) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM firsts WHERE first_event_id = e.event_id) AS BIGINT) AS new_rows,
       CAST((SELECT count(*) FROM firsts WHERE first_event_id < e.event_id
             AND row_hash NOT IN (SELECT row_hash FROM fh WHERE fh.source_file = e.file)) AS BIGINT) AS deleted_rows,
       CAST((SELECT count(*) FROM hold h WHERE h.event_id = e.event_id AND h.holder_before IS NOT NULL
             AND (e.prev_event_id IS NULL OR NOT EXISTS (
                 SELECT 1 FROM eh x WHERE x.event_id = e.prev_event_id AND x.row_hash = h.row_hash))) AS BIGINT)
         AS revived_rows
FROM evp e
"""


def row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct content's first and last event, files holding it and
    whether the newest file holds it."""
    return L.first_events(ingest_log(spark, tables_dir), raw_table(spark, tables_dir)).select(
        "row_hash", F.col("first_event_id").cast("bigint"), F.col("last_event_id").cast("bigint"),
        F.col("files_present").cast("bigint"), "is_live")


ROW_HISTORY_SQL = f"""
WITH {EVENT_HASHES_SQL},
last_file AS (SELECT file FROM ev ORDER BY event_id DESC LIMIT 1)
SELECT row_hash, first_event_id, last_event_id, files_present,
       row_hash IN (SELECT row_hash FROM fh WHERE source_file = (SELECT file FROM last_file)) AS is_live
FROM firsts
"""


def live_results_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time travel: contents live at a moment, with the event that first loaded each."""
    return L.live_as_of(ingest_log(spark, tables_dir), raw_table(spark, tables_dir), AS_OF_MOMENT)


LIVE_RESULTS_AS_OF_SQL = f"""
WITH {EVENT_HASHES_SQL},
as_of AS (SELECT file FROM ev JOIN ingest_log USING (event_id)
          WHERE ingest_ts <= TIMESTAMP '2024-06-15 00:00:00' ORDER BY event_id DESC LIMIT 1)
SELECT row_hash, first_event_id FROM firsts
WHERE row_hash IN (SELECT row_hash FROM fh WHERE source_file = (SELECT file FROM as_of))
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer is behind the ingest log: mark, latest event,
    pending events and the oldest pending ingest time."""
    return E.consumer_lag(ingest_log(spark, tables_dir), process_log(spark, tables_dir),
                          [CLEANSE_CONSUMER])


CONSUMER_LAG_SQL = f"""
WITH marks AS ({CONSUMER_HWM_SQL})
SELECT m.event_consumer, m.hwm, (SELECT CAST(coalesce(max(event_id), -1) AS BIGINT) FROM ingest_log)
         AS latest_event_id,
       count(i.event_id) AS pending_events, min(i.ingest_ts) AS oldest_pending_ingest_ts
FROM marks m LEFT JOIN ingest_log i ON i.event_id > m.hwm
GROUP BY m.event_consumer, m.hwm
"""
