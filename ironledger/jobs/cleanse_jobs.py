"""Stateful cleanse jobs run into a fresh store, returned as DataFrames.

Each function runs a real job (append, flag rewrite, process-log append)
into a new folder under the session's checkpoint root and returns what the
store holds afterwards. Run values (clock, job ids) are fixed per report so
results repeat.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.jobs.log_reports import CLEANSE_CONSUMER, EVENT_FILES_SQL, ingest_log, process_log
from ironledger.jobs.snapshot_reports import (
    HASH_SQL, LATEST_SNAPSHOT, PREVIOUS_SNAPSHOT, raw_table)
from ironledger.operators import events as E
from ironledger.operators.snapshots import snapshot_rows
from ironledger.plans import cleanse as P
from ironledger.plans import models as M
from ironledger.plans.store import CleansedStore, Run
from ironledger.session import new_work_dir

# Run identity and clock of the cleanse reports.
CLEANSE_RUN = Run(job_name="results_spark", job_id="results_spark",
                  job_run_id="jr_results_spark_0001", now=datetime(2024, 7, 1, 18, 30, 0))
# Evaluation time of the cleansed-table freshness report.
CLEANSED_FRESHNESS_AT = datetime(2024, 7, 8, 0, 0, 0)
RESUME_CONSUMER = "results_resume"
RESUME_STOP_AFTER_EVENT = 10


def new_store(spark: SparkSession, label: str) -> CleansedStore:
    return CleansedStore(spark, new_work_dir(spark, label))


def full_cleanse(spark: SparkSession, tables_dir: str, label: str,
                 consumer: str = CLEANSE_CONSUMER) -> tuple[CleansedStore, P.RunSummary]:
    store = new_store(spark, label)
    summary = P.run_cleanse(store, ingest_log(spark, tables_dir), raw_table(spark, tables_dir),
                            CLEANSE_RUN, consumer)
    return store, summary


# --- flagship: one snapshot into a table holding the previous one --------

def cleanse_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the newest snapshot into a cleansed table holding the one before:
    unseen contents are appended, stored ones it lacks are flagged deleted,
    returning ones are revived. Returns row_hash, loaded_from, is_deleted."""
    raw = raw_table(spark, tables_dir)
    store = new_store(spark, "cleanse-snapshot")
    first = Run("results_spark", "results_spark", "previous", datetime(2024, 6, 25, 18, 30))
    second = Run("results_spark", "results_spark", "current", datetime(2024, 6, 28, 18, 30))
    P.cleanse_snapshot(store, snapshot_rows(raw, PREVIOUS_SNAPSHOT), first)
    P.cleanse_snapshot(store, snapshot_rows(raw, LATEST_SNAPSHOT), second)
    return store.cleansed().select(
        "row_hash",
        F.when(F.col("job_run_id") == first.job_run_id, "previous").otherwise("current").alias("loaded_from"),
        "is_deleted")


CLEANSE_SNAPSHOT_SQL = f"""
WITH prev AS (SELECT DISTINCT {HASH_SQL} AS h FROM meet_results_raw WHERE source_file LIKE '%{PREVIOUS_SNAPSHOT}'),
cur AS (SELECT DISTINCT {HASH_SQL} AS h FROM meet_results_raw WHERE source_file LIKE '%{LATEST_SNAPSHOT}'),
allh AS (SELECT h FROM prev UNION SELECT h FROM cur)
SELECT h AS row_hash, CASE WHEN h IN (SELECT h FROM prev) THEN 'previous' ELSE 'current' END AS loaded_from,
       h NOT IN (SELECT h FROM cur) AS is_deleted
FROM allh
"""


# --- every pending event --------------------------------------------------

def cleanse_pending_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every logged event, in id order, to an empty cleansed table and
    returns the 50-column cleansed view."""
    store, _ = full_cleanse(spark, tables_dir, "cleanse-pending")
    return store.cleansed()


_LAST_FILE_SQL = (f"(SELECT file FROM ({EVENT_FILES_SQL}) WHERE file IS NOT NULL "
                  f"ORDER BY event_id DESC LIMIT 1)")
_ALL_FILES_SQL = f"(SELECT file FROM ({EVENT_FILES_SQL}) WHERE file IS NOT NULL)"

CLEANSE_PENDING_EVENTS_SQL = (
    "WITH r AS (SELECT " + f"{HASH_SQL} AS row_hash, "
    + ", ".join(f"max({c}) AS {S.CLEANSED_NAMES[h]}" for h, c in zip(S.SOURCE_HEADER, S.RAW_COLUMNS))
    + f" FROM meet_results_raw WHERE source_file IN {_ALL_FILES_SQL} GROUP BY 1), "
    + f"keep AS (SELECT DISTINCT {HASH_SQL} AS h FROM meet_results_raw WHERE source_file = {_LAST_FILE_SQL}) "
    + "SELECT " + ", ".join(S.CLEANSED_COLUMNS)
    + f", row_hash, '{S.SOURCE_SYSTEM}' AS source_system, '{S.RAW_TABLE}' AS source_table, "
    + f"TIMESTAMP '{CLEANSE_RUN.now:%Y-%m-%d %H:%M:%S}' AS inserted_at, "
    + f"'{CLEANSE_RUN.job_name}' AS job_name, '{CLEANSE_RUN.job_id}' AS job_id, "
    + f"'{CLEANSE_RUN.job_run_id}' AS job_run_id, row_hash NOT IN (SELECT h FROM keep) AS is_deleted FROM r")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and totals of a full cleanse run into an empty table."""
    store = new_store(spark, "run-summary")
    return P.run_reported(store, ingest_log(spark, tables_dir), raw_table(spark, tables_dir),
                          CLEANSE_RUN, CLEANSE_CONSUMER).to_df(spark)


RUN_SUMMARY_SQL = f"""
SELECT 'SUCCESS' AS status, (SELECT count(*) FROM ingest_log) AS events_processed,
       (SELECT count(*) FROM ({EVENT_FILES_SQL}) WHERE file IS NOT NULL) AS files_processed,
       (SELECT count(DISTINCT {HASH_SQL}) FROM meet_results_raw WHERE source_file IN {_ALL_FILES_SQL})
         AS rows_added
"""


class _Interrupted(RuntimeError):
    """Raised by the recovery drill to stop a run right after its append."""


def cleanse_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery drill: a run stops after appending the rows of an event and
    before recording it; the next one resumes from the recorded progress. Returns the consumer's process-log rows with the
    derived mark. Nothing is recorded twice and the table equals that of an
    uninterrupted run."""
    store = new_store(spark, "cleanse-resume")
    log, raw = ingest_log(spark, tables_dir), raw_table(spark, tables_dir)

    def stop() -> None:
        raise _Interrupted("stopped after the append")

    P.run_cleanse(store, log, raw, CLEANSE_RUN, RESUME_CONSUMER, through_event=RESUME_STOP_AFTER_EVENT - 1)
    try:
        P.run_cleanse(store, log, raw, CLEANSE_RUN, RESUME_CONSUMER,
                      through_event=RESUME_STOP_AFTER_EVENT, after_append=stop)
    except _Interrupted:
        pass
    P.run_cleanse(store, log, raw, CLEANSE_RUN, RESUME_CONSUMER)
    return (E.with_current_hwm(store.process_log().where(F.col("event_consumer") == RESUME_CONSUMER))
            .select("process_id", "event_consumer", "event_id", "current_event_hwm"))


CLEANSE_RESUME_SQL = f"""
SELECT '{RESUME_CONSUMER}_' || event_id AS process_id, '{RESUME_CONSUMER}' AS event_consumer, event_id,
       max(event_id) OVER () AS current_event_hwm
FROM ingest_log
"""


def result_age_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materializes the name/age/date model of the 50 stored rows with the
    smallest hashes (deleted ones included) and returns the stored model."""
    store, _ = full_cleanse(spark, tables_dir, "result-age")
    return M.materialize(M.result_age(store.cleansed()),
                         os.path.join(store.root, "models", "meet_result_age"))


RESULT_AGE_MODEL_SQL = f"""
SELECT {HASH_SQL} AS row_hash, max(name) AS name, max(age) AS age, max(date) AS date
FROM meet_results_raw WHERE source_file IN {_ALL_FILES_SQL}
GROUP BY 1 ORDER BY 1 LIMIT 50
"""


def cleansed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staleness of the cleansed table's newest insert: warn after 8 days,
    error after 15, else pass (one row)."""
    store, _ = full_cleanse(spark, tables_dir, "cleansed-freshness")
    return E.freshness(store.cleansed(), None, "inserted_at", CLEANSED_FRESHNESS_AT)


def process_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the cleanse consumer's rows for every logged event to a copy of
    the process log and reads it with each consumer's derived mark."""
    store = new_store(spark, "process-log")
    store.seed_process_log(process_log(spark, tables_dir))
    events = ingest_log(spark, tables_dir).select("event_id")
    store.append_process_entries(
        E.process_entries(events, CLEANSE_CONSUMER, CLEANSE_RUN.job_run_id, CLEANSE_RUN.now))
    return (E.with_current_hwm(store.process_log())
            .select("process_id", "event_consumer", "event_id", "current_event_hwm"))


PROCESS_LOG_ENTRIES_SQL = f"""
WITH u AS (SELECT process_id, event_consumer, event_id FROM process_log
           UNION ALL SELECT '{CLEANSE_CONSUMER}_' || event_id, '{CLEANSE_CONSUMER}', event_id FROM ingest_log
           WHERE '{CLEANSE_CONSUMER}_' || event_id NOT IN (SELECT process_id FROM process_log))
SELECT process_id, event_consumer, event_id, max(event_id) OVER (PARTITION BY event_consumer) AS current_event_hwm
FROM u
"""


# Example ad-hoc statement of the SQL report: live cleansed rows per
# federation for one sex, with each file's raw row count of that month.
SQL_REPORT_TEXT = """
SELECT c.federation,
       count(*) AS live_rows,
       (SELECT max(event_id) FROM {ingest_log}) AS latest_event_id,
       (SELECT count(*) FROM {raw} r WHERE r.year = :year AND r.month = :month) AS raw_rows_in_month
FROM {cleansed} c
WHERE NOT c.is_deleted AND c.sex = :sex
GROUP BY c.federation
"""
SQL_REPORT_PARAMS = {"sex": "F", "year": "2024", "month": "06"}


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a parameterized SQL text over the cleansed, raw and log tables."""
    from ironledger.plans.sql import run_sql

    store, _ = full_cleanse(spark, tables_dir, "sql")
    return run_sql(spark, SQL_REPORT_TEXT, SQL_REPORT_PARAMS,
                   cleansed=store.cleansed(), raw=raw_table(spark, tables_dir),
                   ingest_log=ingest_log(spark, tables_dir), process_log=process_log(spark, tables_dir))
