"""Drills of what keeps a warehouse running: set-up by name, run reports, turns, compaction.

Each function works in a new folder under the session's checkpoint root.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.jobs.cleanse_jobs import CLEANSE_RUN, new_store
from ironledger.jobs.log_reports import EVENT_FILES_SQL, ingest_log, process_log
from ironledger.jobs.snapshot_reports import HASH_SQL, raw_table
from ironledger.plans import cleanse as P
from ironledger.plans.outbox import Outbox, folder_sink
from ironledger.plans.shared_files import RunRefused
from ironledger.plans.warehouse import Warehouse
from ironledger.session import new_work_dir

NEW_CONSUMER = "results_warehouse"
_LOADED_SQL = (f"(SELECT count(DISTINCT {HASH_SQL}) FROM meet_results_raw WHERE source_file IN "
               f"(SELECT file FROM ({EVENT_FILES_SQL}) WHERE file IS NOT NULL))")


def warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets up all tables by name, fills them, cleanses every event, does it all
    again, and returns each table's row count, read by name."""
    log = ingest_log(spark, tables_dir)
    root = new_work_dir(spark, "warehouse")
    for _ in range(2):
        warehouse = Warehouse(spark, root, prefix=f"w{os.path.basename(root)[-8:]}_")
        warehouse.add_raw_rows(raw_table(spark, tables_dir))
        warehouse.add_events(log)
        warehouse.add_progress(process_log(spark, tables_dir))
        P.run_cleanse(warehouse.store, spark.table(warehouse.name("data_ingest_log")), spark.table(warehouse.name("meet_results_raw")),
                      CLEANSE_RUN, NEW_CONSUMER)
        warehouse.refresh()
    return warehouse.row_counts()


WAREHOUSE_TABLES_SQL = f"""
SELECT 'raw' AS namespace, 'meet_results_raw' AS table_name, count(*) AS rows FROM meet_results_raw
UNION ALL SELECT 'metadata', 'data_ingest_log', count(*) FROM ingest_log
UNION ALL SELECT 'metadata', 'data_process_log', (SELECT count(*) FROM process_log) + (SELECT count(*) FROM ingest_log)
UNION ALL SELECT 'cleansed', 'meet_results', {_LOADED_SQL}
"""


def cleanse_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports that a sink receives from three runs: over the log, over the
    same log again, and over an empty one."""
    store = new_store(spark, "run-reports")
    received = os.path.join(store.root, "received")
    outbox = Outbox(spark, os.path.join(store.root, "outbox"), folder_sink(received))
    log, raw = ingest_log(spark, tables_dir), raw_table(spark, tables_dir)
    for number, events in enumerate([log, log, log.where(F.lit(False))], start=1):
        try:
            P.run_notifying(store, events, raw, replace(CLEANSE_RUN, job_run_id=str(number)), NEW_CONSUMER, outbox.post)
        except P.EmptyIngestLog:
            pass
    return spark.read.parquet(received).select(F.substring_index("key", "/", -1).cast("int").alias("run"), "status", "message")


CLEANSE_RUN_REPORTS_SQL = f"""
SELECT 1 AS run, 'SUCCESS' AS status,
       (SELECT count(*) FROM ({EVENT_FILES_SQL}) WHERE file IS NOT NULL) || ' files processed and ' || {_LOADED_SQL}
       || ' rows added to cleansed.meet_results' AS message
UNION ALL SELECT 2, 'NO NEW EVENTS', 'No new events to process.'
UNION ALL SELECT 3, 'FAILURE', 'Job failed: The event log is empty.'
"""


def overlapping_cleanse_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three runs of one consumer, of which the second starts while the first is
    at work: what each was allowed to add and to record."""
    store = new_store(spark, "overlapping")
    log, raw = ingest_log(spark, tables_dir), raw_table(spark, tables_dir)
    outcomes: dict[int, tuple[bool, int]] = {}

    def start(number: int, **options) -> None:
        try:
            summary = P.run_cleanse(store, log, raw, replace(CLEANSE_RUN, job_run_id=str(number)), NEW_CONSUMER, **options)
            outcomes[number] = False, summary.rows_added
        except RunRefused:
            outcomes[number] = True, 0

    start(1, after_append=lambda: start(2))
    start(3)
    runs = spark.createDataFrame([(n, *outcome) for n, outcome in outcomes.items()], "run int, refused boolean, rows_added bigint")
    recorded = store.process_log().groupBy(F.col("process_detail").cast("int").alias("run")).agg(F.count(F.lit(1)).alias("events"))
    return runs.join(recorded, "run", "left").select("run", "refused", "rows_added", F.coalesce("events", F.lit(0)).alias("events_recorded"))


OVERLAPPING_CLEANSE_RUNS_SQL = f"""
SELECT 1 AS run, false AS refused, {_LOADED_SQL} AS rows_added, (SELECT count(*) FROM ingest_log) AS events_recorded
UNION ALL SELECT 2, true, 0, 0 UNION ALL SELECT 3, false, 0, 0
"""


class _Stopped(RuntimeError):
    """Ends a compaction midway."""


def compact_cleansed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed table after one append per event, after a compaction that was
    stopped midway, and after a whole one: rows, deleted rows and data files."""
    store = new_store(spark, "compact")
    log, raw = ingest_log(spark, tables_dir), raw_table(spark, tables_dir)
    P.append_by_event(store, log, raw, CLEANSE_RUN)

    def stop() -> None:
        raise _Stopped

    def state(name: str) -> DataFrame:
        rows = store.row_events().agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_deleted").alias("deleted_rows")).first()
        files = store.rows().select(F.countDistinct("_metadata.file_path")).first()[0]
        return spark.createDataFrame([(name, *rows, files)], "state string, rows bigint, deleted_rows bigint, files bigint")

    states = [state("appended")]
    try:
        store.compact_rows(before_switch=stop)
    except _Stopped:
        states.append(state("stopped"))
    store.compact_rows()
    return reduce(DataFrame.union, [*states, state("compacted")])
