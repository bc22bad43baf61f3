"""Cleanse runs: apply pending ingest events to the cleansed store.

A run reads the consumer's high-water mark from the process log, takes the
logged events above it (in id order, optionally at most ``max_events``),
and then, set-wise rather than file by file:

  1. reads the raw rows of all pending files at once and credits each
     content to the first pending event whose file holds it;
  2. appends the contents the store has never seen (bucketed by row_hash);
  3. rewrites the deletion flags against the file of the last pending
     event that names one (a run with no file keeps the flags);
  4. records every pending event, with or without a file, in the process
     log, which advances the mark.

A run fails before it writes anything if a pending event's file is absent: its
rows may not be there yet, and taking it for an empty snapshot would flag the
whole table as deleted. A listing of the landed files tells an absent file from
one that holds only a header, which is an empty snapshot; without a listing, a
file without rows counts as absent. One run works at a time; others are refused.
Only counters reach the driver. A rerun after a
failure at any step repeats nothing: the append leaves out stored
hashes, the flags are recomputed whole, and process rows are keyed by
process_id.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.operators import cleanse as C
from ironledger.operators.events import NO_EVENT, event_files, process_entries
from ironledger.operators.snapshots import hashed
from ironledger.plans.models import export_parquet
from ironledger.plans.outbox import Sink
from ironledger.plans.store import CleansedStore, Run
from ironledger.session import new_work_dir, settings

_log = logging.getLogger("ironledger.cleanse")

STATUS_SUCCESS = "SUCCESS"
STATUS_NO_NEW_EVENTS = "NO NEW EVENTS"
STATUS_FAILURE = "FAILURE"


class EmptyIngestLog(RuntimeError):
    """The ingest log holds no event at all, so there is nothing to resume from."""


class MissingFile(RuntimeError):
    """A pending event names a file that is not there."""


@dataclass
class RunSummary:
    status: str
    events_processed: int
    files_processed: int
    rows_added: int
    error: str | None = None

    @property
    def message(self) -> str:
        """The run in a sentence, for its report."""
        if self.status == STATUS_NO_NEW_EVENTS:
            return "No new events to process."
        return f"{self.files_processed} files processed and {self.rows_added} rows added to cleansed.meet_results"

    def to_df(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.status, self.events_processed, self.files_processed, self.rows_added)],
            "status string, events_processed bigint, files_processed bigint, rows_added bigint")


def consumer_hwm(store: CleansedStore, consumer: str) -> int:
    row = (store.process_log().where(F.col("event_consumer") == consumer)
           .agg(F.max("event_id").alias("hwm")).first())
    return NO_EVENT if row is None or row["hwm"] is None else int(row["hwm"])


def pending(ingest_log: DataFrame, hwm: int, max_events: int | None = None,
            through_event: int | None = None) -> DataFrame:
    """(event_id, file) of logged events above ``hwm`` (and at most
    ``through_event``). The last event is settled here, so events that are
    logged while the run goes on wait for the next one."""
    rows = event_files(ingest_log).where(F.col("event_id") > F.lit(hwm))
    if through_event is not None:
        rows = rows.where(F.col("event_id") <= F.lit(through_event))
    taken = rows if max_events is None else rows.orderBy("event_id").limit(max_events)
    last = taken.agg(F.max("event_id")).first()[0]
    return rows.where(F.col("event_id") <= F.lit(last).cast("bigint"))


def rows_of_files(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``raw`` that came from ``files`` (source_file and any other columns).

    A landed path names its date as ``year=``, ``month=`` and ``day=`` folders.
    Joining on these as well lets a raw table partitioned by them skip all
    other folders, however many files there are. ``files`` has a row per file and
    is broadcast: dealt out by file, all rows of one would meet in one task."""
    dates = [c for c in S.PARTITION_COLUMNS if c in raw.columns]
    keyed = files.withColumns({c: F.regexp_extract("source_file", f"/{c}=([^/]+)/", 1) for c in dates})
    return raw.join(F.broadcast(keyed), ["source_file", *dates])


def credited_rows(store: CleansedStore, batch: DataFrame) -> DataFrame:
    """One row per content of ``batch`` with ``first_event_id``, the lowest of its event ids."""
    return C.candidate_rows(batch, "event_id", store.spec).withColumnRenamed("event_id", "first_event_id")


def _stored_form(store: CleansedStore, rows: DataFrame, run: Run) -> DataFrame:
    spec = store.spec
    return C.with_audit(C.to_cleansed_names(rows, spec), run.job_name, run.job_id, run.job_run_id, run.now,
                        spec.source_system, spec.source_table)


_BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
#: From this size of the snapshot on, Spark builds a Bloom filter of the new hashes and drops other rows as they are read.
DROP_STORED_EARLY = {f"{_BLOOM}.enabled": "true", f"{_BLOOM}.applicationSideScanSizeThreshold": "256m", f"{_BLOOM}.creationSideThreshold": "100g"}


def marked_hashes(store: CleansedStore, batch: DataFrame) -> DataFrame:
    """(row_hash, stored) of each content of ``batch``: 1 if the store has it, else 0.

    Written as a table of the run, so that what is new is known before whole rows
    are handled. Only hashes are shuffled; the store's rows are read in place."""
    hashes = hashed(batch, store.spec.source_columns).select("row_hash").distinct()
    stored = store.rows().select("row_hash", F.lit(1).alias("stored"))
    return export_parquet(hashes.join(stored, "row_hash", "left").select("row_hash", F.coalesce("stored", F.lit(0)).alias("stored")),
                          os.path.join(new_work_dir(store.spark, "hashes"), "marked"))


def only_new(candidates: DataFrame, marked: DataFrame) -> DataFrame:
    """Candidates that are not stored. Most rows of a snapshot are: under
    ``DROP_STORED_EARLY`` they go before their columns are aggregated, and
    frequent new rows are still combined before the shuffle."""
    return candidates.join(marked.where("stored < 1").select("row_hash"), "row_hash", "left_semi")


def append_new(store: CleansedStore, candidates: DataFrame, batch: DataFrame, run: Run) -> tuple[int, DataFrame]:
    """Appends the candidates that the store lacks. Returns their number, and the hashes of ``batch``."""
    if store.rows().isEmpty():
        return store.append_rows(_stored_form(store, candidates, run)), hashed(batch, store.spec.source_columns).select("row_hash")
    marked = marked_hashes(store, batch)
    with settings(store.spark, DROP_STORED_EARLY):
        return store.append_rows(_stored_form(store, only_new(candidates, marked), run)), marked.select("row_hash")


def append_by_event(store: CleansedStore, ingest_log: DataFrame, raw: DataFrame, run: Run) -> None:
    """Loads every event into an empty store with one append per event, as runs that follow each arrival do.

    Contents are credited to events once, in a table of the run; the rows of each
    event are then appended in order, and flags set against the last file."""
    files = event_files(ingest_log).where("file is not null").select("event_id", F.col("file").alias("source_file"))
    staged = os.path.join(store.root, "staged", run.job_run_id)
    _stored_form(store, credited_rows(store, rows_of_files(raw, files)), run).write.parquet(staged)
    rows = store.spark.read.parquet(staged)
    with store.writing():
        events = [r[0] for r in files.select("event_id").orderBy("event_id").collect()]
        for event_id in events:
            store.append_rows(rows.where(F.col("first_event_id") == F.lit(event_id)))
        last = files.where(F.col("event_id") == F.lit(events[-1] if events else None)).select("source_file")
        keep = hashed(rows_of_files(raw, last), store.spec.source_columns).select("row_hash")
        store.replace_deleted(C.deleted_hashes(store.rows(), keep))


def cleanse_events(store: CleansedStore, raw: DataFrame, events: DataFrame, run: Run, consumer: str,
                   after_append: Callable[[], None] | None = None, landed: DataFrame | None = None) -> RunSummary:
    """Applies ``events`` (event_id, file) to ``store``; see the module text.

    ``landed`` lists the files that exist as ``source_file``."""
    has_file = F.col("file").isNotNull()
    totals = events.agg(F.count(F.lit(1)).alias("events"), F.count("file").alias("files"),
                        F.max(F.when(has_file, F.col("event_id"))).alias("last")).first()
    if not totals["events"]:
        return RunSummary(STATUS_NO_NEW_EVENTS, 0, 0, 0)
    rows_added = 0
    if totals["files"]:
        files = (events.where(has_file).groupBy(F.col("file").alias("source_file"))
                 .agg(F.min("event_id").alias("event_id")))
        batch = rows_of_files(raw, files)
        there = (batch if landed is None else landed).select("source_file").distinct()
        absent = files.join(there, "source_file", "left_anti").orderBy("event_id").first()
        if absent is not None:
            raise MissingFile(f"event {absent['event_id']} names a file that is not there: {absent['source_file']}")
        rows_added, _ = append_new(store, credited_rows(store, batch), batch, run)
        if after_append is not None:
            after_append()
        newest = (events.where(has_file & (F.col("event_id") == F.lit(totals["last"])))
                  .select(F.col("file").alias("source_file")).distinct())
        keep = hashed(rows_of_files(raw, newest), store.spec.source_columns).select("row_hash")
        store.replace_deleted(C.deleted_hashes(store.rows(), keep))
    store.append_process_entries(process_entries(events, consumer, run.job_run_id, run.now))
    return RunSummary(STATUS_SUCCESS, totals["events"], totals["files"], rows_added)


def run_cleanse(store: CleansedStore, ingest_log: DataFrame, raw: DataFrame, run: Run,
                consumer: str, max_events: int | None = None,
                through_event: int | None = None,
                after_append: Callable[[], None] | None = None, landed: DataFrame | None = None) -> RunSummary:
    """One cleanse run for ``consumer``: fails on an empty ingest log and does
    nothing when no event is pending. ``max_events`` and ``through_event``
    bound the run; ``after_append`` is called between the row append and the
    flag rewrite (a hook for recovery drills); ``landed`` lists the files that
    exist. Raises ``RunRefused`` while another run works on the store."""
    if ingest_log.select("event_id").limit(1).count() == 0:
        raise EmptyIngestLog("The event log is empty.")
    with store.writing():
        hwm = consumer_hwm(store, consumer)
        return cleanse_events(store, raw, pending(ingest_log, hwm, max_events, through_event), run, consumer, after_append, landed)


def run_reported(store: CleansedStore, ingest_log: DataFrame, raw: DataFrame, run: Run,
                 consumer: str, **options) -> RunSummary:
    """``run_cleanse`` that always returns a summary, and logs it: on an error
    its status is FAILURE and it holds the error's text."""
    try:
        summary = run_cleanse(store, ingest_log, raw, run, consumer, **options)
    except Exception as exc:
        summary = RunSummary(STATUS_FAILURE, 0, 0, 0, error=f"{type(exc).__name__}: {exc}")
        _log.exception("cleanse run %s for %s: %s", run.job_run_id, consumer, summary)
        return summary
    _log.info("cleanse run %s for %s: %s", run.job_run_id, consumer, summary)
    return summary


def run_notifying(store: CleansedStore, ingest_log: DataFrame, raw: DataFrame, run: Run,
                  consumer: str, send: Sink, **options) -> RunSummary:
    """``run_cleanse`` that sends one report (key, status, message) per run to ``send``.

    The key names the consumer and the run. A failure is reported before its
    error is raised."""
    def report(status: str, message: str) -> None:
        send(store.spark.createDataFrame([(f"{consumer}/{run.job_run_id}", status, message)], "key string, status string, message string"))

    try:
        summary = run_cleanse(store, ingest_log, raw, run, consumer, **options)
    except Exception as exc:
        report(STATUS_FAILURE, f"Job failed: {exc}")
        raise
    report(summary.status, summary.message)
    return summary


def run_until_caught_up(store: CleansedStore, ingest_log: DataFrame, raw: DataFrame, run: Run,
                        consumer: str, max_events: int | None = None) -> RunSummary:
    """Repeats runs of at most ``max_events`` until nothing is pending; a run
    that takes fewer events than its limit has caught up."""
    total = RunSummary(STATUS_NO_NEW_EVENTS, 0, 0, 0)
    while True:
        step = run_cleanse(store, ingest_log, raw, run, consumer, max_events)
        if step.status == STATUS_NO_NEW_EVENTS:
            return total
        total = RunSummary(STATUS_SUCCESS, total.events_processed + step.events_processed,
                           total.files_processed + step.files_processed,
                           total.rows_added + step.rows_added)
        if max_events is None or step.events_processed < max_events:
            return total


def cleanse_snapshot(store: CleansedStore, snapshot: DataFrame, run: Run) -> int:
    """Loads one snapshot (42 raw columns): appends unseen contents, flags
    stored ones it lacks and revives returning ones. Returns rows appended."""
    spec = store.spec
    candidates = (C.candidate_rows(snapshot, spec=spec)
                  .withColumn("first_event_id", F.lit(None).cast("bigint")))
    added, keep = append_new(store, candidates, snapshot, run)
    store.replace_deleted(C.deleted_hashes(store.rows(), keep))
    return added


def rebuild_from_raw(store: CleansedStore, raw: DataFrame, run: Run) -> DataFrame:
    """Rebuilds the store's rows and deletion flags from every landed
    snapshot, without the logs: one row per content, flagged deleted when
    the latest-landed snapshot lacks it. Both tables are overwritten; the
    process log is left as it is.

    One aggregation per hash carries the row values, the first snapshot
    holding it and the last; it is written once to a staging folder of the
    run, and both tables and the returned report (row_hash,
    first_source_file, is_deleted) read that, so nothing is computed twice
    and neither write reads the table it replaces."""
    from ironledger.operators.snapshots import numbered, snapshot_catalog

    spec = store.spec
    catalog = snapshot_catalog(raw).select("source_file", "seq", "n_snapshots")
    staging = os.path.join(store.root, "rebuild", run.job_run_id)
    (numbered(raw, catalog).groupBy("row_hash")
     .agg(*[F.max(c).alias(c) for c in spec.source_columns],
          F.min(F.struct("seq", "source_file"))["source_file"].alias("first_source_file"),
          (F.max("seq") != F.max("n_snapshots")).alias("is_deleted"))
     .write.parquet(staging))
    per_hash = store.spark.read.parquet(staging)
    audited = _stored_form(store, per_hash.withColumn("first_event_id", F.lit(None).cast("bigint")), run)
    audited.select(*store.row_columns).write.insertInto(store.rows_table, overwrite=True)
    store.replace_deleted(per_hash.where("is_deleted").select("row_hash"))
    return per_hash.select("row_hash", "first_source_file", "is_deleted")
