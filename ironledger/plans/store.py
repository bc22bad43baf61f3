"""The cleansed store on plain Parquet, with no table format underneath.

Plain Parquet tables cannot be updated in place, nor overwritten by a query
that reads them. The store therefore keeps:

  rows       append-only cleansed rows, bucketed by ``row_hash`` (each content
             is written once, the first time it is seen);
  deleted    the hashes the newest file lacks, recomputed from ``rows`` and
             overwritten each run (it never reads itself), bucketed the same
             way so the flag join needs no shuffle on either side;
  process    the consumers' process log, append-only and partitioned by
             consumer; the high-water mark is derived on read.

Writes go in that order, and repeating any of them changes nothing, so a
rerun after a failure between steps repairs the store. Writers take turns:
each holds the store's lease (``writing``) while it works. ``CREATE TABLE IF
NOT EXISTS ... LOCATION`` re-attaches the files when a fresh session's catalog
has lost the tables.

Every run adds a file to each bucket it has rows for. ``compact_rows`` writes
them anew as one file per bucket in another folder and then points the table to
it; a marker under ``cleansed/versions`` names the folder that counts.

Bucket count: choose it so one bucket of ``rows`` stays near a few hundred
MB (table size / 256 MB); the default suits small tables.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.plans.shared_files import SharedFolder, single_run

DEFAULT_BUCKETS = 16

AUDIT_STORED = [c for c in S.AUDIT_COLUMNS if c != "is_deleted"]


def row_columns(spec: S.DatasetSpec = S.RESULTS) -> list[str]:
    """Stored row layout: the cleansed columns, row_hash, the audit columns,
    and the id of the ingest event that first loaded the row (NULL for loads
    not driven by the ingest log), kept for time travel and load reports."""
    return spec.cleansed_columns + ["row_hash"] + AUDIT_STORED + ["first_event_id"]


ROW_COLUMNS = row_columns()
PROCESS_LOG_SCHEMA = ("process_id string, event_consumer string, event_id bigint, current_event_hwm bigint, "
                      "process_ts timestamp_ntz, process_detail string")
PROCESS_LOG_COLUMNS = [field.split()[0] for field in PROCESS_LOG_SCHEMA.split(", ")]


@dataclass(frozen=True)
class Run:
    """Identity and clock of one job run; passed in so results are repeatable."""
    job_name: str
    job_id: str
    job_run_id: str
    now: datetime


def _row_ddl(spec: S.DatasetSpec) -> str:
    cols = [f"`{c}` STRING" for c in spec.cleansed_columns + ["row_hash"]]
    cols += ["source_system STRING", "source_table STRING", "inserted_at TIMESTAMP_NTZ",
             "job_name STRING", "job_id STRING", "job_run_id STRING", "first_event_id BIGINT"]
    return ", ".join(cols)


class CleansedStore:
    """Tables of one cleansed dataset rooted at ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS,
                 database: str = "default", spec: S.DatasetSpec = S.RESULTS, table: str | None = None):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.spec = spec
        self.row_columns = row_columns(spec)
        tag = hashlib.sha1(root.encode()).hexdigest()[:12]
        self.rows_table, self.deleted_table = (
            f"{database}.{f'{table}_{kind}' if table else f'cleansed_{kind}_{tag}'}" for kind in ("rows", "deleted"))
        self._versions = SharedFolder(spark, os.path.join(root, "cleansed", "versions"))
        self.rows_path = os.path.join(root, "cleansed", *(self._versions.names()[-1:] or ["rows"]))
        self.deleted_path = os.path.join(root, "cleansed", "deleted")
        self.process_log_path = os.path.join(root, "metadata", "process_log")
        self.create_tables()

    def _create_rows(self, table: str, path: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_row_ddl(self.spec)}) USING parquet "
            f"CLUSTERED BY (row_hash) SORTED BY (row_hash) INTO {self.buckets} BUCKETS "
            f"LOCATION '{path}'")

    def create_tables(self) -> None:
        self._create_rows(self.rows_table, self.rows_path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.deleted_table} (row_hash STRING) USING parquet "
            f"CLUSTERED BY (row_hash) SORTED BY (row_hash) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.deleted_path}'")

    # --- reads ------------------------------------------------------------

    def rows(self) -> DataFrame:
        return self.spark.table(self.rows_table)

    def deleted(self) -> DataFrame:
        return self.spark.table(self.deleted_table)

    def cleansed(self) -> DataFrame:
        """The 50-column cleansed view: stored rows with their deletion flag."""
        flags = self.deleted().withColumn("_deleted", F.lit(True))
        return (self.rows().join(flags, "row_hash", "left")
                .select(*self.spec.cleansed_columns, "row_hash", *AUDIT_STORED,
                        F.coalesce("_deleted", F.lit(False)).alias("is_deleted")))

    def row_events(self) -> DataFrame:
        """row_hash, first_event_id, is_deleted for every stored row."""
        flags = self.deleted().withColumn("_deleted", F.lit(True))
        return (self.rows().select("row_hash", "first_event_id").join(flags, "row_hash", "left")
                .select("row_hash", "first_event_id",
                        F.coalesce("_deleted", F.lit(False)).alias("is_deleted")))

    def process_log(self) -> DataFrame:
        if not self._exists(self.process_log_path):
            return self.spark.createDataFrame([], PROCESS_LOG_SCHEMA)
        return self.spark.read.schema(PROCESS_LOG_SCHEMA).parquet(self.process_log_path)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # --- writes -----------------------------------------------------------

    def writing(self) -> AbstractContextManager[None]:
        """To be held while changing the store; raises ``RunRefused`` while another writer does."""
        return single_run(self.spark, os.path.join(self.root, "metadata", "writer"))

    def compact_rows(self, before_switch: Callable[[], None] | None = None) -> None:
        """Rewrites the rows as one file per bucket, without changing any.

        Readers see the old files until the new ones are complete, then only those.
        A stop before that leaves the table as it was. Files of earlier versions
        stay for queries still reading them. ``before_switch`` is a hook for drills."""
        with self.writing():
            version = f"rows-{len(self._versions.names()) + 1:08d}-{uuid.uuid4().hex[:8]}"
            target, table = os.path.join(self.root, "cleansed", version), f"{self.rows_table}_{version[-8:]}"
            self._create_rows(table, target)
            try:
                # Read as plain files: Spark drops a repartition that the table's own buckets seem to provide.
                rows = self.spark.read.schema(self.rows().schema).parquet(self.rows_path)
                rows.repartition(self.buckets, "row_hash").write.insertInto(table)
                if before_switch is not None:
                    before_switch()
                self._versions.create(version)
                self.spark.sql(f"ALTER TABLE {self.rows_table} SET LOCATION '{target}'")
                self.rows_path = target
            finally:
                self.spark.sql(f"DROP TABLE {table}")

    def append_rows(self, rows: DataFrame) -> int:
        """Appends rows and returns how many were written.

        Hash-partitioning them by row_hash into the bucket count first (the
        same hash the buckets use) makes each write task hold one bucket, so
        a run adds one file per bucket, not one per bucket and task. The
        count is observed in the write stage itself, where each successful
        task is counted once even if earlier stages are re-run after an
        executor is lost."""
        counter = Observation(f"appended_{uuid.uuid4().hex}")
        (rows.select(*self.row_columns).repartition(self.buckets, "row_hash")
         .observe(counter, F.count(F.lit(1)).alias("rows"))
         .write.insertInto(self.rows_table))
        return int(counter.get.get("rows", 0))

    def replace_deleted(self, deleted_hashes: DataFrame) -> None:
        (deleted_hashes.select("row_hash").repartition(self.buckets, "row_hash")
         .write.insertInto(self.deleted_table, overwrite=True))

    def seed_process_log(self, rows: DataFrame) -> None:
        """Copies existing process-log rows into the store unchanged (repeats kept)."""
        (rows.select(*PROCESS_LOG_COLUMNS)
         .withColumn("process_ts", F.col("process_ts").cast("timestamp_ntz"))
         .write.mode("append").partitionBy("event_consumer").parquet(self.process_log_path))

    def append_process_entries(self, entries: DataFrame) -> None:
        """Appends process-log rows whose process_id is not yet recorded."""
        fresh = entries.join(self.process_log().select("process_id"), "process_id", "left_anti")
        # A run records a few rows per consumer: one file per run.
        (fresh.select(*PROCESS_LOG_COLUMNS).coalesce(1)
         .write.mode("append").partitionBy("event_consumer").parquet(self.process_log_path))
