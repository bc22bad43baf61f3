"""The catalog's view of the data: named tables over the folders that jobs write.

``<prefix>raw.meet_results_raw``          landed rows, partitioned by landing date
``<prefix>cleansed.meet_results``         cleansed rows with their deletion flag (a view
                                          over two tables bucketed by ``row_hash``)
``<prefix>metadata.data_ingest_log``      one row per ingest event
``<prefix>metadata.data_process_log``     one row per event that a consumer handled

Creating and filling are repeatable: what exists stays, and rows already there
are not added again. All tables are external, so dropping one keeps its files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.plans.ingest import INGEST_LOG_SCHEMA, IngestLogTable
from ironledger.plans.shared_files import SharedFolder
from ironledger.plans.store import DEFAULT_BUCKETS, PROCESS_LOG_SCHEMA, CleansedStore
from ironledger.session import UNSORTED_WRITE, settings

TABLES = [("raw", "meet_results_raw"), ("cleansed", "meet_results"), ("metadata", "data_ingest_log"), ("metadata", "data_process_log")]


def register_partitioned(spark: SparkSession, table: str, columns: list[str], partitions: list[str], path: str) -> None:
    """Creates an external Parquet table of text columns if absent and registers the partitions found at ``path``."""
    SharedFolder(spark, path).make()
    declared = ", ".join(f"`{c}` STRING" for c in columns + partitions)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({declared}) USING parquet PARTITIONED BY ({', '.join(partitions)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)


class Warehouse:
    """Named tables rooted at ``root``, a shared folder. ``prefix`` tells several warehouses in one catalog apart."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.prefix = prefix
        for namespace in dict.fromkeys(n for n, _ in TABLES):
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {prefix}{namespace} LOCATION '{os.path.join(root, namespace)}'")
        self.raw_path = os.path.join(root, "raw", "meet_results_raw")
        register_partitioned(spark, self.name("meet_results_raw"), [*S.RAW_COLUMNS, "source_file"], S.PARTITION_COLUMNS, self.raw_path)
        self.store = CleansedStore(spark, root, buckets, f"{prefix}cleansed", table="meet_results")
        self.ingest_log = IngestLogTable(spark, os.path.join(root, "metadata", "ingest_log"))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name('data_ingest_log')} ({INGEST_LOG_SCHEMA}) USING parquet LOCATION '{self.ingest_log.path}'")
        SharedFolder(spark, self.store.process_log_path).make()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name('data_process_log')} ({PROCESS_LOG_SCHEMA}) USING parquet "
                  f"PARTITIONED BY (event_consumer) LOCATION '{self.store.process_log_path}'")
        spark.sql(f"CREATE OR REPLACE VIEW {self.name('meet_results')} AS "
                  f"SELECT r.* EXCEPT (first_event_id), d.row_hash IS NOT NULL AS is_deleted "
                  f"FROM {self.store.rows_table} r LEFT JOIN {self.store.deleted_table} d ON r.row_hash = d.row_hash")
        self.refresh()

    def name(self, table: str) -> str:
        """The table's name in the catalog, with its namespace."""
        return f"{self.prefix}{next(n for n, t in TABLES if t == table)}.{table}"

    def refresh(self) -> None:
        """Registers what jobs have added to the folders since."""
        for table in ("meet_results_raw", "data_process_log"):
            self.spark.catalog.recoverPartitions(self.name(table))
        for _, table in TABLES:
            self.spark.catalog.refreshTable(self.name(table))

    def add_raw_rows(self, rows: DataFrame) -> None:
        """Appends the rows of files that the raw table has no rows of, copies included.

        Rebalancing writes files of even size, however many rows a landing date has."""
        table = self.name("meet_results_raw")
        known = self.spark.table(table).select("source_file").distinct()
        fresh = rows.join(F.broadcast(known), "source_file", "left_anti").select(*S.RAW_COLUMNS, "source_file", *S.PARTITION_COLUMNS)
        with settings(self.spark, UNSORTED_WRITE):
            fresh.hint("rebalance", *(F.col(c) for c in S.PARTITION_COLUMNS)).write.insertInto(table)

    def add_events(self, events: DataFrame) -> None:
        """Appends ingest events whose id is not logged yet."""
        self.ingest_log.append(events.join(self.ingest_log.read().select("event_id"), "event_id", "left_anti"))
        self.refresh()

    def add_progress(self, entries: DataFrame) -> None:
        """Appends process-log rows whose process_id is not recorded yet, copies included."""
        self.store.seed_process_log(entries.join(self.store.process_log().select("process_id"), "process_id", "left_anti"))
        self.refresh()

    def row_counts(self) -> DataFrame:
        """(namespace, table_name, rows) of every table, read by name."""
        counts = [self.spark.table(self.name(table)).agg(F.lit(namespace).alias("namespace"), F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"))
                  for namespace, table in TABLES]
        return reduce(DataFrame.union, counts)
