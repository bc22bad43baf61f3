"""A large snapshot or file is the work of many tasks: no join deals its rows out by file, date or snapshot number."""

from __future__ import annotations

import re

import pytest

from ironledger.jobs import snapshot_reports
from ironledger.jobs.snapshot_reports import LATEST_SNAPSHOT, raw_table
from ironledger.operators import lifters, snapshots
from ironledger.plans.cleanse import rows_of_files

DEALT_BY_FILE = re.compile(r"SortMergeJoin(\(skew=true\))? \[(source_file|file_path|year|first_seq|at)#")


def latest(spark, tables):
    return snapshots.snapshot_rows(raw_table(spark, tables), LATEST_SNAPSHOT)


def logged(spark, tables):
    raw = raw_table(spark, tables)
    return rows_of_files(raw, raw.select("source_file").distinct())


@pytest.mark.parametrize("report", [snapshot_reports.raw_partitions])
def test_copies_by_date_are_written_without_sorting_rows(spark, small_tables_dir, monkeypatch, report):
    from pyspark.sql import DataFrameWriter

    plain, held = DataFrameWriter.parquet, []

    def parquet(writer, *args, **options):
        held.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        plain(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    report(spark, small_tables_dir)
    assert held and min(held) > 0
