"""Freshness limits and failed runs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ironledger.jobs.cleanse_jobs import CLEANSE_RUN, new_store
from ironledger.jobs.log_reports import ingest_log
from ironledger.jobs.snapshot_reports import raw_table
from ironledger.operators.events import freshness
from ironledger.plans import cleanse as P


def rate(spark, times, now):
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    return [tuple(r) for r in freshness(df, None, "ts", now).select("age_days", "status").collect()]


def test_limits_are_inclusive(spark):
    now = datetime(2024, 1, 16)
    assert rate(spark, [datetime(2024, 1, 8)], now) == [(8.0, "pass")]
    assert rate(spark, [datetime(2024, 1, 7, 23)], now)[0][1] == "warn"
    assert rate(spark, [datetime(2024, 1, 1)], now) == [(15.0, "warn")]
    assert rate(spark, [datetime(2023, 12, 31, 23)], now)[0][1] == "error"


def test_empty_table_is_an_error(spark):
    assert rate(spark, [], datetime(2024, 1, 1)) == [(None, "error")]


def test_failed_run_reports_failure(spark, tables_dir):
    store = new_store(spark, "failing")
    empty_log = spark.createDataFrame([], "event_id bigint, payload string")
    raw = raw_table(spark, tables_dir)
    with pytest.raises(P.EmptyIngestLog):
        P.run_cleanse(store, empty_log, raw, CLEANSE_RUN, "c")
    summary = P.run_reported(store, empty_log, raw, CLEANSE_RUN, "c")
    assert "EmptyIngestLog" in summary.error
    assert [tuple(r) for r in summary.to_df(spark).collect()] == [("FAILURE", 0, 0, 0)]


def test_absent_file_changes_nothing(spark, small_tables_dir):
    log, raw = ingest_log(spark, small_tables_dir), raw_table(spark, small_tables_dir)
    store = new_store(spark, "absent")
    P.run_cleanse(store, log, raw, CLEANSE_RUN, "c")
    before = [sorted(map(tuple, df.collect())) for df in (store.row_events(), store.process_log())]
    late = log.where("event_id = 13").select(
        (F.col("event_id") + 1).alias("event_id"), F.replace("payload", F.lit("20240628.csv"), F.lit("20240629.csv")).alias("payload"))
    summary = P.run_reported(store, log.select("event_id", "payload").union(late), raw, CLEANSE_RUN, "c")
    assert summary.status == "FAILURE" and "20240629.csv" in summary.error
    assert [sorted(map(tuple, df.collect())) for df in (store.row_events(), store.process_log())] == before
