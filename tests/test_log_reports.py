"""Log reports and event-driven load reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from ironledger.jobs import log_reports as J
from tests.compare import assert_same

CASES = [
    ("latest_event_id", J.latest_event_id, J.LATEST_EVENT_ID_SQL),
    ("consumer_hwm", J.consumer_hwm, J.CONSUMER_HWM_SQL),
    ("consumer_current_hwm", J.consumer_current_hwm, J.CONSUMER_CURRENT_HWM_SQL),
    ("pending_events", J.pending_events, J.PENDING_EVENTS_SQL),
    ("payload_locations", J.payload_locations, J.PAYLOAD_LOCATIONS_SQL),
    ("invalid_events", J.invalid_events, J.INVALID_EVENTS_SQL),
    ("event_lookup", J.event_lookup, J.EVENT_LOOKUP_SQL),
    ("ingest_ts_roundtrip", J.ingest_ts_roundtrip, J.INGEST_TS_ROUNDTRIP_SQL),
    ("source_freshness", J.source_freshness, J.SOURCE_FRESHNESS_SQL),
    ("load_counts", J.load_counts, J.LOAD_COUNTS_SQL),
    ("snapshot_changes", J.snapshot_changes, J.SNAPSHOT_CHANGES_SQL),
    ("row_history", J.row_history, J.ROW_HISTORY_SQL),
    ("live_results_as_of", J.live_results_as_of, J.LIVE_RESULTS_AS_OF_SQL),
    ("consumer_lag", J.consumer_lag, J.CONSUMER_LAG_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck, tables_dir, name, report, sql):
    assert_same(report(spark, tables_dir), duck, sql)


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_duck, odd_tables_dir, name, report, sql):
    assert_same(report(spark, odd_tables_dir), odd_duck, sql)


def test_latest_event_id_of_empty_log(spark, tables_dir):
    from ironledger.operators.events import latest_event_id

    empty = J.ingest_log(spark, tables_dir).limit(0)
    assert latest_event_id(empty).first()["latest_event_id"] == -1


def test_payload_location_cases(spark):
    from ironledger.functions.payload import payload_location_or_invalid

    # Invented payloads, one per kind of value at the location key.
    rows = [(1, '{"s3_location": "s3://b/k 1.csv"}'), (2, '{"s3_location": {"bucket": "b"}}'),
            (3, '{"s3_location": null}'), (4, '{"s3_location": 5}'), (5, "{not json"),
            (6, '{"S3_location": "x"}'), (7, '{"s3_location": ["a"]}')]
    df = spark.createDataFrame(rows, "id int, payload string")
    got = dict(df.select("id", payload_location_or_invalid("payload").alias("f")).collect())
    assert got == {1: "s3://b/k 1.csv", 2: "invalid", 3: "invalid", 4: "invalid",
                   5: "invalid", 6: "invalid", 7: "invalid"}
