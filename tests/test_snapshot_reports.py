"""Snapshot reports over the raw table agree with their SQL statements."""

from __future__ import annotations

import pytest

from ironledger.jobs import snapshot_reports as J
from ironledger.jobs import validation_reports as V
from tests.compare import assert_same

CASES = [
    ("row_hashes", J.row_hashes, J.ROW_HASHES_SQL, False),
    ("snapshot_dedup", J.snapshot_dedup, J.SNAPSHOT_DEDUP_SQL, False),
    ("new_rows", J.new_rows, J.NEW_ROWS_SQL, False),
    ("soft_delete_flags", J.soft_delete_flags, J.SOFT_DELETE_FLAGS_SQL, False),
    ("deleted_rows", J.deleted_rows, J.DELETED_ROWS_SQL, False),
    ("duplicate_rows_report", J.duplicate_rows_report, J.DUPLICATE_ROWS_SQL, False),
    ("raw_partitions", J.raw_partitions, J.RAW_PARTITIONS_SQL, False),
    ("raw_table_scan", J.raw_table_scan, J.RAW_TABLE_SCAN_SQL, False),
    ("empty_to_null", J.empty_to_null, J.EMPTY_TO_NULL_SQL, False),
    ("revived_rows", J.revived_rows, J.REVIVED_ROWS_SQL, False),
    ("late_arriving_results", J.late_arriving_results, J.LATE_ARRIVING_SQL, False),
    ("snapshot_changes_by_federation", J.snapshot_changes_by_federation,
     J.CHANGES_BY_FEDERATION_SQL, False),
    ("live_rows_by_federation", J.live_rows_by_federation, J.LIVE_ROWS_BY_FEDERATION_SQL, False),
    ("live_median_total_by_federation", J.live_median_total_by_federation, J.LIVE_MEDIAN_SQL, False),
    ("rebuild_cleansed_from_raw", J.rebuild_cleansed_from_raw, J.REBUILD_CLEANSED_SQL, False),
    ("federation_snapshot_sizes", J.federation_snapshot_sizes, J.FEDERATION_SNAPSHOT_SIZES_SQL, False),
    ("enum_violations", V.enum_violations, V.ENUM_VIOLATIONS_SQL, False),
    ("float_violations", V.float_violations, V.FLOAT_VIOLATIONS_SQL, False),
    ("non_negative_violations", V.non_negative_violations, V.NON_NEGATIVE_VIOLATIONS_SQL, False),
    ("place_violations", V.place_violations, V.PLACE_VIOLATIONS_SQL, False),
    ("date_violations", V.date_violations, V.DATE_VIOLATIONS_SQL, False),
]


@pytest.mark.parametrize("name,report,sql,empty_is_null", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck, tables_dir, name, report, sql, empty_is_null):
    assert_same(report(spark, tables_dir), duck, sql, empty_is_null=empty_is_null)


@pytest.mark.parametrize("name,report,sql,empty_is_null", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_duck, odd_tables_dir, name, report, sql,
                                        empty_is_null):
    assert_same(report(spark, odd_tables_dir), odd_duck, sql, empty_is_null=empty_is_null)


def test_rebuilt_store_holds_what_the_report_says(spark, tables_dir):
    from datetime import datetime

    from ironledger.plans.cleanse import rebuild_from_raw
    from ironledger.plans.store import CleansedStore, Run
    from ironledger.session import new_work_dir

    store = CleansedStore(spark, new_work_dir(spark, "rebuild-check"))
    report = rebuild_from_raw(store, J.raw_table(spark, tables_dir), Run("r", "r", "r1", datetime(2024, 1, 1)))
    got = {(r[0], r[1]) for r in store.row_events().select("row_hash", "is_deleted").collect()}
    assert got == {(r[0], r[2]) for r in report.collect()}
