"""Rankings, record histories and the star of results agree with SQL and with small cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.jobs import results_reports as J
from ironledger.operators import rankings as R
from ironledger.operators.snapshots import snapshot_rows
from ironledger.plans.star_schema import LIFTER, MEET, write_star
from ironledger.session import new_work_dir
from tests.compare import assert_same

CASES = [(J.lifter_rankings, J.LIFTER_RANKINGS_SQL), (J.federation_record_history, J.FEDERATION_RECORD_HISTORY_SQL),
         (J.results_star_schema, J.RESULTS_STAR_SCHEMA_SQL)]
NAMES = [report.__name__ for report, _ in CASES]


@pytest.mark.parametrize("report,sql", CASES, ids=NAMES)
def test_report_matches_sql(spark, duck, tables_dir, report, sql):
    assert_same(report(spark, tables_dir), duck, sql)


@pytest.mark.parametrize("report,sql", CASES, ids=NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd_duck, odd_tables_dir, report, sql):
    assert_same(report(spark, odd_tables_dir), odd_duck, sql)


def test_equal_scores_share_a_place(spark):
    # Made-up results: two scores of one point, a tie, a second class and an endless number.
    rows = [("A", "F", "Raw", "400.5", "2024-01-02"), ("A", "F", "Raw", "400.5", "2023-01-02"), ("B", "F", "Raw", "400.9", "never"),
            ("C", "F", "Raw", "400.5", ""), ("D", "F", "Raw", "12", "2020-01-01"), ("A", "", "Raw", "500", "2020-01-01"),
            ("E", None, "Raw", "1e999", "2020-01-01"), ("F", "F", "Raw", "-1", "2020-01-01"), ("", "F", "Raw", "900", "2020-01-01")]
    frame = spark.createDataFrame(rows, "name string, sex string, equipment string, dots string, date string")
    got = {(r["name"], r["sex"]): (str(r["best_date"]), r["class_rank"], r["overall_rank"]) for r in R.lifter_rankings(frame).collect()}
    assert got == {("A", "F"): ("2023-01-02", 2, 2), ("B", "F"): ("None", 1, 3), ("C", "F"): ("None", 2, 4),
                   ("D", "F"): ("2020-01-01", 4, 5), ("A", None): ("2020-01-01", 2, 2), ("E", None): ("2020-01-01", 1, 1)}


def test_only_larger_totals_set_records(spark):
    # Made-up results of one class.
    rows = [("A", "2020-01-01", "500"), ("B", "2020-01-01", "500.0"), ("C", "2020-01-01", "400"), ("D", "2021-01-01", "500"),
            ("E", "2022-01-01", "501"), ("E", "2022-01-01", "501"), ("F", "2022-02-30", "900"), ("G", "2023-01-01", "")]
    frame = spark.createDataFrame(rows, "name string, date string, totalkg string").select(
        "*", *[F.lit("x" if c != "sex" else "").alias(c) for c in R.RECORD_CLASS])
    got = sorted((r["name"], r["sex"], r["total_kg"], r["previous_kg"]) for r in R.record_history(frame).collect())
    assert got == [("A", None, 500.0, None), ("B", None, 500.0, None), ("E", None, 501.0, 500.0)]


def test_star_tables_have_unique_keys_and_every_column(spark, odd_tables_dir):
    snapshot = snapshot_rows(J.raw_table(spark, odd_tables_dir), J.LATEST_SNAPSHOT)
    star = write_star(snapshot, new_work_dir(spark, "star-test"))
    for table, key in ((star.lifters, "lifter_key"), (star.meets, "meet_key"), (star.results, "row_hash")):
        keys = [r[0] for r in table.select(key).collect()]
        assert None not in keys and len(set(keys)) == len(keys) > 0
    assert set(star.lifters.columns + star.meets.columns + star.results.columns) == {
        *S.RAW_COLUMNS, "row_hash", "lifter_key", "meet_key"}
    assert not set(star.results.columns) & {*LIFTER, *MEET}
