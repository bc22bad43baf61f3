"""Profiler reports agree with SQL; the catalog, label checks and the
approximate median hold their stated bounds."""

from __future__ import annotations

import pytest

from ironledger.jobs import profile_reports as J
from ironledger.operators import profile as P
from tests.compare import assert_same

CASES = [
    ("profile_table", J.profile_table, J.PROFILE_TABLE_SQL),
    ("profile_count_all", J.profile_count_all, J.PROFILE_COUNT_ALL_SQL),
    ("profile_count", J.profile_count, J.PROFILE_COUNT_SQL),
    ("profile_sum", J.profile_sum, J.PROFILE_SUM_SQL),
    ("profile_mean", J.profile_mean, J.PROFILE_MEAN_SQL),
    ("profile_median", J.profile_median, J.PROFILE_MEDIAN_SQL),
    ("profile_min", J.profile_min, J.PROFILE_MIN_SQL),
    ("profile_max", J.profile_max, J.PROFILE_MAX_SQL),
    ("profile_stddev", J.profile_stddev, J.PROFILE_STDDEV_SQL),
    ("profile_variance", J.profile_variance, J.PROFILE_VARIANCE_SQL),
    ("export_lifter_table", J.export_lifter_table, J.EXPORT_LIFTER_TABLE_SQL),
]


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, duck, tables_dir, name, report, sql):
    assert_same(report(spark, tables_dir), duck, sql)


@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_duck, odd_tables_dir, name, report, sql):
    assert_same(report(spark, odd_tables_dir), odd_duck, sql)


def test_result_is_ordered_by_measure(spark, tables_dir):
    values = [r[1] for r in J.profile_sum(spark, tables_dir).collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in values[len(present):])


def test_column_catalog(spark, tables_dir):
    rows = [tuple(r) for r in J.column_catalog(spark, tables_dir).orderBy("ordinal").collect()]
    assert rows[0] == (1, "lifter_id", "bigint", "Lifter Id", True)
    assert (9, "bodyweight_kg", "float", "Bodyweight Kg", True) in rows
    assert (13, "last_meet_date", "date", "Last Meet Date", False) in rows
    assert (11, "meets", "int", "Meets", True) in rows
    assert len(rows) == 13


def test_unknown_label_or_function_is_rejected(spark, tables_dir):
    df = J.lifters(spark, tables_dir)
    with pytest.raises(ValueError):
        P.profile(df, "Equipment", "Mode", "Best Dots")
    with pytest.raises(ValueError):
        P.profile(df, "Best Dots", "Mean", "Equipment")
    with pytest.raises(ValueError):
        P.profile(df, "Equipment", "Sum", "*")
    assert P.profile(df, "Equipment", "Mean", "Best Dots").columns == ["equipment", "avg_best_dots"]


def test_small_groups(spark):
    # NULL key, all-NULL measure, one-row group, even-sized group and a tie.
    rows = [(None, 1.0), ("a", None), ("a", None), ("b", 5.0), ("c", 1.0), ("c", 2.0),
            ("c", 3.0), ("c", 10.0), ("d", 5.0), ("", 7.0)]
    df = spark.createDataFrame(rows, "grp string, val double")
    got = {r[0]: r[1] for r in P.profile_column(df, "grp", "Median", "val").collect()}
    assert got == {"a": None, "b": 5.0, "c": 2.5, "d": 5.0, "": 7.0}
    sd = {r[0]: r[1] for r in P.profile_column(df, "grp", "Std Dev", "val").collect()}
    assert sd["b"] is None and sd["a"] is None
    counts = {r[0]: r[1] for r in P.profile_column(df, "grp", "Count", None).collect()}
    assert counts == {"a": 2, "b": 1, "c": 4, "d": 1, "": 1}


def test_approx_median_rank_bound(spark, duck, tables_dir):
    got = {r[0]: (r[1], r[2]) for r in J.profile_median_approx(spark, tables_dir).collect()}
    rows = duck.sql("SELECT federation, list(CAST(total_kg AS DOUBLE) ORDER BY total_kg) FROM lifter_export "
                    "WHERE federation IS NOT NULL AND total_kg IS NOT NULL GROUP BY 1").fetchall()
    values = {k: v for k, v in rows}
    for fed, (n, med) in got.items():
        vals = values.get(fed, [])
        assert n == len(vals)
        if n == 0:
            assert med is None
            continue
        positions = [i + 1 for i, v in enumerate(vals) if v == med]
        assert positions and min(abs(r - n / 2) for r in positions) <= 0.01 * n + 1


def test_every_numeric_type_is_a_measure(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [("a", Decimal("1.50"), 3, None), ("a", Decimal("2.50"), 5, None), ("b", None, 7, None)],
        "team string, fee decimal(10,2), lifts bigint, day date")
    catalog = {r["column_name"]: r["is_numeric"] for r in P.column_catalog(df).collect()}
    assert catalog == {"team": False, "fee": True, "lifts": True, "day": False}
    got = {r[0]: float(r[1]) if r[1] is not None else None
           for r in P.profile(df, "Team", "Sum", "Fee").collect()}
    assert got == {"a": 4.0, "b": None}
    with pytest.raises(ValueError):
        P.profile(df, "Day", "Sum", "Team")
