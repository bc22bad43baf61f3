"""Profiler reports over the typed lifter summary (``lifter_export``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ironledger.operators import profile as P
from ironledger.plans.models import export_parquet
from ironledger.session import new_work_dir
from ironledger.sources.tables import read_table


def lifters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lifter_export")


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the lifter table with type, display label and measure flag."""
    return P.column_catalog(lifters(spark, tables_dir))


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiler's choice 'Mean' of 'Best Dots' by 'Equipment', by label."""
    return P.profile(lifters(spark, tables_dir), "Equipment", "Mean", "Best Dots")


def profile_count_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per country."""
    return P.profile_column(lifters(spark, tables_dir), "country", "Count", None)


def profile_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL ages per division."""
    return P.profile_column(lifters(spark, tables_dir), "division", "Count", "age")


def profile_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total weight lifted per federation."""
    return P.profile_column(lifters(spark, tables_dir), "federation", "Sum", "total_kg")


def profile_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean body weight per sex."""
    return P.profile_column(lifters(spark, tables_dir), "sex", "Mean", "bodyweight_kg")


def profile_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median total per equipment class."""
    return P.profile_column(lifters(spark, tables_dir), "equipment", "Median", "total_kg")


def profile_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Youngest recorded age per country."""
    return P.profile_column(lifters(spark, tables_dir), "country", "Min", "age")


def profile_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best Dots score per federation."""
    return P.profile_column(lifters(spark, tables_dir), "federation", "Max", "best_dots")


def profile_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of totals per equipment class."""
    return P.profile_column(lifters(spark, tables_dir), "equipment", "Std Dev", "total_kg")


def profile_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of body weight per division."""
    return P.profile_column(lifters(spark, tables_dir), "division", "Variance", "bodyweight_kg")


def profile_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median total per federation, for groups too large to sort."""
    return P.approx_median(lifters(spark, tables_dir), "federation", "total_kg")


def export_lifter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the whole lifter table to a new Parquet folder and reads it back."""
    path = os.path.join(new_work_dir(spark, "export"), "lifter_export")
    return export_parquet(lifters(spark, tables_dir), path)


def _profile_sql(by: str, expr: str, name: str) -> str:
    return (f"SELECT {by}, {expr} AS {name} FROM lifter_export WHERE {by} IS NOT NULL "
            f"GROUP BY 1 ORDER BY 2 DESC NULLS LAST")


PROFILE_TABLE_SQL = _profile_sql("equipment", "avg(best_dots)", "avg_best_dots")
PROFILE_COUNT_ALL_SQL = _profile_sql("country", "count(*)", "count_all")
PROFILE_COUNT_SQL = _profile_sql("division", "count(age)", "count_age")
PROFILE_SUM_SQL = _profile_sql("federation", "sum(CAST(total_kg AS DOUBLE))", "sum_total_kg")
PROFILE_MEAN_SQL = _profile_sql("sex", "avg(CAST(bodyweight_kg AS DOUBLE))", "avg_bodyweight_kg")
PROFILE_MEDIAN_SQL = _profile_sql("equipment", "median(CAST(total_kg AS DOUBLE))", "median_total_kg")
PROFILE_MIN_SQL = _profile_sql("country", "min(age)", "min_age")
PROFILE_MAX_SQL = _profile_sql("federation", "max(best_dots)", "max_best_dots")
PROFILE_STDDEV_SQL = _profile_sql("equipment", "stddev_samp(CAST(total_kg AS DOUBLE))", "stddev_total_kg")
PROFILE_VARIANCE_SQL = _profile_sql("division", "var_samp(CAST(bodyweight_kg AS DOUBLE))",
                                    "variance_bodyweight_kg")
EXPORT_LIFTER_TABLE_SQL = "SELECT * FROM lifter_export"
