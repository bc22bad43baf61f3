"""Reports over landed CSV files read as text lines (``landed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.operators import landed_files as V
from ironledger.sources.csv_records import parsed_headers, parsed_records
from ironledger.sources.tables import read_table

# The landed snapshot file read by the snapshot scan report.
SCANNED_FILE = ("s3://lz-raw-results-0001/meet_results/year=2024/month=06/day=28/"
                "meet_results_20240628.csv")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each landed file by its header."""
    return V.header_verdicts(parsed_headers(landed_lines(spark, tables_dir)))


def record_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record numbers of each file from 2 (header is 1), counting records
    rather than physical lines."""
    recs = V.body_records(parsed_records(landed_lines(spark, tables_dir)))
    return recs.select("file_path", "line_number", F.col("first_line_index").cast("bigint"),
                       F.col("physical_lines").cast("int"))


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed snapshot CSV as 42 text columns."""
    return V.snapshot_table(landed_lines(spark, tables_dir), SCANNED_FILE)


def validate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates every landed file, writing the per-file verdicts and the
    error report with record numbers; returns the verdicts: header verdict
    and counts of records, valid and invalid."""
    from ironledger.plans.validation import run_validation
    from ironledger.session import new_work_dir

    return run_validation(spark, landed_lines(spark, tables_dir), new_work_dir(spark, "validation"))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of accepted files, valid or not, with its error count."""
    return V.validate_records(landed_lines(spark, tables_dir))


def validation_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation error of accepted files by line, field, rule and value."""
    return V.error_report(landed_lines(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files accepted and rejected; valid and invalid records."""
    return V.validation_summary(landed_lines(spark, tables_dir))


def validation_errors_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of accepted files summed per field and rule, with how many
    files they occur in: where the feed breaks the contract most."""
    return (V.error_report(landed_lines(spark, tables_dir))
            .groupBy("field", "rule")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.count_distinct("file_path").alias("files")))
