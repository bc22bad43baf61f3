"""Validation of landed CSV files, read as text lines.

A file is accepted when its first record is exactly the 42 expected header
names (order and case). Records after the header are numbered from 2 and
checked against the column rules; a record with other than 42 fields gets
a single ``field_count`` error and no other check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions import rules as R
from ironledger.sources.csv_records import parsed_records

FIELD_COUNT = len(S.SOURCE_HEADER)


def record_field(header: str) -> Column:
    """Accessor for parsed records: the field at the header's position."""
    return F.element_at(F.col("fields"), S.SOURCE_HEADER.index(header) + 1)


def header_verdicts(parsed: DataFrame) -> DataFrame:
    """file_path, header_ok, header_fields: one row per file."""
    expected = F.array(*[F.lit(h) for h in S.SOURCE_HEADER])
    return (parsed.where(F.col("record_number") == 1)
            .select("file_path",
                    (F.col("fields") == expected).alias("header_ok"),
                    F.col("field_count").cast("int").alias("header_fields")))


def body_records(parsed: DataFrame) -> DataFrame:
    """Records after the header, with their line_number."""
    return (parsed.where(F.col("record_number") >= 2)
            .withColumn("line_number", F.col("record_number").cast("bigint")))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Records of files whose header is accepted.

    The accepted files are few and broadcast, so a large file's records stay
    spread over their tasks."""
    ok_files = header_verdicts(parsed).where("header_ok").select("file_path")
    return body_records(parsed).join(F.broadcast(ok_files), "file_path", "left_semi")


def checked(records: DataFrame) -> DataFrame:
    """Adds error_count and valid to parsed records."""
    wrong_width = F.col("field_count") != FIELD_COUNT
    count = F.when(wrong_width, F.lit(1)).otherwise(R.error_count(record_field))
    return (records.withColumn("error_count", count.cast("int"))
            .withColumn("valid", F.col("error_count") == 0))


def validate_records(lines: DataFrame) -> DataFrame:
    """file_path, line_number, valid, error_count for every record of accepted files."""
    return (checked(accepted_records(parsed_records(lines)))
            .select("file_path", "line_number", "valid", "error_count"))


def record_errors() -> Column:
    """The errors of a parsed record as an array of (field, rule, value)."""
    wrong_width = F.col("field_count") != FIELD_COUNT
    width_error = F.array(F.struct(
        F.lit(None).cast("string").alias("field"), F.lit(R.RULE_FIELD_COUNT).alias("rule"),
        F.col("field_count").cast("string").alias("value")))
    return F.when(wrong_width, width_error).otherwise(R.rule_errors(record_field))


def error_report(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per failing field of accepted files: file_path, line_number,
    field, rule, value as read; a record of the wrong width gives one
    ``field_count`` row whose value is its field count. ``parsed`` reuses
    records already parsed from ``lines``."""
    recs = accepted_records(parsed if parsed is not None else parsed_records(lines))
    return (recs.select("file_path", "line_number", F.explode(record_errors()).alias("e"))
            .select("file_path", "line_number", "e.field", "e.rule", "e.value"))


def file_verdicts(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """file_path, header_ok, records, valid_records, invalid_records; the
    counts are NULL for rejected files.

    One aggregation per file does it all: the header verdict is taken from
    record 1 and every later record is checked as if the file were accepted;
    the counts are dropped for rejected files. Partial aggregation keeps a
    large file from landing in one task."""
    expected = F.array(*[F.lit(h) for h in S.SOURCE_HEADER])
    is_header = F.col("record_number") == 1
    body = F.col("record_number") >= 2
    source = parsed if parsed is not None else parsed_records(lines)
    per_file = (checked(source).groupBy("file_path")
                .agg(F.max(F.when(is_header, F.col("fields") == expected)).alias("header_ok"),
                     F.count_if(body).alias("records"),
                     F.count_if(body & F.col("valid")).alias("valid_records"),
                     F.count_if(body & ~F.col("valid")).alias("invalid_records")))
    ok = F.col("header_ok")
    return per_file.select("file_path", "header_ok",
                           *[F.when(ok, F.col(c)).cast("bigint").alias(c)
                             for c in ("records", "valid_records", "invalid_records")])


def validation_summary(lines: DataFrame) -> DataFrame:
    """One row: files accepted and rejected, valid and invalid records."""
    v = file_verdicts(lines)
    return v.agg(
        F.count_if("header_ok").alias("files_accepted"),
        F.count_if(~F.col("header_ok")).alias("files_rejected"),
        F.coalesce(F.sum("valid_records"), F.lit(0)).cast("bigint").alias("valid_records"),
        F.coalesce(F.sum("invalid_records"), F.lit(0)).cast("bigint").alias("invalid_records"))


def snapshot_table(lines: DataFrame, file_path: str) -> DataFrame:
    """One landed snapshot file parsed as CSV with its header naming the
    columns: one row per later record, the 42 contract columns taken by
    header name (NULL when the header or a short record lacks one), values as
    text, empty fields NULL."""
    parsed = parsed_records(lines.where(F.col("file_path") == F.lit(file_path)))
    # The header is one record of metadata: read it once, then pick fields
    # by position.
    first = parsed.where(F.col("record_number") == 1).select("fields").first()
    header = list(first["fields"]) if first is not None else []

    def value(h: str) -> Column:
        if h not in header:
            return F.lit(None).cast("string")
        return F.nullif(F.try_element_at("fields", F.lit(header.index(h) + 1)), F.lit(""))

    return body_records(parsed).select(*[value(h).alias(h) for h in S.SOURCE_HEADER])
