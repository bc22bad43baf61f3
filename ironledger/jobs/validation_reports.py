"""Rule-violation counts over every landed row (all snapshots, copies included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironledger import schema as S
from ironledger.jobs.snapshot_reports import raw_table
from ironledger.operators.validate import field_violations


def enum_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values breaking the code lists of Sex, Event, Equipment, Tested and Sanctioned."""
    return field_violations(raw_table(spark, tables_dir), list(S.ENUM_FIELDS))


def float_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight values that are neither empty nor a plain decimal number."""
    return field_violations(raw_table(spark, tables_dir), S.SIGNED_NUMBER_FIELDS)


def non_negative_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, total and score values that are neither empty nor a number >= 0."""
    return field_violations(raw_table(spark, tables_dir), S.NON_NEGATIVE_FIELDS)


def place_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place values that are neither an integer nor one of DQ, DD, NS, G."""
    return field_violations(raw_table(spark, tables_dir), ["Place"])


def date_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date values that are not a real yyyy-MM-dd calendar date."""
    return field_violations(raw_table(spark, tables_dir), ["Date"])


def _violation_sql(fields: list[str], ok_sql) -> str:
    parts = [
        f"SELECT '{h}' AS field, coalesce({h.lower()}, '') AS value FROM meet_results_raw "
        f"WHERE NOT ({ok_sql(h, f'coalesce({h.lower()}, {chr(39)}{chr(39)})')})"
        for h in fields
    ]
    return ("SELECT field, value, count(*) AS rows FROM (" + " UNION ALL ".join(parts)
            + ") GROUP BY 1, 2")


def _enum_ok(h: str, v: str) -> str:
    codes, allow_empty = S.ENUM_FIELDS[h]
    listed = ", ".join(f"'{c}'" for c in codes)
    return f"{v} IN ({listed})" + (f" OR {v} = ''" if allow_empty else "")


_NUM = S.NUMBER_PATTERN.replace("'", "''")

ENUM_VIOLATIONS_SQL = _violation_sql(list(S.ENUM_FIELDS), _enum_ok)
FLOAT_VIOLATIONS_SQL = _violation_sql(
    S.SIGNED_NUMBER_FIELDS, lambda h, v: f"{v} = '' OR regexp_matches({v}, '{_NUM}')")
NON_NEGATIVE_VIOLATIONS_SQL = _violation_sql(
    S.NON_NEGATIVE_FIELDS,
    lambda h, v: f"{v} = '' OR (regexp_matches({v}, '{_NUM}') AND TRY_CAST(trim({v}) AS DOUBLE) >= 0)")
PLACE_VIOLATIONS_SQL = _violation_sql(
    ["Place"], lambda h, v: f"regexp_matches({v}, '^[+-]?\\d+$') OR {v} IN ('DQ', 'DD', 'NS', 'G')")
DATE_VIOLATIONS_SQL = _violation_sql(
    ["Date"], lambda h, v: f"regexp_matches({v}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
                           f"AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL")
