"""Validation rules of the 42-column results contract, as column expressions.

Every rule is a boolean ``Column`` so a whole record is checked inside one
projection (whole-stage codegen, no Python). Rules read text; a NULL value
counts as the empty string, and '' means "missing". Comparisons are
case-sensitive and never trim.

Rules are written against a *field accessor*: a function from a CSV header
name to the column holding that field's text. The same rules then serve the
raw table (lower-case column names) and CSV records parsed into arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ironledger import schema as S

FieldAccessor = Callable[[str], Column]

RULE_ENUM = "enum"
RULE_FLOAT = "float"
RULE_NON_NEGATIVE = "non_negative"
RULE_INT_OR_CODE = "int_or_code"
RULE_DATE = "date"
RULE_FIELD_COUNT = "field_count"


def raw_field(header: str) -> Column:
    """Accessor for tables whose columns are the header names lower-cased."""
    return F.col(header.lower())


def text(value: Column) -> Column:
    """NULL as ''."""
    return F.coalesce(value, F.lit(""))


def is_number_text(value: Column) -> Column:
    return text(value).rlike(S.NUMBER_PATTERN)


def number_value(value: Column) -> Column:
    """The number a numeric text denotes; NULL when the text is not a plain number."""
    return F.when(
        is_number_text(value),
        F.regexp_replace(value, r"^\s+|\s+$", "").try_cast("double"),
    )


def known(column: str) -> Column:
    """The column's text, NULL where it is empty."""
    return F.nullif(F.col(column), F.lit(""))


def amount(column: str) -> Column:
    """The column's number; NULL where it is none or below zero."""
    value = number_value(F.col(column))
    return F.when(value >= 0, value)


def enum_ok(value: Column, codes: list[str], allow_empty: bool) -> Column:
    v = text(value)
    ok = v.isin(codes)
    return (ok | (v == "")) if allow_empty else ok


def float_ok(value: Column) -> Column:
    v = text(value)
    return (v == "") | v.rlike(S.NUMBER_PATTERN)


def non_negative_ok(value: Column) -> Column:
    v = text(value)
    return (v == "") | F.coalesce(number_value(v) >= 0, F.lit(False))


def int_or_code_ok(value: Column) -> Column:
    v = text(value)
    return v.rlike(S.INTEGER_PATTERN) | v.isin(S.PLACE_CODES)


def date_value(value: Column) -> Column:
    """The calendar date of 'yyyy-MM-dd' text; NULL for anything else,
    including impossible dates such as 2020-02-30."""
    v = text(value)
    return F.when(v.rlike(S.DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd"))


def date_ok(value: Column) -> Column:
    return date_value(value).isNotNull()


def integer_value(value: Column) -> Column:
    v = text(value)
    return F.when(v.rlike(S.INTEGER_PATTERN), v.try_cast("bigint"))


def field_rules(field: FieldAccessor) -> list[tuple[str, str, Column]]:
    """(header, rule, ok) for every checked field, in header order."""
    checks: dict[str, tuple[str, Column]] = {}
    for name, (codes, allow_empty) in S.ENUM_FIELDS.items():
        checks[name] = (RULE_ENUM, enum_ok(field(name), codes, allow_empty))
    for name in S.SIGNED_NUMBER_FIELDS:
        checks[name] = (RULE_FLOAT, float_ok(field(name)))
    for name in S.NON_NEGATIVE_FIELDS:
        checks[name] = (RULE_NON_NEGATIVE, non_negative_ok(field(name)))
    checks["Place"] = (RULE_INT_OR_CODE, int_or_code_ok(field("Place")))
    checks["Date"] = (RULE_DATE, date_ok(field("Date")))
    return [(h, checks[h][0], checks[h][1]) for h in S.SOURCE_HEADER if h in checks]


def rule_errors(field: FieldAccessor) -> Column:
    """Array of (field, rule, value) structs, one per failing field, in header order.

    A field that must not be negative breaks ``float`` if it is no number at all."""
    def broken(name: str, rule: str) -> Column:
        if rule != RULE_NON_NEGATIVE:
            return F.lit(rule)
        return F.when(float_ok(field(name)), rule).otherwise(RULE_FLOAT)

    candidates = [
        F.when(~ok, F.struct(F.lit(name).alias("field"), broken(name, rule).alias("rule"),
                             field(name).alias("value")))
        for name, rule, ok in field_rules(field)
    ]
    return F.filter(F.array(*candidates), lambda e: e.isNotNull())


def error_count(field: FieldAccessor) -> Column:
    """Number of failing fields, summed without building the error array."""
    total = F.lit(0)
    for _, _, ok in field_rules(field):
        total = total + F.when(ok, 0).otherwise(1)
    return total


def is_valid(field: FieldAccessor) -> Column:
    ok = F.lit(True)
    for _, _, rule_ok in field_rules(field):
        ok = ok & rule_ok
    return ok
