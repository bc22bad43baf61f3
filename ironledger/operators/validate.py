"""Validation of result rows against the 42-column contract.

All rules of a row are evaluated in one projection, as column expressions.
Violation counts explode only the failing (field, value) pairs and count
them with a grouped aggregation, which combines map-side: a bad value
repeated across millions of rows is summed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.functions import rules as R


def field_violations(df: DataFrame, fields: list[str], field: R.FieldAccessor = R.raw_field) -> DataFrame:
    """field, value, rows: each offending value of ``fields`` with the number
    of rows holding it. NULL counts as ''."""
    wanted = set(fields)
    failing = [
        F.when(~ok, F.struct(F.lit(name).alias("field"), R.text(field(name)).alias("value")))
        for name, _, ok in R.field_rules(field) if name in wanted
    ]
    return (df.select(F.explode(F.filter(F.array(*failing), lambda e: e.isNotNull())).alias("v"))
            .groupBy(F.col("v.field").alias("field"), F.col("v.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))
