"""One typed row per lifter, as the profiler reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.functions.rules import amount, date_value, known, number_value


def lifter_summary(results: DataFrame) -> DataFrame:
    """Best values and number of meets of each lifter, and who they were at their latest meet.

    ``name`` is compared exactly; rows without one are left out. Values that
    break their rule count as missing."""
    latest = F.struct(
        date_value(F.col("date")).alias("last_meet_date"), *[known(c).alias(c) for c in ("sex", "equipment", "federation", "country", "division")],
        amount("age").cast("float").alias("age"), number_value(F.col("bodyweightkg")).cast("float").alias("bodyweight_kg"))
    # A missing date sorts first, so the largest struct is a row of the latest date.
    return (results.where(known("name").isNotNull()).groupBy("name")
            .agg(F.max(latest).alias("latest"), F.max(amount("totalkg")).cast("float").alias("total_kg"),
                 F.count_distinct(F.struct(known("federation"), known("date"), known("meetname"))).cast("int").alias("meets"),
                 F.max(amount("dots")).alias("best_dots"))
            .select("name", *[f"latest.{c}" for c in ("sex", "equipment", "federation", "country", "division", "age", "bodyweight_kg")],
                    "total_kg", "meets", "best_dots", "latest.last_meet_date"))
