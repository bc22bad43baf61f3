"""Rankings of lifters and the history of federation records.

Text is compared exactly and '' counts as missing. Values that break their
rule are left out: totals and scores must be numbers of at least zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ironledger.functions.rules import amount, date_value, known

RECORD_CLASS = ["federation", "sex", "event", "equipment", "weightclasskg"]


def matched(rows: DataFrame, other: DataFrame, columns: list[str]) -> DataFrame:
    """Inner join on equal ``columns``, of which missing values are equal too."""
    renamed = other.select(*[F.col(c).alias(f"_{c}" if c in columns else c) for c in other.columns])
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(renamed, condition).drop(*[f"_{c}" for c in columns])


def places(rows: DataFrame, groups: list[str], score: str, place: str) -> DataFrame:
    """(groups, score, place): 1 plus the number of ``rows`` of the group with a larger score.

    Rows of one score are counted before they are ordered, and scores are
    ordered within whole points only; the points' totals are then added up.
    So no task orders all rows of a large group."""
    def larger(*within: str) -> WindowSpec:
        return Window.partitionBy(*groups, *within).rowsBetween(Window.unboundedPreceding, -1)

    counts = (rows.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("point", F.floor(F.least(F.col(score), F.lit(1e15)))))
    points = (counts.groupBy(*groups, "point").agg(F.sum("_n").alias("_n"))
              .select(*groups, "point", F.sum("_n").over(larger().orderBy(F.desc("point"))).alias("_above")))
    within = counts.withColumn("_within", F.sum("_n").over(larger("point").orderBy(F.desc(score))))
    return matched(within, points, [*groups, "point"]).select(
        *groups, score, (F.coalesce("_within", F.lit(0)) + F.coalesce("_above", F.lit(0)) + 1).alias(place))


def lifter_rankings(results: DataFrame) -> DataFrame:
    """Best Dots score of each (name, sex, equipment), ranked in its class and over all lifters.

    ``best_date`` is the earliest real date of that score. Equal scores share a
    place, and the places after them are skipped. Overall, a name counts once,
    with the best of all its scores."""
    keys = ["name", "sex", "equipment"]
    scored = results.select(*[known(c).alias(c) for c in keys], amount("dots").alias("score"), date_value(F.col("date")).alias("date"))
    # Of equal scores, the earliest date has the largest negated day; a missing date sorts below all.
    best = F.max(F.struct("score", (-F.unix_date("date")).alias("day")))
    lifters = (scored.where("name IS NOT NULL AND score IS NOT NULL").groupBy(*keys).agg(best.alias("best"))
               .select(*keys, F.col("best.score").alias("best_dots"), F.date_from_unix_date(-F.col("best.day")).alias("best_date")))
    names = lifters.groupBy("name").agg(F.max("best_dots").alias("top"))
    in_class = places(lifters, ["sex", "equipment"], "best_dots", "class_rank")
    overall = names.join(places(names, [], "top", "overall_rank"), "top").select("name", "overall_rank")
    return (matched(lifters, in_class, ["sex", "equipment", "best_dots"])
            .join(overall, "name").select(*keys, "best_dots", "best_date", "class_rank", "overall_rank"))


def record_history(results: DataFrame) -> DataFrame:
    """Every total that was a record of its class when it was lifted, and the record that it beat.

    A class is a federation's sex, event, equipment and weight class. Lifters
    who reach the same record on one date share it; reaching it later sets none.
    Totals are reduced to one per class and date before they are ordered."""
    lifted = results.select(*[known(c).alias(c) for c in RECORD_CLASS], date_value(F.col("date")).alias("record_date"),
                            known("name").alias("name"), amount("totalkg").alias("total_kg")).where(
        "record_date IS NOT NULL AND total_kg IS NOT NULL")
    earlier = Window.partitionBy(*RECORD_CLASS).orderBy("record_date").rowsBetween(Window.unboundedPreceding, -1)
    records = (lifted.groupBy(*RECORD_CLASS, "record_date").agg(F.max("total_kg").alias("total_kg"))
               .withColumn("previous_kg", F.max("total_kg").over(earlier))
               .where("previous_kg IS NULL OR total_kg > previous_kg"))
    return (matched(lifted, records, [*RECORD_CLASS, "record_date", "total_kg"])
            .select(*RECORD_CLASS, "record_date", "name", "total_kg", "previous_kg").distinct())
