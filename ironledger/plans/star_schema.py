"""Results as a star: one table of lifters, one of meets, and the results that name both by key."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions.rules import known
from ironledger.operators.snapshots import dedup
from ironledger.plans.models import export_parquet

LIFTER = ["name"]
MEET = ["federation", "date", "meetcountry", "meetstate", "meettown", "meetname"]


@dataclass(frozen=True)
class ResultsStar:
    """The three stored tables. ``lifter_key`` and ``meet_key`` are never NULL."""

    lifters: DataFrame
    meets: DataFrame
    results: DataFrame

    def joined(self) -> DataFrame:
        """Each result with its lifter's and meet's values, and how many results share them."""
        def counted(table: DataFrame, key: str, count: str) -> DataFrame:
            return table.join(self.results.groupBy(key).agg(F.count(F.lit(1)).alias(count)), key)

        lifters = counted(self.lifters, "lifter_key", "lifter_results")
        meets = counted(self.meets, "meet_key", "meet_results")
        return (self.results.select("row_hash", "lifter_key", "meet_key").join(lifters, "lifter_key").join(meets, "meet_key")
                .select("row_hash", "name", "federation", "date", "meetname", "lifter_results", "meet_results"))


def _key(columns: list[str]) -> Column:
    """Equal for equal values only: JSON keeps the values apart, whatever they hold. Missing values are equal."""
    return F.sha2(F.to_json(F.array(*columns)), 256)


def write_star(snapshot: DataFrame, folder: str) -> ResultsStar:
    """Splits a snapshot's distinct results into three tables under ``folder``, which must not hold them yet.

    Keys follow from the values, so tables written apart, or again after a lost
    run, fit together. Both dimensions are taken from the stored results'
    source, reduced before the shuffle, and every other source column stays
    with the result."""
    rows = dedup(snapshot, S.RAW_COLUMNS).select("row_hash", *[known(c).alias(c) for c in S.RAW_COLUMNS])
    results = rows.select("row_hash", _key(LIFTER).alias("lifter_key"), _key(MEET).alias("meet_key"),
                          *[c for c in S.RAW_COLUMNS if c not in LIFTER + MEET])

    def dimension(columns: list[str], key: str) -> DataFrame:
        return snapshot.select(*[known(c).alias(c) for c in columns]).distinct().select(_key(columns).alias(key), *columns)

    return ResultsStar(export_parquet(dimension(LIFTER, "lifter_key"), os.path.join(folder, "lifters")),
                       export_parquet(dimension(MEET, "meet_key"), os.path.join(folder, "meets")),
                       export_parquet(results, os.path.join(folder, "results")))
