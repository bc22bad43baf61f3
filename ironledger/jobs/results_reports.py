"""Reports over the results of the newest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ironledger.jobs.snapshot_reports import HASH_SQL, LATEST_SNAPSHOT, LATEST_SQL, NUMBER_RE_SQL, raw_table
from ironledger.operators import rankings as R
from ironledger.operators.snapshots import snapshot_rows
from ironledger.plans import star_schema
from ironledger.session import new_work_dir


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT)


def _amount_sql(column: str) -> str:
    value = f"TRY_CAST(trim({column}) AS DOUBLE)"
    return f"CASE WHEN regexp_matches({column}, '{NUMBER_RE_SQL}') AND {value} >= 0 THEN {value} END"


_DATE_SQL = r"CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(date AS DATE) END"


def lifter_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lifter's best Dots score, with its place in the class and over all lifters."""
    return R.lifter_rankings(_latest(spark, tables_dir))


LIFTER_RANKINGS_SQL = f"""
WITH s AS (SELECT name, nullif(sex, '') AS sex, nullif(equipment, '') AS equipment, {_amount_sql("dots")} AS score, {_DATE_SQL} AS d
           FROM meet_results_raw WHERE {LATEST_SQL} AND name <> ''),
b AS (SELECT *, max(score) OVER (PARTITION BY name, sex, equipment) AS best_dots FROM s WHERE score IS NOT NULL),
l AS (SELECT name, sex, equipment, best_dots, min(d) AS best_date FROM b WHERE score = best_dots GROUP BY ALL),
o AS (SELECT name, rank() OVER (ORDER BY max(best_dots) DESC) AS overall_rank FROM l GROUP BY name)
SELECT name, sex, equipment, best_dots, best_date,
       rank() OVER (PARTITION BY sex, equipment ORDER BY best_dots DESC) AS class_rank, overall_rank
FROM l JOIN o USING (name)
"""


def federation_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each federation's records in every class as they were set, with the record that each one beat."""
    return R.record_history(_latest(spark, tables_dir))


_CLASS_SQL = ", ".join(R.RECORD_CLASS)
FEDERATION_RECORD_HISTORY_SQL = f"""
WITH t AS (SELECT {", ".join(f"nullif({c}, '') AS {c}" for c in R.RECORD_CLASS)}, {_DATE_SQL} AS record_date,
                  nullif(name, '') AS name, {_amount_sql("totalkg")} AS total_kg
           FROM meet_results_raw WHERE {LATEST_SQL}),
p AS (SELECT *, max(total_kg) OVER (PARTITION BY {_CLASS_SQL} ORDER BY record_date
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_kg,
             max(total_kg) OVER (PARTITION BY {_CLASS_SQL}, record_date) AS best
      FROM t WHERE record_date IS NOT NULL AND total_kg IS NOT NULL)
SELECT DISTINCT {_CLASS_SQL}, record_date, name, total_kg, previous_kg
FROM p WHERE total_kg = best AND (previous_kg IS NULL OR total_kg > previous_kg)
"""


def results_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the newest results as lifter, meet and result tables, and joins them again by key."""
    return star_schema.write_star(_latest(spark, tables_dir), new_work_dir(spark, "results-star")).joined()


RESULTS_STAR_SCHEMA_SQL = f"""
WITH r AS (SELECT {HASH_SQL} AS row_hash, {", ".join(f"max(nullif({c}, '')) AS {c}" for c in star_schema.LIFTER + star_schema.MEET)}
           FROM meet_results_raw WHERE {LATEST_SQL} GROUP BY 1)
SELECT row_hash, name, federation, date, meetname, count(*) OVER (PARTITION BY name) AS lifter_results,
       count(*) OVER (PARTITION BY {", ".join(star_schema.MEET)}) AS meet_results
FROM r
"""
