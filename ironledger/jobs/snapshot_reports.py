"""Reports over the landed raw table (``meet_results_raw``).

Each report is a function of (spark, tables_dir) returning a DataFrame.
Where a report's result is exact, a DuckDB SQL text beside it states the
same result over the same tables (registered as views under their names);
the test suite compares the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions import rules as R
from ironledger.operators import snapshots as O
from ironledger.plans.warehouse import register_partitioned
from ironledger.session import UNSORTED_WRITE, new_work_dir, settings
from ironledger.sources.raw import month_partition
from ironledger.sources.tables import read_table

# File-name suffixes of the newest landed snapshot and the one before it.
LATEST_SNAPSHOT = "meet_results_20240628.csv"
PREVIOUS_SNAPSHOT = "meet_results_20240625.csv"


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meet_results_raw")


# DuckDB expression of row_hash over the 42 raw columns.
HASH_SQL = "sha256(concat_ws(':', " + ", ".join(
    f"coalesce({c}, '')" for c in S.RAW_COLUMNS) + "))"
LATEST_SQL = f"source_file LIKE '%{LATEST_SNAPSHOT}'"
# Snapshots numbered by landing date (ties by file name).
CATALOG_SQL = (
    "SELECT source_file, year || '-' || month || '-' || day AS landed, "
    "row_number() OVER (ORDER BY year || '-' || month || '-' || day, source_file) AS seq "
    "FROM (SELECT DISTINCT source_file, year, month, day FROM meet_results_raw)")


def row_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content fingerprint of every row of the newest snapshot with its copy count."""
    return O.copies_per_hash(O.snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT))


ROW_HASHES_SQL = (f"SELECT {HASH_SQL} AS row_hash, count(*) AS copies FROM meet_results_raw "
                  f"WHERE {LATEST_SQL} GROUP BY 1")


def snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per content of the newest snapshot, with its 42 values."""
    return (O.dedup(O.snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT))
            .select("row_hash", *S.RAW_COLUMNS))


SNAPSHOT_DEDUP_SQL = (
    f"SELECT {HASH_SQL} AS row_hash, " + ", ".join(f"max({c}) AS {c}" for c in S.RAW_COLUMNS)
    + f" FROM meet_results_raw WHERE {LATEST_SQL} GROUP BY 1")


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents of the newest snapshot never loaded from any other file."""
    return O.new_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT)


NEW_ROWS_SQL = (
    f"SELECT DISTINCT {HASH_SQL} AS row_hash FROM meet_results_raw WHERE {LATEST_SQL} "
    f"EXCEPT SELECT {HASH_SQL} FROM meet_results_raw WHERE NOT ({LATEST_SQL})")


def soft_delete_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored content, deleted exactly when the newest snapshot lacks it."""
    return O.soft_delete_flags(raw_table(spark, tables_dir), LATEST_SNAPSHOT)


SOFT_DELETE_FLAGS_SQL = (
    f"SELECT {HASH_SQL} AS row_hash, NOT bool_or({LATEST_SQL}) AS is_deleted "
    f"FROM meet_results_raw GROUP BY 1")


def deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored contents the newest snapshot no longer holds, with where they were last seen."""
    return O.deleted_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT)


DELETED_ROWS_SQL = (
    f"SELECT {HASH_SQL} AS row_hash, max(name) AS name, max(federation) AS federation, "
    f"max(date) AS date, max(meetname) AS meetname, "
    f"arg_max(source_file, year || '-' || month || '-' || day || source_file) AS last_source_file "
    f"FROM meet_results_raw GROUP BY 1 HAVING NOT bool_or({LATEST_SQL})")


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents repeated within one snapshot, with their number of copies."""
    return O.duplicate_rows(raw_table(spark, tables_dir))


DUPLICATE_ROWS_SQL = (
    f"SELECT source_file, {HASH_SQL} AS row_hash, count(*) AS copies FROM meet_results_raw "
    f"GROUP BY 1, 2 HAVING count(*) > 1")


def raw_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed partitions and files, each with row and distinct-row counts, read
    from a table whose partitions were discovered on storage."""
    root = new_work_dir(spark, "raw-partitions")
    with settings(spark, UNSORTED_WRITE):
        raw_table(spark, tables_dir).write.partitionBy(*S.PARTITION_COLUMNS).parquet(root)
    table = os.path.basename(root).replace("-", "_")
    register_partitioned(spark, table, [*S.RAW_COLUMNS, "source_file"], S.PARTITION_COLUMNS, root)
    return O.partitions(spark.table(table))


RAW_PARTITIONS_SQL = (
    f"SELECT year, month, day, source_file, count(*) AS rows, "
    f"count(DISTINCT {HASH_SQL}) AS distinct_rows FROM meet_results_raw GROUP BY 1, 2, 3, 4")


def raw_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows of June 2024, partition values as text."""
    return (month_partition(raw_table(spark, tables_dir), "2024", "06")
            .select(*S.RAW_COLUMNS, *S.PARTITION_COLUMNS))


RAW_TABLE_SCAN_SQL = (
    "SELECT " + ", ".join(S.RAW_COLUMNS + S.PARTITION_COLUMNS)
    + " FROM meet_results_raw WHERE year = '2024' AND month = '06'")


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot with '' turned into NULL in the 24 optional columns."""
    return O.empty_to_null(O.snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT))


EMPTY_TO_NULL_SQL = (
    "SELECT " + ", ".join(
        f"nullif({c}, '') AS {c}" if c in {h.lower() for h in S.EMPTY_AS_NULL_FIELDS} else c
        for c in S.RAW_COLUMNS)
    + f" FROM meet_results_raw WHERE {LATEST_SQL}")


def revived_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents of the newest snapshot that vanished for a while after first
    appearing, with how many snapshots lacked them."""
    return O.revived_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT)


REVIVED_ROWS_SQL = f"""
WITH cat AS ({CATALOG_SQL}),
pres AS (SELECT DISTINCT {HASH_SQL} AS row_hash, seq
         FROM meet_results_raw JOIN cat USING (source_file)),
chosen AS (SELECT seq AS chosen_seq FROM cat WHERE {LATEST_SQL}),
h AS (SELECT row_hash, min(seq) AS first_seq, count(*) AS n, bool_or(seq = chosen_seq) AS in_chosen,
             any_value(chosen_seq) AS chosen_seq
      FROM pres, chosen WHERE seq <= chosen_seq GROUP BY row_hash)
SELECT row_hash, cat.source_file AS first_source_file,
       chosen_seq - first_seq + 1 - n AS missing_snapshots
FROM h JOIN cat ON cat.seq = h.first_seq
WHERE in_chosen AND chosen_seq - first_seq + 1 - n > 0
"""


def late_arriving_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot after the first: new contents, and those whose meet took
    place before the previous snapshot landed."""
    return O.late_arrivals(raw_table(spark, tables_dir))


LATE_ARRIVING_SQL = f"""
WITH cat AS ({CATALOG_SQL}),
cat2 AS (SELECT *, lag(landed) OVER (ORDER BY seq) AS prev_landed FROM cat),
firsts AS (SELECT {HASH_SQL} AS row_hash, min(seq) AS seq, max(date) AS date
           FROM meet_results_raw JOIN cat USING (source_file) GROUP BY 1)
SELECT c.source_file,
       count(f.row_hash) AS new_rows,
       count(f.row_hash) FILTER (WHERE regexp_matches(f.date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                                 AND try_strptime(f.date, '%Y-%m-%d') IS NOT NULL
                                 AND CAST(try_strptime(f.date, '%Y-%m-%d') AS DATE) < CAST(c.prev_landed AS DATE))
         AS late_rows
FROM cat2 c LEFT JOIN firsts f ON f.seq = c.seq
WHERE c.seq > 1
GROUP BY c.source_file
"""


def snapshot_changes_by_federation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot after the first and federation: contents added and removed
    against the snapshot landed just before."""
    return O.changes_by_federation(raw_table(spark, tables_dir))


CHANGES_BY_FEDERATION_SQL = f"""
WITH cat AS ({CATALOG_SQL}),
pres AS (SELECT {HASH_SQL} AS row_hash, seq, max(nullif(federation, '')) AS federation
         FROM meet_results_raw JOIN cat USING (source_file) GROUP BY 1, 2),
added AS (SELECT c.seq, p.federation FROM pres p JOIN cat c ON p.seq = c.seq
          WHERE c.seq > 1 AND NOT EXISTS (SELECT 1 FROM pres q WHERE q.row_hash = p.row_hash AND q.seq = p.seq - 1)),
removed AS (SELECT p.seq + 1 AS seq, p.federation FROM pres p
            WHERE p.seq < (SELECT max(seq) FROM cat)
              AND NOT EXISTS (SELECT 1 FROM pres q WHERE q.row_hash = p.row_hash AND q.seq = p.seq + 1)),
u AS (SELECT seq, federation, 1 AS a, 0 AS r FROM added UNION ALL SELECT seq, federation, 0, 1 FROM removed)
SELECT cat.source_file, u.federation, sum(a)::BIGINT AS added, sum(r)::BIGINT AS removed
FROM u JOIN cat USING (seq) GROUP BY 1, 2
"""


def live_rows_by_federation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cleansed rows (newest snapshot's contents) per federation, largest first."""
    return O.live_rows_by_federation(raw_table(spark, tables_dir), LATEST_SNAPSHOT)


LIVE_ROWS_BY_FEDERATION_SQL = (
    f"SELECT federation, count(*) AS live_rows FROM (SELECT {HASH_SQL} AS h, "
    f"max(nullif(federation, '')) AS federation FROM meet_results_raw WHERE {LATEST_SQL} GROUP BY 1) "
    f"GROUP BY 1 ORDER BY 2 DESC")


def live_median_total_by_federation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of valid totals among live rows, per federation."""
    return O.live_median_total_by_federation(raw_table(spark, tables_dir), LATEST_SNAPSHOT)


NUMBER_RE_SQL = S.NUMBER_PATTERN.replace("'", "''")
LIVE_MEDIAN_SQL = f"""
WITH live AS (SELECT {HASH_SQL} AS h, max(nullif(federation, '')) AS federation, max(totalkg) AS t
              FROM meet_results_raw WHERE {LATEST_SQL} GROUP BY 1),
v AS (SELECT federation, CASE WHEN regexp_matches(coalesce(t, ''), '{NUMBER_RE_SQL}')
                              AND TRY_CAST(trim(t) AS DOUBLE) >= 0 THEN TRY_CAST(trim(t) AS DOUBLE) END AS total
      FROM live)
SELECT federation, count(total) AS n, median(total) AS median_total_kg FROM v GROUP BY 1
"""


def rebuild_cleansed_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds a cleansed store from all landed snapshots in landing order
    (rows and deletion flags overwritten) and returns each content with the
    first snapshot holding it and its flag as stored."""
    from datetime import datetime

    from ironledger.plans.cleanse import rebuild_from_raw
    from ironledger.plans.store import CleansedStore, Run

    store = CleansedStore(spark, new_work_dir(spark, "rebuild"))
    return rebuild_from_raw(store, raw_table(spark, tables_dir),
                            Run("results_rebuild", "results_rebuild", "rebuild",
                                datetime(2024, 7, 1, 18, 30)))


REBUILD_CLEANSED_SQL = f"""
WITH cat AS ({CATALOG_SQL}),
h AS (SELECT {HASH_SQL} AS row_hash, min(seq) AS first_seq, max(seq) AS last_seq
      FROM meet_results_raw JOIN cat USING (source_file) GROUP BY 1)
SELECT row_hash, cat.source_file AS first_source_file,
       last_seq <> (SELECT max(seq) FROM cat) AS is_deleted
FROM h JOIN cat ON cat.seq = h.first_seq
"""


def typed_live_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows converted to typed values, NULL where a value breaks its
    rule, with a validity flag over the whole contract."""
    live = O.dedup(O.snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT))
    f = R.raw_field

    def non_negative(header: str):
        value = R.number_value(f(header))
        return F.when(value >= 0, value)

    place = R.text(f("Place"))
    return live.select(
        "row_hash",
        non_negative("Age").alias("age"),
        R.number_value(f("BodyweightKg")).alias("bodyweight_kg"),
        non_negative("TotalKg").alias("total_kg"),
        non_negative("Dots").alias("dots"),
        R.integer_value(f("Place")).alias("place_rank"),
        F.when(place.isin(S.PLACE_CODES), place).alias("place_code"),
        R.date_value(f("Date")).alias("meet_date"),
        R.is_valid(f).alias("is_valid"),
    )


def invalid_rate_by_federation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the newest snapshot's rows (copies counted) that break the
    results contract, per federation."""
    rows = O.snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT)
    return (rows.groupBy(O.federation_key().alias("federation"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~R.is_valid(R.raw_field)).alias("invalid_rows"))
            .withColumn("invalid_share", F.col("invalid_rows") / F.col("rows")))


def federation_snapshot_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows per snapshot and federation, to watch growth and skew."""
    return O.federation_sizes(raw_table(spark, tables_dir))


FEDERATION_SNAPSHOT_SIZES_SQL = (
    f"SELECT source_file, federation, count(*) AS distinct_rows FROM ("
    f"SELECT source_file, {HASH_SQL} AS h, max(nullif(federation, '')) AS federation "
    f"FROM meet_results_raw GROUP BY 1, 2) GROUP BY 1, 2")
