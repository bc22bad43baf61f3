"""Physical plans: the shapes that matter at scale."""

from __future__ import annotations

from ironledger.jobs import cleanse_jobs, landed_reports, snapshot_reports, validation_reports
from ironledger.jobs.snapshot_reports import LATEST_SNAPSHOT, raw_table
from ironledger.operators import cleanse as C
from ironledger.operators.snapshots import snapshot_rows
from ironledger.plans.cleanse import DROP_STORED_EARLY, marked_hashes, only_new, pending, rows_of_files
from ironledger.session import settings


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def right_subtree(plan: str) -> str:
    """The text of the root operator's last child (its right side for a join)."""
    lines = plan.splitlines()
    idx = max(i for i, line in enumerate(lines) if line.startswith("+- "))
    return "\n".join(lines[idx:])


def test_no_python_in_rules_hashing_and_reports(spark, tables_dir):
    for df in [validation_reports.enum_violations(spark, tables_dir),
               snapshot_reports.typed_live_results(spark, tables_dir),
               snapshot_reports.soft_delete_flags(spark, tables_dir),
               landed_reports.validate_records(spark, tables_dir)]:
        plan = executed(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_per_hash_questions_shuffle_once(spark, tables_dir):
    for df in [snapshot_reports.soft_delete_flags(spark, tables_dir),
               snapshot_reports.new_rows(spark, tables_dir)]:
        assert executed(df).count("Exchange hashpartitioning") == 1


def test_filters_reach_the_scan(spark, tables_dir):
    plan = executed(snapshot_reports.raw_table_scan(spark, tables_dir))
    assert "EqualTo(year,2024)" in plan and "EqualTo(month,06)" in plan


def test_long_backlogs_prune_partitions(spark, tables_dir):
    import os

    from pyspark.sql import functions as F

    from ironledger.session import new_work_dir

    folder = new_work_dir(spark, "backlog")
    day = F.date_add(F.lit("2010-01-01").cast("date"), F.col("id").cast("int"))
    path = F.concat(F.lit("s3://b/meet_results/"), F.date_format(day, "'year='yyyy'/month='MM'/day='dd"), F.lit("/snapshot=1/x.csv"))
    spark.range(5000).select(F.col("id").alias("event_id"), F.to_json(F.struct(path.alias("s3_location"))).alias("payload")).write.parquet(os.path.join(folder, "log"))
    (spark.range(3).select(path.alias("source_file"), *(F.date_format(day, f).alias(c) for c, f in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))))
     .write.partitionBy("year", "month", "day").parquet(os.path.join(folder, "raw")))
    events = pending(spark.read.parquet(os.path.join(folder, "log")), 0)
    raw = spark.read.schema("source_file string, year string, month string, day string").parquet(os.path.join(folder, "raw"))
    rows = rows_of_files(raw, events.select(F.col("file").alias("source_file"), "event_id"))
    assert "dynamicpruning" in executed(rows).lower()
    assert sorted(r.event_id for r in rows.collect()) == [1, 2]


def test_anti_join_reads_bucketed_target_without_shuffle(spark, tables_dir):
    store, _ = cleanse_jobs.full_cleanse(spark, tables_dir, "plan-buckets")
    candidates = C.candidate_rows(snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = executed(C.unseen(candidates, store.rows()))
        flags = executed(store.cleansed())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "SortMergeJoin" in plan
    assert "Bucketed: true" in plan
    # Only the candidate side is shuffled; the bucketed rows are read in place.
    stored_side = right_subtree(plan)
    assert "cleansed_rows" in stored_side and "Exchange" not in stored_side
    assert "SortMergeJoin" in flags and "Exchange" not in flags


def test_a_run_adds_one_file_per_bucket(spark, tables_dir):
    import os

    store, _ = cleanse_jobs.full_cleanse(spark, tables_dir, "file-count")
    path = store.rows_path.replace("file:", "")
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert 0 < len(files) <= store.buckets


def test_hot_content_is_combined_before_the_shuffle(spark, tables_dir):
    from pyspark.sql import functions as F

    from ironledger.operators.snapshots import soft_delete_flags

    raw = raw_table(spark, tables_dir)
    n = raw.count()
    hot_row = raw.where(raw.source_file.endswith(LATEST_SNAPSHOT)).limit(1)
    # Half as many copies of one latest-snapshot row as there are rows: a third of the result.
    hot = hot_row.withColumn("_k", F.explode(F.array_repeat(F.lit(1), n // 2))).drop("_k")
    skewed = raw.unionByName(hot)
    flags = soft_delete_flags(skewed, LATEST_SNAPSHOT)
    plan = executed(flags)
    assert "partial_max" in plan and plan.count("Exchange hashpartitioning") == 1
    got = {r[0]: r[1] for r in flags.collect()}
    want = {r[0]: r[1] for r in soft_delete_flags(raw, LATEST_SNAPSHOT).collect()}
    assert got == want


def test_stored_rows_are_dropped_before_whole_rows_are_aggregated(spark, tables_dir):
    store, _ = cleanse_jobs.full_cleanse(spark, tables_dir, "plan-early")
    snapshot = snapshot_rows(raw_table(spark, tables_dir), LATEST_SNAPSHOT)
    new = only_new(C.candidate_rows(snapshot), marked_hashes(store, snapshot))
    # The table is small here, so the sizes from which on Spark does this are lowered.
    small = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, DROP_STORED_EARLY | small):
        lines = new._jdf.queryExecution().optimizedPlan().toString().splitlines()
    wide = next(i for i, line in enumerate(lines) if "Aggregate" in line and "max(name" in line)
    dropped = next(i for i, line in enumerate(lines) if "bloom_filter_agg(xxhash64(row_hash" in line)
    assert wide < dropped < next(i for i, line in enumerate(lines) if line.startswith("+- "))
    assert new.count() == 0
