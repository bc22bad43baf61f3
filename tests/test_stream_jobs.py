"""Streaming jobs end where the batch jobs end, and restarts repeat nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ironledger.jobs import ingest_reports, landed_reports, log_reports, stream_jobs
from ironledger.jobs.snapshot_reports import raw_table
from ironledger.operators.loads import first_events
from ironledger.sources import archives as A
from tests.compare import normalized


@pytest.fixture(scope="module", params=["tables_dir", "odd_tables_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_stream_arrivals_equal_batch(spark, tables):
    got = stream_jobs.stream_arrival_notifications(spark, tables)
    assert got.count() == got.select("notice_id").distinct().count()
    assert rows(got) == rows(ingest_reports.arrival_notifications(spark, tables))


def test_stream_cleanse_equals_batch(spark, tables):
    got = stream_jobs.stream_cleanse(spark, tables)
    want = (first_events(log_reports.ingest_log(spark, tables), raw_table(spark, tables))
            .select("row_hash", F.col("first_event_id").cast("bigint"), (~F.col("is_live")).alias("is_deleted")))
    assert rows(got) == rows(want)


def test_stream_ingest(spark, tables):
    got = {r["md5"]: (r["archives"], r["status"]) for r in stream_jobs.stream_ingest_archives(spark, tables).collect()}
    log = log_reports.ingest_log(spark, tables)
    known = {r[0] for r in log.where("event_producer = 'results_ingest'").select("file_md5_hash").collect()}
    meta = A.with_member(ingest_reports.source_archives(spark, tables)).collect()
    want = {}
    for r in meta:
        n, _ = want.get(r["md5"], (0, None))
        status = "seen" if r["md5"] in known else "no_csv" if r["member"] is None else "ingested"
        want[r["md5"]] = (n + 1, status)
    assert got == want


def test_stream_validation_equals_batch(spark, tables):
    got = stream_jobs.stream_validate_landed_files(spark, tables)
    want = landed_reports.validate_landed_files(spark, tables).drop("valid_records")
    assert rows(got) == rows(want)


@pytest.fixture(scope="module")
def foldered_tables(spark, small_tables_dir, tmp_path_factory):
    """The small tables, each as a folder of three files."""
    root = tmp_path_factory.mktemp("foldered")
    for name in ("object_notices", "landed_lines", "ingest_log", "source_archives", "meet_results_raw"):
        spark.read.parquet(f"{small_tables_dir}/{name}.parquet").repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", ["stream_arrival_notifications", "stream_validate_landed_files", "stream_ingest_archives", "stream_cleanse"])
def test_streams_read_tables_of_several_files(spark, small_tables_dir, foldered_tables, job):
    got, want = (rows(getattr(stream_jobs, job)(spark, tables)) for tables in (foldered_tables, small_tables_dir))
    assert got and got == want


def test_stream_ingest_one_event_per_new_fingerprint_whatever_the_split(spark, tables_dir, tmp_path):
    import os

    from ironledger.jobs.ingest_reports import INGEST_AT, PRODUCER
    from ironledger.plans.ingest import IngestLogTable, IngestRun
    from ironledger.streaming.ingest import start_ingest_stream

    archives = ingest_reports.source_archives(spark, tables_dir)
    inbox = str(tmp_path / "inbox")
    # One file per archive, so every micro-batch brings a single archive.
    for i, row in enumerate(archives.orderBy("path").collect()):
        spark.createDataFrame([row], archives.schema).write.parquet(os.path.join(inbox, f"part-{i:03d}"))
    work = str(tmp_path / "work")
    log = IngestLogTable(spark, os.path.join(work, "ingest_log"))
    before = log_reports.ingest_log(spark, tables_dir)
    log.append(before)
    base = before.agg(F.max("event_id")).first()[0]
    run = IngestRun(producer=PRODUCER, now=INGEST_AT, run_id="split")
    for _ in range(2):
        stream = spark.readStream.schema(archives.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", True).parquet(inbox)
        start_ingest_stream(stream, log, os.path.join(work, "landing"), run, os.path.join(work, "runs"),
                            os.path.join(work, "checkpoint")).awaitTermination()
    new = log.read().where(F.col("event_id") > base).collect()
    known = {r[0] for r in before.where(F.col("event_producer") == PRODUCER).select("file_md5_hash").collect()}
    meta = A.with_member(archives).collect()
    expected = {r["md5"] for r in meta if r["md5"] not in known and r["member"] is not None}
    assert sorted(r["file_md5_hash"] for r in new) == sorted(expected)
    assert len({r["event_id"] for r in new}) == len(new)
    landed = [os.path.join(d, f) for d, _, fs in os.walk(os.path.join(work, "landing")) for f in fs
              if not f.startswith(".")]
    assert len(landed) == len(expected)


def test_stream_cleanse_over_one_file_per_event(spark, tables_dir, tmp_path):
    import os

    from ironledger.jobs.cleanse_jobs import CLEANSE_RUN, new_store
    from ironledger.streaming.cleanse import start_cleanse_stream

    log = log_reports.ingest_log(spark, tables_dir)
    folder = str(tmp_path / "log")
    for i, row in enumerate(log.orderBy(F.desc("event_id")).collect()):
        # Written newest first: the stream may see events out of order.
        spark.createDataFrame([row], log.schema).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    store = new_store(spark, "split-cleanse")
    stream = (spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 5)
              .option("recursiveFileLookup", True).parquet(folder))
    start_cleanse_stream(stream, lambda: spark.read.schema(log.schema).option("recursiveFileLookup", True)
                         .parquet(folder), store, raw_table(spark, tables_dir), CLEANSE_RUN, "split",
                         str(tmp_path / "ckpt")).awaitTermination()
    want = (first_events(log, raw_table(spark, tables_dir))
            .select("row_hash", F.col("first_event_id").cast("bigint"), (~F.col("is_live")).alias("is_deleted")))
    assert rows(store.row_events()) == rows(want)
    ids = [r[0] for r in store.process_log().select("event_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in log.select("event_id").collect())


def test_stream_validation_with_files_split_across_batches(spark, tables_dir, tmp_path):
    import os

    from ironledger.streaming.landed_files import current_verdicts, start_validation_stream

    lines = landed_reports.landed_lines(spark, tables_dir)
    folder = str(tmp_path / "lines")
    # Four slices by line position, so every file's lines arrive in several batches.
    for i in range(4):
        lines.where((F.col("line_index") % 4) == i).write.parquet(os.path.join(folder, f"slice-{i}"))
    work = str(tmp_path / "work")
    stream = (spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(folder))
    start_validation_stream(stream, work, str(tmp_path / "ckpt")).awaitTermination()
    want = landed_reports.validate_landed_files(spark, tables_dir).drop("valid_records")
    assert rows(current_verdicts(spark, work)) == rows(want)
