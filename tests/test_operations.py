"""Set-up by name, run reports, turns of runs, compaction and empty snapshots."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.jobs import ingest_reports, log_reports, operations
from ironledger.jobs.cleanse_jobs import CLEANSE_RUN, new_store
from ironledger.jobs.snapshot_reports import raw_table
from ironledger.plans import cleanse as P
from ironledger.plans.outbox import Outbox
from ironledger.plans.shared_files import RunRefused, SharedFolder, single_run
from ironledger.plans.warehouse import Warehouse
from ironledger.session import new_work_dir
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["warehouse_tables", "cleanse_run_reports", "overlapping_cleanse_runs"])
def test_equal_to_sql(spark, duck, tables_dir, name):
    assert_same(getattr(operations, name)(spark, tables_dir), duck, getattr(operations, f"{name.upper()}_SQL"))


def test_warehouse_names_partitions_and_buckets(spark, small_tables_dir):
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse-test"), prefix="t_", buckets=4)
    raw = raw_table(spark, small_tables_dir)
    for _ in range(2):
        warehouse.add_raw_rows(raw)
    found = spark.sql("SELECT DISTINCT year, month, day FROM t_raw.meet_results_raw WHERE month = '06'").count()
    assert found == raw.where("month = '06'").select("year", "month", "day").distinct().count()
    assert spark.sql("SHOW PARTITIONS t_raw.meet_results_raw").count() == raw.select("year", "month", "day").distinct().count()
    assert spark.table("t_raw.meet_results_raw").count() == raw.count()
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {warehouse.store.rows_table}").collect()}
    assert described["Num Buckets"] == "4" and "row_hash" in described["Bucket Columns"]
    assert "is_deleted" in spark.table("t_cleansed.meet_results").columns


def test_outbox_sends_once_and_again_after_a_failure(spark):
    received, broken = [], [True]

    def sink(messages):
        if broken[0]:
            raise OSError("no connection")
        received.extend(sorted(r.key for r in messages.collect()))

    root = new_work_dir(spark, "outbox-test")
    first = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "y")], "key string, text string")
    with pytest.raises(OSError):
        Outbox(spark, root, sink).post(first)
    broken[0] = False
    outbox = Outbox(spark, root, sink)
    outbox.post(first)
    outbox.post(first.union(spark.createDataFrame([("c", "z")], "key string, text string")))
    assert received == ["a", "b", "c"]


def test_failure_is_reported_before_it_is_raised(spark, small_tables_dir):
    log, raw = log_reports.ingest_log(spark, small_tables_dir), raw_table(spark, small_tables_dir)
    seen = []
    with pytest.raises(P.EmptyIngestLog):
        P.run_notifying(new_store(spark, "reports-test"), log.limit(0), raw, CLEANSE_RUN, "c", lambda m: seen.append(m.first().status))
    assert seen == ["FAILURE"]


def test_one_of_many_runs_gets_in(spark):
    path, inside, refused, start = new_work_dir(spark, "turns-test"), [], [], threading.Barrier(6)
    leave = threading.Event()

    def run(number):
        start.wait()
        try:
            with single_run(spark, path):
                inside.append(number)
                leave.wait(30)
        except RunRefused:
            refused.append(number)
            if len(refused) == 5:
                leave.set()

    threads = [threading.Thread(target=run, args=(n,)) for n in range(6)]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    assert len(inside) == 1 and len(refused) == 5
    with single_run(spark, path):
        pass


def test_a_killed_run_makes_room_after_a_while(spark):
    folder = SharedFolder(spark, new_work_dir(spark, "killed-test"))
    assert folder.create("00000001") and not folder.create("00000001")
    with pytest.raises(RunRefused), single_run(spark, folder.path.toString()):
        pass
    with single_run(spark, folder.path.toString(), silent_seconds=0):
        assert folder.names() == ["00000001", "00000002"]


def test_compaction_changes_no_row(spark, small_tables_dir):
    states = {r.state: r for r in operations.compact_cleansed_table(spark, small_tables_dir).collect()}
    appended, stopped, compacted = (states[s] for s in ("appended", "stopped", "compacted"))
    assert tuple(appended)[1:] == tuple(stopped)[1:]
    assert (compacted.rows, compacted.deleted_rows) == (appended.rows, appended.deleted_rows)
    assert compacted.files <= 16 < appended.files


def test_a_new_session_finds_the_compacted_rows(spark, small_tables_dir):
    store = new_store(spark, "compact-test")
    log, raw = log_reports.ingest_log(spark, small_tables_dir), raw_table(spark, small_tables_dir)
    P.run_cleanse(store, log, raw, CLEANSE_RUN, "c", max_events=2)
    store.compact_rows()
    P.run_cleanse(store, log, raw, replace(CLEANSE_RUN, job_run_id="later"), "c")
    before = sorted(map(tuple, store.row_events().collect()))
    spark.sql(f"DROP TABLE {store.rows_table}")
    again = type(store)(spark, store.root)
    assert again.rows_path == store.rows_path and sorted(map(tuple, again.row_events().collect())) == before


def archive(*records: str) -> bytes:
    """A ZIP made up for the test, with a results CSV."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr(zipfile.ZipInfo("r.csv", date_time=(2024, 1, 1, 0, 0, 0)), "\n".join([",".join(S.SOURCE_HEADER), *records, ""]))
    return out.getvalue()


def test_header_only_file_is_an_empty_snapshot(spark, small_tables_dir, tmp_path):
    rows = [("a.zip", archive("Ann" + "," * 41)), ("b.zip", archive())]
    table = spark.createDataFrame([(n, c, len(c)) for n, c in rows], "path string, content binary, length long")
    table.withColumn("modification_time", F.lit("2024-01-01").cast("timestamp")).write.parquet(str(tmp_path / "source_archives.parquet"))
    os.symlink(os.path.join(small_tables_dir, "ingest_log.parquet"), tmp_path / "ingest_log.parquet")
    found = ingest_reports.inbox_to_cleansed(spark, str(tmp_path)).collect()
    assert [(r.path, r.is_deleted) for r in found] == [("a.zip", True)]


def test_invalid_events_are_recorded(spark, small_tables_dir):
    log = log_reports.ingest_log(spark, small_tables_dir)
    found = {r.event_id for r in log_reports.invalid_events(spark, small_tables_dir).collect()}
    assert found == {r.event_id for r in log_reports.payload_locations(spark, small_tables_dir).where("filename = 'invalid'").collect()}
    assert found < {r.event_id for r in log.collect()}
