"""Stateful cleanse jobs: results, reruns, recovery and the storage layout."""

from __future__ import annotations

import pytest

from ironledger.jobs import cleanse_jobs as J
from tests.compare import assert_same

CASES = [
    ("cleanse_snapshot", J.cleanse_snapshot, J.CLEANSE_SNAPSHOT_SQL, False),
    ("cleanse_pending_events", J.cleanse_pending_events, J.CLEANSE_PENDING_EVENTS_SQL, False),
    ("run_summary", J.run_summary, J.RUN_SUMMARY_SQL, False),
    ("cleanse_resume", J.cleanse_resume, J.CLEANSE_RESUME_SQL, False),
    ("result_age_model", J.result_age_model, J.RESULT_AGE_MODEL_SQL, False),
    ("process_log_entries", J.process_log_entries, J.PROCESS_LOG_ENTRIES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,empty_is_null", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, name, job, sql, empty_is_null):
    assert_same(job(spark, tables_dir), duck, sql, empty_is_null=empty_is_null)


@pytest.mark.parametrize("name,job,sql,empty_is_null", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_duck, odd_tables_dir, name, job, sql, empty_is_null):
    assert_same(job(spark, odd_tables_dir), odd_duck, sql, empty_is_null=empty_is_null)


def test_sql_query_binds_parameters(spark, duck, tables_dir):
    got = {r["federation"]: r["live_rows"] for r in J.sql_query(spark, tables_dir).collect()}
    want = dict(duck.sql(
        f"SELECT max(federation), count(*) FROM (SELECT max(federation) AS federation, max(sex) AS sex "
        f"FROM meet_results_raw WHERE source_file = {J._LAST_FILE_SQL} GROUP BY {J.HASH_SQL}) "
        f"WHERE sex = 'F' GROUP BY federation").fetchall())
    assert got == want


def test_empty_ingest_log_fails(spark, tables_dir):
    from ironledger.jobs.log_reports import ingest_log
    from ironledger.jobs.snapshot_reports import raw_table
    from ironledger.plans import cleanse as P

    store = J.new_store(spark, "empty-log")
    with pytest.raises(P.EmptyIngestLog):
        P.run_cleanse(store, ingest_log(spark, tables_dir).limit(0), raw_table(spark, tables_dir),
                      J.CLEANSE_RUN, "results_spark")


def test_rerun_changes_nothing_and_nothing_pending(spark, tables_dir):
    from ironledger.jobs.log_reports import ingest_log
    from ironledger.jobs.snapshot_reports import raw_table
    from ironledger.plans import cleanse as P

    store, first = J.full_cleanse(spark, tables_dir, "rerun")
    before = sorted(tuple(r) for r in store.row_events().collect())
    again = P.run_cleanse(store, ingest_log(spark, tables_dir), raw_table(spark, tables_dir),
                          J.CLEANSE_RUN, "results_spark")
    assert again.status == P.STATUS_NO_NEW_EVENTS
    assert sorted(tuple(r) for r in store.row_events().collect()) == before
    assert first.rows_added == len(before)


def test_resume_table_equals_uninterrupted(spark, tables_dir):
    resumed = J.new_store(spark, "resume-check")
    from ironledger.jobs.log_reports import ingest_log
    from ironledger.jobs.snapshot_reports import raw_table
    from ironledger.plans import cleanse as P

    log, raw = ingest_log(spark, tables_dir), raw_table(spark, tables_dir)

    def stop():
        raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        P.run_cleanse(resumed, log, raw, J.CLEANSE_RUN, "c", through_event=10, after_append=stop)
    P.run_cleanse(resumed, log, raw, J.CLEANSE_RUN, "c")
    clean, _ = J.full_cleanse(spark, tables_dir, "resume-clean", consumer="c")
    assert sorted(tuple(r) for r in resumed.row_events().collect()) == \
        sorted(tuple(r) for r in clean.row_events().collect())
    ids = [r[0] for r in resumed.process_log().select("process_id").collect()]
    assert len(ids) == len(set(ids)) == log.count()


def test_cleansed_freshness(spark, tables_dir):
    row = J.cleansed_freshness(spark, tables_dir).first()
    assert row["status"] == "pass"
    assert abs(row["age_days"] - (J.CLEANSED_FRESHNESS_AT - J.CLEANSE_RUN.now).total_seconds() / 86400) < 1e-9
