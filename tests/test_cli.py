"""The command line runs reports and jobs in the current session."""

from __future__ import annotations

import io
import json
import os
from contextlib import redirect_stdout

from ironledger.__main__ import main
from ironledger.session import new_work_dir


def test_report_writes_parquet(spark, small_tables_dir):
    out = os.path.join(new_work_dir(spark, "cli"), "flags")
    assert main(["report", "soft_delete_flags", "--tables", small_tables_dir, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["row_hash", "is_deleted"]


def test_cleanse_prints_a_summary(spark, small_tables_dir):
    store = new_work_dir(spark, "cli-store")
    buf = io.StringIO()
    with redirect_stdout(buf):
        main(["cleanse", "--tables", small_tables_dir, "--store", store, "--max-events", "5"])
    summary = json.loads(buf.getvalue().strip().splitlines()[-1])
    assert summary["status"] == "SUCCESS" and summary["events_processed"] > 0


def test_ingest_and_validate_commands(spark, small_tables_dir, tmp_path):
    import zipfile

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Invented archive: one CSV member with a header and one record.
    with zipfile.ZipFile(inbox / "a.zip", "w") as zf:
        zf.writestr(zipfile.ZipInfo("d/results.csv", date_time=(2024, 1, 1, 0, 0, 0)), b"Name\nX\n")
    work = new_work_dir(spark, "cli-ingest")
    buf = io.StringIO()
    with redirect_stdout(buf):
        main(["ingest", "--inbox", str(inbox), "--log", os.path.join(work, "log"),
              "--landing", os.path.join(work, "landing"), "--work", os.path.join(work, "runs")])
    summary = json.loads(buf.getvalue().strip().splitlines()[-1])
    assert summary["ingested"] == 1 and summary["status"] == "SUCCESS"
    assert spark.read.parquet(os.path.join(work, "log")).count() == 1

    out = os.path.join(new_work_dir(spark, "cli-validate"), "validation")
    main(["validate", "--tables", small_tables_dir, "--out", out])
    assert spark.read.parquet(os.path.join(out, "verdicts")).count() > 0
    assert "rule" in spark.read.parquet(os.path.join(out, "errors")).columns
