"""Archive ingest and storage notices, checked against plain-Python readings."""

from __future__ import annotations

import hashlib
import io
import json
import zipfile

import pandas as pd
import pytest

from ironledger.jobs import ingest_reports as J
from ironledger.sources import archives as A
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["tables_dir", "odd_tables_dir"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    arch = pd.read_parquet(f"{tables_dir}/source_archives.parquet")
    log = pd.read_parquet(f"{tables_dir}/ingest_log.parquet")
    info = {}
    for path, content in zip(arch["path"], arch["content"]):
        content = bytes(content)
        member = None
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                names = [i.filename for i in zf.infolist()]
                member = next((n for n in names if n.endswith(".csv")), None)
                data = zf.read(member) if member else None
        except zipfile.BadZipFile:
            data = None
        info[path] = (hashlib.md5(content).hexdigest(), len(content), member, data)
    return tables_dir, info, log


def expected_status(info, log):
    known = set(log.loc[log["event_producer"] == "results_ingest", "file_md5_hash"])
    out, ingested_md5 = {}, set()
    for path in sorted(info):
        md5, _, member, _ = info[path]
        if md5 in known or md5 in ingested_md5:
            out[path] = "seen"
        elif member is None:
            out[path] = "no_csv"
        else:
            out[path] = "ingested"
            ingested_md5.add(md5)
    return out


def test_fingerprints(spark, case):
    tables_dir, info, _ = case
    got = {r[0]: (r[1], r[2]) for r in J.archive_fingerprints(spark, tables_dir).collect()}
    assert got == {p: (v[0], v[1]) for p, v in info.items()}


def test_csv_extract(spark, case):
    tables_dir, info, _ = case
    got = sorted(tuple(r) for r in J.archive_csv_extract(spark, tables_dir).collect())
    want = []
    for path, (_, _, member, data) in info.items():
        if member is None:
            continue
        pieces = data.decode("utf-8").split("\n")
        if pieces and pieces[-1] == "":
            pieces.pop()
        want += [(path, member, i, line) for i, line in enumerate(pieces)]
    assert got == sorted(want)
    errors = {r[0] for r in J.archives_without_csv(spark, tables_dir).collect()}
    assert errors == {p for p, v in info.items() if v[2] is None}


def test_landing_keys(spark, case):
    tables_dir, info, _ = case
    got = {r[0]: (r[1], r[2]) for r in J.landing_keys(spark, tables_dir).collect()}
    want = {p: (v[2], "meet_results/year=2024/month=07/day=01/" + v[2].rsplit("/", 1)[-1])
            for p, v in info.items() if v[2] is not None}
    assert got == want


def test_archive_seen(spark, case, request):
    tables_dir, info, log = case
    got = {r[0]: (r[1], r[2], r[3]) for r in J.archive_seen(spark, tables_dir).collect()}
    by_ingest = set(log.loc[log["event_producer"] == "results_ingest", "file_md5_hash"])
    anyone = set(log["file_md5_hash"])
    assert got == {p: (v[0], v[0] in by_ingest, v[0] in anyone) for p, v in info.items()}


def test_ingest_lands_bytes_and_logs_events(spark, case):
    tables_dir, info, log = case
    work, table, outcome = J._ingest_once(spark, tables_dir, "ingest-test")
    rows = {r["path"]: r.asDict() for r in outcome.collect()}
    status = expected_status(info, log)
    assert {p: r["status"] for p, r in rows.items()} == status
    base = int(log["event_id"].max())
    ingested = sorted(p for p, s in status.items() if s == "ingested")
    for i, path in enumerate(ingested, start=1):
        assert rows[path]["event_id"] == base + i
        assert rows[path]["member"] == info[path][2]
    for path, s in status.items():
        if s != "ingested":
            assert rows[path]["member"] is None and rows[path]["event_id"] is None
    events = table.read().where(f"event_id > {base}").orderBy("event_id").collect()
    assert [e["event_id"] for e in events] == list(range(base + 1, base + 1 + len(ingested)))
    for e, path in zip(events, ingested):
        payload = json.loads(e["payload"])
        assert list(payload) == ["ingest_ts", "event_producer", "event_type", "source_system",
                                 "file_md5_hash", "s3_location"]
        assert payload["ingest_ts"] == "2024-07-01 18:00:00.000000"
        assert "/meet_results/year=2024/month=07/day=01/" in payload["s3_location"]
        landed = payload["s3_location"].replace("file:", "", 1) if payload["s3_location"].startswith("file:") \
            else payload["s3_location"]
        with open(landed, "rb") as fh:
            assert fh.read() == info[path][3]
        assert e["file_md5_hash"] == info[path][0]


def test_second_run_lands_and_logs_nothing(spark, case):
    tables_dir, info, log = case
    got = {r[0]: r[1] for r in J.reingest_inbox(spark, tables_dir).collect()}
    first = expected_status(info, log)
    assert got == {p: ("no_csv" if s == "no_csv" else "seen") for p, s in first.items()}


def test_ingest_summary(spark, case):
    tables_dir, info, log = case
    row = J.ingest_summary(spark, tables_dir).first().asDict()
    status = list(expected_status(info, log).values())
    assert row["archives"] == len(status)
    assert row["ingested"] == status.count("ingested")
    assert row["seen"] == status.count("seen")
    assert row["no_csv"] == status.count("no_csv")
    assert row["status"] == ("FAILURE" if row["no_csv"] else "SUCCESS" if row["ingested"] else "NO NEW DATA")


def test_next_ingest_events(spark, case):
    tables_dir, info, log = case
    status = expected_status(info, log)
    got = J.next_ingest_events(spark, tables_dir).orderBy("event_id").collect()
    ingested = sorted(p for p, s in status.items() if s == "ingested")
    assert [r["path"] for r in got] == ingested
    assert [r["event_id"] for r in got] == list(range(int(log["event_id"].max()) + 1,
                                                      int(log["event_id"].max()) + 1 + len(ingested)))
    for r in got:
        with open(json.loads(r["payload"])["s3_location"].removeprefix("file:"), "rb") as landed:
            assert landed.read() == info[r["path"]][3]


def test_lines_that_are_not_utf8_are_null(spark):
    # An invented archive with a deliberately broken second line.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("x.csv", b"caf\xc3\xa9\ncaf\xe9\nend")
    archives = spark.createDataFrame([("x.zip", bytearray(buf.getvalue()))], "path string, content binary")
    assert [r["line"] for r in A.extract_lines(archives).orderBy("line_index").collect()] == ["café", None, "end"]


def test_arrival_notifications(spark, duck, tables_dir):
    assert_same(J.arrival_notifications(spark, tables_dir), duck, J.ARRIVAL_NOTIFICATIONS_SQL)


def test_arrival_notifications_odd(spark, odd_duck, odd_tables_dir):
    assert_same(J.arrival_notifications(spark, odd_tables_dir), odd_duck, J.ARRIVAL_NOTIFICATIONS_SQL)


def test_first_member_rules(tmp_path):
    # Invented archives holding placeholder members.
    def archive(names):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for n in names:
                zf.writestr(zipfile.ZipInfo(n, date_time=(2024, 1, 1, 0, 0, 0)), b"x\n")
        return buf.getvalue()

    assert A.first_csv_member_name(archive(["d/README.txt", "d/a.csv"])) == "d/a.csv"
    assert A.first_csv_member_name(archive(["b.csv", "a.csv"])) == "b.csv"
    assert A.first_csv_member_name(archive(["A.CSV"])) is None
    assert A.first_csv_member_name(archive(["README.txt"])) is None
    assert A.first_csv_member_name(b"not a zip") is None


def test_inbox_listing_reads_zip_files(spark, tmp_path):
    # Invented archives written to a scratch inbox.
    for name, members in [("a.zip", {"d/x.csv": b"h\n1\n"}), ("b.zip", {"notes.md": b"n"})]:
        with zipfile.ZipFile(tmp_path / name, "w") as zf:
            for member, data in members.items():
                zf.writestr(zipfile.ZipInfo(member, date_time=(2024, 1, 1, 0, 0, 0)), data)
    (tmp_path / "ignored.txt").write_text("not an archive")
    inbox = A.read_inbox(spark, str(tmp_path))
    assert set(inbox.columns) >= {"path", "modification_time", "length", "content"}
    members = {r["path"].rsplit("/", 1)[-1]: r["member"] for r in A.with_member(inbox).collect()}
    assert members == {"a.zip": "d/x.csv", "b.zip": None}
    lines = sorted((r["line_index"], r["line"]) for r in A.extract_lines(inbox).collect())
    assert lines == [(0, "h"), (1, "1")]
