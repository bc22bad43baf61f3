"""Input that breaks the rules of its format gives defined results. All of it is made up for the tests."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions.timefmt import parse_ts
from ironledger.operators import profile as P
from ironledger.operators.landed_files import error_report, file_verdicts, snapshot_table
from ironledger.sources.csv_records import split_fields


def landed(spark, lines):
    return spark.createDataFrame([("f.csv", n, line) for n, line in enumerate([",".join(S.SOURCE_HEADER), *lines])],
                                 "file_path string, line_index bigint, line string")


def record(**values):
    return ",".join(values.get(h, {"Sex": "M", "Event": "SBD", "Equipment": "Raw", "Place": "1", "Date": "2020-02-01", "Sanctioned": "Yes"}.get(h, ""))
                    for h in S.SOURCE_HEADER)


def test_fields_split_as_the_csv_module_does(spark):
    texts = ["a,b", ",", "", '"a,b",c', '"a ""x"" b",,', 'x,"",y', '"1\n2",3', '"a"', ',"b"']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", split_fields(F.col("t")).alias("f")).collect()
    for row in rows:
        assert row.f == (next(csv.reader(io.StringIO(row.t))) if row.t else [""])


def test_unclosed_quote_before_many_records(spark):
    lines = landed(spark, [record(), '"open' + record(), *[record(Name='"a, b"')] * 50_000])
    verdict = file_verdicts(lines).first()
    assert verdict.header_ok and verdict.records == 2 and verdict.invalid_records >= 1


def test_short_record_in_a_snapshot(spark):
    rows = snapshot_table(landed(spark, ["Ann,F", record(Name="Bo")]), "f.csv").collect()
    assert {(r.Name, r.Sex, r.Sanctioned) for r in rows} == {("Ann", "F", None), ("Bo", "M", "Yes")}


def test_no_number_and_negative_number_break_different_rules(spark):
    lines = landed(spark, [record(TotalKg="397.5.5"), record(TotalKg="-1")])
    found = {r.value: r.rule for r in error_report(lines).where("field = 'TotalKg'").collect()}
    assert found == {"397.5.5": "float", "-1": "non_negative"}


def test_columns_of_one_label_are_not_mixed_up(spark):
    df = spark.createDataFrame([("a", 1, 10)], "grp string, total_kg int, `total kg` int")
    assert P.profile_column(df, "grp", "Sum", "total kg").first()[1] == 10
    with pytest.raises(ValueError, match="more than one"):
        P.profile(df, "Grp", "Sum", "Total Kg")


def test_event_time_does_not_depend_on_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00.000001",), ("no time",)], "t string")
        assert [r[0] for r in df.select(parse_ts(F.col("t")).cast("string")).collect()] == ["2024-03-10 02:30:00.000001", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_daily_load_equals_the_archives(spark, tables_dir):
    from hashlib import md5, sha256

    from ironledger.jobs.ingest_reports import PRODUCER, inbox_to_cleansed, ingest_log, source_archives

    log = ingest_log(spark, tables_dir).collect()
    seen = {r.file_md5_hash for r in log if r.event_producer == PRODUCER}
    event, want, last = max(r.event_id for r in log), {}, set()
    for row in sorted(source_archives(spark, tables_dir).collect(), key=lambda r: r.path):
        archive = zipfile.ZipFile(io.BytesIO(bytes(row.content)))
        member = next((n for n in archive.namelist() if n.endswith(".csv")), None)
        name = md5(bytes(row.content)).hexdigest()
        if name in seen or member is None:
            continue
        seen.add(name)
        event += 1
        records = list(csv.reader(io.StringIO(archive.read(member).decode(), newline="")))[1:]
        last = {sha256(":".join(r).encode()).hexdigest() for r in records}
        for key in last:
            want.setdefault(key, (event, row.path))
    got = {r.row_hash: (r.event_id, r.path, r.is_deleted) for r in inbox_to_cleansed(spark, tables_dir).collect()}
    assert got == {k: (*v, k not in last) for k, v in want.items()} and got
