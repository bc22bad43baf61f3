"""Distributed CSV record assembly and validation agree with a plain csv-module reading."""

from __future__ import annotations

import pandas as pd
import pytest

from ironledger import schema as S
from ironledger.jobs import landed_reports as J
from ironledger.sources.csv_records import parsed_headers, parsed_records
from tests import brute_csv as B


def _key(row):
    return tuple(str(x) for x in row)


@pytest.fixture(scope="module", params=["tables_dir", "odd_tables_dir"])
def case(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    pdf = pd.read_parquet(f"{tables_dir}/landed_lines.parquet")
    per_file = {p: B.records(lines) for p, lines in B.files(pdf).items()}
    return tables_dir, per_file


def test_header_check(spark, case):
    tables_dir, per_file = case
    got = {r[0]: (r[1], r[2]) for r in J.header_check(spark, tables_dir).collect()}
    want = {p: (recs[0][2] == S.SOURCE_HEADER, len(recs[0][2])) for p, recs in per_file.items()}
    assert got == want


def test_headers_over_several_lines(spark):
    # Invented files: a quoted name with a line break, an unclosed quote, a later first index.
    rows = [("a", 0, 'x,"y'), ("a", 1, 'z",w'), ("a", 2, "1,2,3"), ("b", 0, 'x,"y'), ("b", 1, "1,2"), ("c", 5, "x,y"), ("c", 5, "x,y"), ("c", 6, "1,2")]
    lines = spark.createDataFrame(rows, "file_path string, line_index long, line string")
    headers = parsed_headers(lines)
    assert {r["file_path"]: r["fields"] for r in headers.collect()} == {
        r["file_path"]: r["fields"] for r in parsed_records(lines).where("record_number = 1").collect()}
    assert {r["file_path"]: r["field_count"] for r in headers.collect()} == {"a": 3, "b": 2, "c": 2}


def test_record_line_numbers(spark, case):
    tables_dir, per_file = case
    got = sorted(tuple(r) for r in J.record_line_numbers(spark, tables_dir).collect())
    want = sorted((p, i + 1, first, n) for p, recs in per_file.items()
                  for i, (first, n, _) in enumerate(recs) if i > 0)
    assert got == want


def test_fields_match_csv_module(spark, case):
    tables_dir, per_file = case
    got = {(r["file_path"], r["record_number"]): list(r["fields"])
           for r in parsed_records(J.landed_lines(spark, tables_dir)).collect()}
    want = {(p, i + 1): f for p, recs in per_file.items() for i, (_, _, f) in enumerate(recs)}
    assert got == want


def test_validation(spark, case):
    tables_dir, per_file = case
    want_records, want_errors = [], []
    for p, recs in per_file.items():
        if recs[0][2] != S.SOURCE_HEADER:
            continue
        for i, (_, _, f) in enumerate(recs[1:], start=2):
            if len(f) != 42:
                want_records.append((p, i, False, 1))
                want_errors.append((p, i, None, "field_count", str(len(f))))
            else:
                errs = B.check(f)
                want_records.append((p, i, not errs, len(errs)))
                want_errors += [(p, i, *e) for e in errs]
    got_records = sorted(tuple(r) for r in J.validate_records(spark, tables_dir).collect())
    assert got_records == sorted(want_records)
    got_errors = sorted((tuple(r) for r in J.validation_error_report(spark, tables_dir).collect()), key=_key)
    assert got_errors == sorted(want_errors, key=_key)
    by_rule = {}
    for p, _, field, rule, _ in want_errors:
        n, files = by_rule.get((field, rule), (0, set()))
        by_rule[(field, rule)] = (n + 1, files | {p})
    got_by_rule = {(r[0], r[1]): (r[2], r[3]) for r in J.validation_errors_by_rule(spark, tables_dir).collect()}
    assert got_by_rule == {k: (n, len(files)) for k, (n, files) in by_rule.items()}
    summary = J.validation_summary(spark, tables_dir).first()
    accepted = sum(1 for recs in per_file.values() if recs[0][2] == S.SOURCE_HEADER)
    assert summary["files_accepted"] == accepted
    assert summary["files_rejected"] == len(per_file) - accepted
    assert summary["valid_records"] == sum(1 for r in want_records if r[2])
    assert summary["invalid_records"] == sum(1 for r in want_records if not r[2])


def test_snapshot_scan(spark, case):
    tables_dir, per_file = case
    recs = per_file.get(J.SCANNED_FILE)
    if recs is None:
        pytest.skip("scanned file not in this table")
    header = recs[0][2]
    want = []
    for _, _, f in recs[1:]:
        row = dict(zip(header, f))
        want.append(tuple((row.get(h) or None) for h in S.SOURCE_HEADER))
    got = [tuple(r) for r in J.snapshot_scan(spark, tables_dir).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_chunked_assembly_matches_unchunked(spark, tables_dir):
    lines = J.landed_lines(spark, tables_dir)
    small = {(r[0], r[1]): r[2] for r in parsed_records(lines, chunk_lines=7)
             .select("file_path", "record_number", "text").collect()}
    whole = {(r[0], r[1]): r[2] for r in parsed_records(lines, chunk_lines=10**9)
             .select("file_path", "record_number", "text").collect()}
    assert small == whole
