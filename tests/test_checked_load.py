"""CSV files on storage are read in splits and checked as Python's csv module reads them."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pytest

from ironledger import schema as S
from ironledger.jobs import ingest_reports
from tests import brute_csv


def by_reading_archives(archives):
    """Expected (path, line_number, errors, outcome), one archive after the other."""
    out, seen = [], set()
    for path, content in sorted(archives):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            member = next((n for n in zf.namelist() if n.endswith(".csv")), None)
            records = list(csv.reader(io.StringIO(zf.read(member).decode(), newline=""))) if member else []
        if not records or records[0] != S.SOURCE_HEADER:
            continue
        for number, fields in enumerate(records[1:], start=2):
            errors = 1 if len(fields) != 42 else len(brute_csv.check(fields))
            key = ":".join(fields)
            out.append((path, number, errors, "quarantined" if errors else "repeated" if key in seen else "loaded"))
            if not errors:
                seen.add(key)
    return out


@pytest.mark.parametrize("split_bytes", ["128m", "20k"])
def test_equal_to_the_csv_module(spark, small_tables_dir, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = ingest_reports.validated_inbox_load(spark, small_tables_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    archives = [(r.path, bytes(r.content)) for r in ingest_reports.source_archives(spark, small_tables_dir).collect()]
    assert sorted(map(tuple, found)) == by_reading_archives(archives)
