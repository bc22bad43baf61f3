"""Property: records assembled from lines equal the csv module's reading,
for any well-formed CSV text and any chunk size."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ironledger.sources.csv_records import parsed_records

# Invented field text: letters, separators, quotes, line breaks and an accent.
FIELD = st.text(alphabet=['a', 'b', ' ', ',', '"', '\n', 'é'], max_size=6)
ROWS = st.lists(st.lists(FIELD, min_size=1, max_size=4), min_size=1, max_size=8)


def as_lines(rows):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerows(rows)
    pieces = buf.getvalue().split("\n")
    if pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(min_value=1, max_value=5))
def test_assembly_matches_csv_module(spark, rows, chunk):
    lines = as_lines(rows)
    df = spark.createDataFrame([("f", i * 3, line) for i, line in enumerate(lines)],
                               "file_path string, line_index bigint, line string")
    got = [list(r["fields"]) for r in parsed_records(df, chunk_lines=chunk).orderBy("record_number").collect()]
    want = list(csv.reader(io.StringIO("\n".join(lines), newline="")))
    assert got == want
