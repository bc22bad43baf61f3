"""A plain-Python reading of landed lines with the csv module, used as the
brute-force reading the distributed record assembly is checked against."""

from __future__ import annotations

import csv
import io
import re
from datetime import date

from ironledger import schema as S

NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
INT = re.compile(r"^[+-]?\d+$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def files(lines_pdf):
    out = {}
    dedup = lines_pdf.drop_duplicates(["file_path", "line_index"])
    for path, grp in dedup.sort_values(["file_path", "line_index"]).groupby("file_path"):
        out[path] = list(zip(grp["line_index"].tolist(), grp["line"].tolist()))
    return out


def records(numbered_lines):
    """[(first_line_index, physical_lines, fields)] of one file."""
    text = "\n".join(line for _, line in numbered_lines)
    reader = csv.reader(io.StringIO(text, newline=""), strict=False)
    out = []
    line_no = 0
    for fields in reader:
        consumed = reader.line_num
        first = numbered_lines[line_no][0]
        out.append((first, consumed - line_no, fields))
        line_no = consumed
    return out


def check(fields):
    """[(field, rule, value)] failing rules of one 42-field record."""
    v = dict(zip(S.SOURCE_HEADER, fields))
    errs = []
    for h in S.SOURCE_HEADER:
        x = v[h]
        if h in S.ENUM_FIELDS:
            codes, allow_empty = S.ENUM_FIELDS[h]
            if not (x in codes or (allow_empty and x == "")):
                errs.append((h, "enum", x))
        elif h in S.SIGNED_NUMBER_FIELDS:
            if not (x == "" or NUM.match(x)):
                errs.append((h, "float", x))
        elif h in S.NON_NEGATIVE_FIELDS:
            if x != "" and not NUM.match(x):
                errs.append((h, "float", x))
            elif x != "" and float(x.strip()) < 0:
                errs.append((h, "non_negative", x))
        elif h == "Place":
            if not (INT.match(x) or x in S.PLACE_CODES):
                errs.append((h, "int_or_code", x))
        elif h == "Date":
            ok = bool(DATE.match(x))
            if ok:
                try:
                    date.fromisoformat(x)
                except ValueError:
                    ok = False
            if not ok:
                errs.append((h, "date", x))
    return errs
