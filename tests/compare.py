"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math


def _norm(value, empty_is_null: bool, digits: int):
    if value is None:
        return "" if empty_is_null else None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat()
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), digits)
    if isinstance(value, bytes | bytearray):
        return bytes(value).hex()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows, empty_is_null=False, digits=6):
    out = [tuple(_norm(v, empty_is_null, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, duck_con, sql, empty_is_null=False, digits=6):
    """Same columns (by name, in order) and the same multiset of rows."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel = duck_con.sql(sql)
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    g = normalized(got, empty_is_null, digits)
    w = normalized(want, empty_is_null, digits)
    if g != w:
        gs, ws = set(g), set(w)
        missing = [r for r in w if r not in gs][:5]
        extra = [r for r in g if r not in ws][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs duckdb {len(w)}; "
            f"missing from spark {missing}; extra in spark {extra}")
