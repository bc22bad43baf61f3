"""A series of snapshots built from orders: inserts, deletes, corrections and
revivals, and properties that hold after any series."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.jobs.cleanse_jobs import new_store
from ironledger.plans.cleanse import cleanse_snapshot
from ironledger.plans.store import Run
from ironledger.sources.tables import read_table


def as_results(orders, keep, status_x=None):
    """Orders as 42-column result rows: six order values in the first six
    columns, the rest NULL. ``keep`` and ``status_x`` are conditions on k."""
    k = F.col("o_orderkey")
    status = F.col("o_orderstatus")
    if status_x is not None:
        status = F.when(status_x(k), F.lit("X")).otherwise(status)
    values = [k.cast("string"), F.col("o_custkey").cast("string"), status,
              F.col("o_totalprice").cast("decimal(12,2)").cast("string"),
              F.col("o_orderdate").cast("date").cast("string"),
              F.when(k % 7 == 0, F.lit(None)).otherwise(F.col("o_orderpriority"))]
    cols = values + [F.lit(None).cast("string")] * (len(S.RAW_COLUMNS) - len(values))
    return orders.where(keep(k)).select(*[c.alias(n) for c, n in zip(cols, S.RAW_COLUMNS)])


def counts(store):
    c = store.cleansed()
    return c.count(), c.where(~F.col("is_deleted")).count(), c.where("is_deleted").count()


def test_three_loads(spark, tables_dir):
    orders = read_table(spark, tables_dir, "orders")
    s0 = as_results(orders, lambda k: k % 10 != 0)
    s0 = s0.unionByName(as_results(orders, lambda k: k % 50 == 4))
    s1 = as_results(orders, lambda k: k % 10 != 1, status_x=lambda k: k % 10 == 2)
    s2 = as_results(orders, lambda k: k % 10 != 3, status_x=lambda k: k % 10 == 2)
    store = new_store(spark, "series")
    run = Run("t", "t", "r0", datetime(2024, 1, 1))
    n = orders.count()
    assert cleanse_snapshot(store, s0, run) == n * 9 // 10
    assert counts(store) == (n * 9 // 10, n * 9 // 10, 0)
    added = cleanse_snapshot(store, s1, Run("t", "t", "r1", datetime(2024, 1, 2)))
    assert added == n * 2 // 10
    assert counts(store) == (n * 11 // 10, n * 9 // 10, n * 2 // 10)
    deleted_before = {r[0] for r in store.cleansed().where("is_deleted").select("row_hash").collect()}
    assert cleanse_snapshot(store, s2, Run("t", "t", "r2", datetime(2024, 1, 3))) == 0
    assert counts(store) == (n * 11 // 10, n * 9 // 10, n * 2 // 10)
    deleted_after = {r[0] for r in store.cleansed().where("is_deleted").select("row_hash").collect()}
    assert len(deleted_before - deleted_after) == n // 10  # revived
    # A replay of the last snapshot changes nothing.
    assert cleanse_snapshot(store, s2, Run("t", "t", "r3", datetime(2024, 1, 4))) == 0
    assert counts(store) == (n * 11 // 10, n * 9 // 10, n * 2 // 10)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sets(st.integers(0, 11), max_size=8), min_size=1, max_size=3))
def test_live_rows_equal_last_snapshot(spark, series):
    store = new_store(spark, "property")
    seen: set[int] = set()
    for i, keys in enumerate(series):
        # Invented rows: key k gives a row whose first column is "k".
        rows = [tuple([str(k)] + [None] * (len(S.RAW_COLUMNS) - 1)) for k in sorted(keys)]
        rows += rows[:1]  # a repeated row
        schema = ", ".join(f"{c} string" for c in S.RAW_COLUMNS)
        snap = spark.createDataFrame(rows, schema)
        cleanse_snapshot(store, snap, Run("p", "p", f"r{i}", datetime(2024, 1, 1 + i)))
        seen |= keys
    c = store.cleansed()
    live = {r[0] for r in c.where(~F.col("is_deleted")).select("name").collect()}
    assert live == {str(k) for k in series[-1]}
    hashes = [r[0] for r in c.select("row_hash").collect()]
    assert len(hashes) == len(set(hashes)) == len(seen)


def test_same_store_serves_another_snapshot_layout(spark, tables_dir):
    from ironledger.plans.store import CleansedStore
    from ironledger.schema import DatasetSpec
    from ironledger.session import new_work_dir

    spec = DatasetSpec(["orderkey", "custkey", "status", "totalprice", "orderdate", "priority"],
                       {"orderkey": "order_key", "custkey": "cust_key", "status": "status",
                        "totalprice": "total_price", "orderdate": "order_date", "priority": "priority"},
                       "orders_feed", "raw.orders")
    orders = read_table(spark, tables_dir, "orders")
    k = F.col("o_orderkey")

    def snapshot(keep, corrected):
        status = F.when(corrected(k), F.lit("X")).otherwise(F.col("o_orderstatus")) if corrected else \
            F.col("o_orderstatus")
        return orders.where(keep(k)).select(
            k.cast("string").alias("orderkey"), F.col("o_custkey").cast("string").alias("custkey"),
            status.alias("status"),
            F.col("o_totalprice").cast("decimal(12,2)").cast("string").alias("totalprice"),
            F.col("o_orderdate").cast("date").cast("string").alias("orderdate"),
            F.when(k % 7 == 0, F.lit(None)).otherwise(F.col("o_orderpriority")).alias("priority"))

    s0 = snapshot(lambda k: k % 10 != 0, None).unionByName(snapshot(lambda k: k % 50 == 4, None))
    s1 = snapshot(lambda k: k % 10 != 1, lambda k: k % 10 == 2)
    store = CleansedStore(spark, new_work_dir(spark, "orders-layout"), spec=spec)
    cleanse_snapshot(store, s0, Run("t", "t", "s0", datetime(2024, 1, 1)))
    cleanse_snapshot(store, s1, Run("t", "t", "s1", datetime(2024, 1, 2)))
    c = store.cleansed()
    assert c.columns[:6] == spec.cleansed_columns
    n = orders.count()
    assert c.count() == n * 11 // 10 and c.where("is_deleted").count() == n * 2 // 10
    if n == 15000:
        smallest = c.agg(F.min("row_hash")).first()[0]
        assert smallest == "000029870b333adfa41a0cc11988330066730bd1855db40376ac2205bbbf7cf2"
