"""Where each landed file stands: announced, logged, landed, cleansed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger.functions.payload import payload_location
from ironledger.operators.notices import arrival_notifications


def file_audit(notices: DataFrame, ingest_log: DataFrame, raw: DataFrame, process_log: DataFrame,
               bucket: str, prefix: str, consumer: str) -> DataFrame:
    """One row per location that any notice, event or landed row names.

    ``cleansed`` says that events name the file and ``consumer`` has processed them all."""
    done = (process_log.where(F.col("event_consumer") == consumer).select("event_id").distinct()
            .withColumn("done", F.lit(1)))
    found = [
        arrival_notifications(notices, bucket, prefix).select(
            F.concat(F.lit("s3://"), "bucket", F.lit("/"), "object_key").alias("location"), F.lit(1).alias("notices")),
        ingest_log.select("event_id", payload_location("payload").alias("location")).join(done, "event_id", "left")
        .select("location", F.lit(1).alias("events"), "done"),
        raw.select(F.col("source_file").alias("location"), F.lit(1).alias("landed_rows")),
    ]
    total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("notices", "events", "landed_rows", "done")}
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
            .where("location is not null").groupBy("location")
            .agg(*[total[c].alias(c) for c in ("notices", "events", "landed_rows")],
                 ((total["events"] > 0) & (total["events"] == total["done"])).alias("cleansed")))
