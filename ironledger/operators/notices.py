"""Storage notices: pick the ones announcing a new landed results file.

A notice body is JSON (version, id, detail-type, source, account, time,
region, resources, detail.bucket.name, detail.object.key/size/etag,
request-id). Bodies that do not parse are dropped; the bus may deliver a
notice more than once, as identical copies sharing ``notice_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOTICE_SCHEMA = (
    "struct<version:string, id:string, `detail-type`:string, source:string, account:string, "
    "time:string, region:string, resources:array<string>, "
    "detail:struct<bucket:struct<name:string>, object:struct<key:string, size:bigint, etag:string>>, "
    "`request-id`:string>")

CREATED = "Object Created"
STORAGE_SOURCE = "aws.s3"


def parsed(notices: DataFrame) -> DataFrame:
    """notice_id, received_at and the body's fields; NULL fields when the
    body is not JSON."""
    body = F.from_json(F.col("body"), NOTICE_SCHEMA, {"mode": "PERMISSIVE"})
    return notices.select(
        "notice_id", "received_at",
        body["detail-type"].alias("detail_type"),
        body["source"].alias("source"),
        body["time"].alias("event_time"),
        body["detail"]["bucket"]["name"].alias("bucket"),
        body["detail"]["object"]["key"].alias("object_key"))


def arrival_filter(bucket: str, prefix: str) -> Column:
    """'Object Created' notices of the storage service for ``bucket`` whose
    key starts with ``prefix`` (plain, case-sensitive prefix)."""
    return ((F.col("detail_type") == F.lit(CREATED))
            & (F.col("source") == F.lit(STORAGE_SOURCE))
            & (F.col("bucket") == F.lit(bucket))
            & F.col("object_key").startswith(prefix))


def message(bucket: Column, key: Column, time: Column) -> Column:
    return F.concat(F.lit("New file uploaded to bucket "), bucket, F.lit(" with key "), key,
                    F.lit(" at "), time)


def arrivals(notices: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """notice_id, event_time, bucket, object_key, message; matching notices
    only (before de-duplication)."""
    return (parsed(notices).where(arrival_filter(bucket, prefix))
            .select("notice_id", "event_time", "bucket", "object_key",
                    message(F.col("bucket"), F.col("object_key"), F.col("event_time")).alias("message")))


def arrival_notifications(notices: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """One notification line per distinct notice id. Copies are identical, so
    any one is kept; the aggregation combines map-side."""
    return (arrivals(notices, bucket, prefix).groupBy("notice_id")
            .agg(*[F.max(c).alias(c) for c in ("event_time", "bucket", "object_key", "message")]))
