"""Arrival notifications from a stream of storage notices, exactly once.

The bus may deliver a notice twice, hours or days apart, so duplicates are
dropped by ``notice_id`` with keyed state that is never expired: no
watermark bounds how late a copy may come. State holds one key per notice;
for very long-running streams use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so it lives on disk.
The file sink commits each micro-batch once, so a restarted query neither
loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ironledger.operators.notices import arrivals


def arrival_stream(notices: DataFrame, bucket: str, prefix: str) -> DataFrame:
    """notice_id, event_time, bucket, object_key, message, once per notice id."""
    return arrivals(notices, bucket, prefix).dropDuplicates(["notice_id"])


def start_arrival_sink(notices: DataFrame, bucket: str, prefix: str, out_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (arrival_stream(notices, bucket, prefix).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start(out_path)
