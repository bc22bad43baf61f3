"""Messages to people or other systems, each sent once."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.plans.shared_files import SharedFolder

#: Takes messages with a ``key`` each and delivers them, on the executors if there are many.
Sink = Callable[[DataFrame], None]


def folder_sink(path: str) -> Sink:
    """A sink that appends messages to a Parquet folder, as an archive or for a relay to pick up."""
    return lambda messages: messages.write.mode("append").parquet(path)


class Outbox:
    """Remembers under ``root`` which messages have been sent.

    Messages are stored before they are sent, in batches, and a batch is marked
    once the sink has taken it. If the sink fails, or the run is killed, the next
    ``post`` sends the same batch again. Only then can a message arrive twice, with
    the same key, so a sink that must not repeat it can tell. One run at a time may post."""

    def __init__(self, spark: SparkSession, root: str, sink: Sink):
        self.spark = spark
        self.sink = sink
        self._batches = os.path.join(root, "batches")
        self._stored, self._sent = (SharedFolder(spark, os.path.join(root, name)) for name in ("stored", "sent"))

    def _batch(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self._batches, name))

    def post(self, messages: DataFrame) -> None:
        """Sends those of ``messages`` whose ``key`` was never posted, each key once."""
        self.flush()
        fresh = messages.withColumn("key", F.col("key").cast("string")).dropDuplicates(["key"])
        before = self._stored.names()
        if before:
            known = self.spark.read.schema("key string").parquet(*(os.path.join(self._batches, name) for name in before))
            fresh = fresh.join(known, "key", "left_anti")
        name = f"{len(before):08d}-{uuid.uuid4().hex[:12]}"
        fresh.write.parquet(os.path.join(self._batches, name))
        self._stored.create(name)
        self.flush()

    def flush(self) -> None:
        """Sends the stored batches that no sink has taken yet, in order."""
        sent = set(self._sent.names())
        for name in self._stored.names():
            if name not in sent:
                batch = self._batch(name)
                if not batch.isEmpty():
                    self.sink(batch)
                self._sent.create(name)
