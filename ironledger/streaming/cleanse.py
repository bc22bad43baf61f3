"""The cleanse as a stream over the ingest log.

Deletes need one complete snapshot, and a micro-batch of raw rows may mix
several, so the stream reads the ingest log, not the results. Each
micro-batch is only a wake-up: the batch function reads the whole stored
log and applies every event above the consumer's recorded progress, in
runs of at most ``max_events``. Taking the work from the log rather than
from the batch matters: log files may be listed out of order, and a batch
holding newer events must not move the mark past older ones still to come.
``foreachBatch`` may replay a batch after a failure; progress comes from the
process log, so a replay loads nothing twice and no state store is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ironledger.plans.cleanse import run_until_caught_up
from ironledger.plans.store import CleansedStore, Run

EVENTS_PER_RUN = 5


def start_cleanse_stream(log_stream: DataFrame, read_log: Callable[[], DataFrame],
                         store: CleansedStore, raw: DataFrame, run: Run, consumer: str,
                         checkpoint: str, max_events: int = EVENTS_PER_RUN,
                         available_now: bool = True) -> StreamingQuery:
    """``log_stream`` wakes the job up; ``read_log`` reads the whole stored log."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        run_until_caught_up(store, read_log(), raw, run, consumer, max_events)

    writer = log_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
