"""Archive ingest as a stream over the inbox.

Each micro-batch of new archives runs the batch ingest against the stored
ingest log. Copies of an archive that arrive in later batches find their
fingerprint logged and are skipped, so each new fingerprint gets exactly
one event and one landed file however the stream is split. A replayed batch
finds its own events logged and does nothing; each attempt works in its own
run folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ironledger.plans.ingest import IngestLogTable, IngestRun, run_ingest


def start_ingest_stream(archives: DataFrame, log: IngestLogTable, landing_root: str,
                        run: IngestRun, work_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = os.path.join(work_dir, f"batch-{batch_id}-{uuid.uuid4().hex[:8]}")
        run_ingest(batch.sparkSession, batch, log, landing_root, run, attempt)

    writer = archives.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
