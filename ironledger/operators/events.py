"""Ingest-log and process-log operators.

The ingest log records one event per landed file (or failed landing); a
consumer records in the process log which events it has handled. A
consumer's high-water mark (HWM) is the largest event id it recorded,
derived on read, so the process log can stay append-only.

Both logs grow by a few rows per day: they are small next to the results
data, and are joined to it through the adaptive planner, which broadcasts
them after checking their real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.functions.payload import payload_location, payload_location_or_invalid, payload_string
from ironledger.functions.timefmt import format_ts, parse_ts

NO_EVENT = -1


def ntz(value) -> F.Column:
    """A wall-clock UTC time (datetime or text) as a zone-less timestamp literal,
    independent of the session time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.to_timestamp_ntz(F.lit(text))


def event_files(ingest_log: DataFrame) -> DataFrame:
    """event_id, file: the landed file each event names (NULL when none)."""
    return ingest_log.select("event_id", payload_location("payload").alias("file"))


def payload_locations(ingest_log: DataFrame) -> DataFrame:
    return ingest_log.select("event_id", payload_location_or_invalid("payload").alias("filename"))


def invalid_events(ingest_log: DataFrame) -> DataFrame:
    """Events that name no landed file; a cleanse records them and loads nothing."""
    return (ingest_log.where(payload_location("payload").isNull())
            .select("event_id", "event_producer", "event_type"))


def event_lookup(ingest_log: DataFrame, event_id: int) -> DataFrame:
    """One event by id with its landed file, or no row."""
    return (ingest_log.where(F.col("event_id") == F.lit(event_id))
            .select("event_id", "ingest_ts", "event_producer", "file_md5_hash",
                    payload_location_or_invalid("payload").alias("filename"))
            .limit(1))


def latest_event_id(ingest_log: DataFrame) -> DataFrame:
    """One row: the largest event id, or -1 for an empty log."""
    return ingest_log.agg(
        F.coalesce(F.max("event_id"), F.lit(NO_EVENT)).cast("bigint").alias("latest_event_id"))


def consumer_marks(process_log: DataFrame, consumers: list[str] | None = None) -> DataFrame:
    """event_consumer, hwm for every consumer in the log plus ``consumers``.

    Stored ``current_event_hwm`` values are ignored: the mark is the largest
    recorded event id, -1 when the consumer recorded nothing."""
    recorded = process_log.groupBy("event_consumer").agg(F.max("event_id").alias("hwm"))
    if consumers:
        spark = process_log.sparkSession
        wanted = spark.createDataFrame([(c,) for c in consumers], "event_consumer string")
        recorded = wanted.join(recorded, "event_consumer", "full")
    return recorded.select(
        "event_consumer", F.coalesce("hwm", F.lit(NO_EVENT)).cast("bigint").alias("hwm"))


def with_current_hwm(process_log: DataFrame) -> DataFrame:
    """Every process-log row with ``current_event_hwm`` derived from its
    consumer's rows; the mark never falls as rows are appended."""
    marks = process_log.groupBy("event_consumer").agg(F.max("event_id").alias("_hwm"))
    return (process_log.drop("current_event_hwm")
            .join(marks, "event_consumer")
            .withColumnRenamed("_hwm", "current_event_hwm"))


def current_hwm_by_process(process_log: DataFrame) -> DataFrame:
    """One row per process id (rows repeated after a failed run collapse)."""
    distinct = (process_log.groupBy("process_id")
                .agg(F.max("event_consumer").alias("event_consumer"),
                     F.max("event_id").alias("event_id")))
    marks = process_log.groupBy("event_consumer").agg(F.max("event_id").alias("current_event_hwm"))
    return (distinct.join(marks, "event_consumer")
            .select("process_id", "event_consumer", F.col("event_id").cast("bigint"),
                    F.col("current_event_hwm").cast("bigint")))


def pending_events(ingest_log: DataFrame, process_log: DataFrame,
                   consumers: list[str] | None = None) -> DataFrame:
    """(event_consumer, event_id) for every logged event after the consumer's
    mark, up to the latest event; ids missing from the log are not listed.

    The marks table has one row per consumer; the range condition is a
    non-equi join against it, broadcast by the planner when its measured
    size allows."""
    marks = consumer_marks(process_log, consumers)
    events = ingest_log.select("event_id")
    return (events.join(marks, F.col("event_id") > F.col("hwm"))
            .select("event_consumer", F.col("event_id").cast("bigint")))


def process_id(consumer: str, event_id: F.Column) -> F.Column:
    return F.concat(F.lit(f"{consumer}_"), event_id.cast("string"))


def process_entries(events: DataFrame, consumer: str, run_id: str, process_ts) -> DataFrame:
    """Process-log rows recording ``events`` (a column event_id) as handled."""
    return events.select(
        process_id(consumer, F.col("event_id")).alias("process_id"),
        F.lit(consumer).alias("event_consumer"),
        F.col("event_id").cast("bigint").alias("event_id"),
        F.max("event_id").over(Window.partitionBy()).cast("bigint").alias("current_event_hwm"),
        ntz(process_ts).alias("process_ts"),
        F.lit(run_id).alias("process_detail"),
    )


def ingest_ts_roundtrip(ingest_log: DataFrame) -> DataFrame:
    """Each event's time as fixed six-digit text, checked against its payload's time."""
    payload_text = payload_string("payload", "ingest_ts")
    return ingest_log.select(
        "event_id",
        format_ts(F.col("ingest_ts")).alias("ingest_ts_text"),
        payload_text.alias("payload_ts_text"),
        F.when(payload_text.isNotNull(),
               F.coalesce(parse_ts(payload_text) == F.col("ingest_ts"), F.lit(False))
               ).alias("matches"),
    )


def freshness(df: DataFrame, by: str | None, ts_col: str, now, warn_days: float = 8,
              error_days: float = 15) -> DataFrame:
    """Staleness of the newest ``ts_col`` per ``by`` group (or overall).

    age_days = (now - newest) in days as a fraction; 'error' past
    ``error_days``, 'warn' past ``warn_days``, else 'pass'. An age equal to a
    limit is within it. A table with no time at all (empty) is an error."""
    grouped = df.groupBy(by) if by else df.groupBy()
    newest = grouped.agg(F.max(F.col(ts_col).cast("timestamp_ntz")).alias("last_loaded_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("last_loaded_at"), ntz(now))
    age = micros / 86_400_000_000.0
    return (newest
            .withColumn("age_days", age)
            .withColumn("status",
                        F.when(F.col("last_loaded_at").isNull(), "error")
                        .when(F.col("age_days") > error_days, "error")
                        .when(F.col("age_days") > warn_days, "warn")
                        .otherwise("pass")))


def consumer_lag(ingest_log: DataFrame, process_log: DataFrame,
                 consumers: list[str] | None = None) -> DataFrame:
    """Per consumer: its mark, the latest logged event, how many logged
    events are still pending and the ingest time of the oldest of them."""
    latest = ingest_log.agg(F.max("event_id").alias("m")).first()["m"]
    latest = NO_EVENT if latest is None else int(latest)
    marks = consumer_marks(process_log, consumers)
    events = ingest_log.select("event_id", "ingest_ts")
    pending = (marks.join(events, F.col("event_id") > F.col("hwm"), "left")
               .groupBy("event_consumer", "hwm")
               .agg(F.count("event_id").alias("pending_events"),
                    F.min("ingest_ts").alias("oldest_pending_ingest_ts")))
    return pending.select("event_consumer", "hwm",
                          F.lit(latest).cast("bigint").alias("latest_event_id"),
                          "pending_events", "oldest_pending_ingest_ts")
