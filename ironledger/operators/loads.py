"""What the event-driven cleanse loads, derived without running it.

Events are ingest-log rows in id order; an event's file is the string at
payload key ``s3_location``. Loading events in order into an empty table
appends each content the first time a file holds it and flags what the
newest file lacks. These operators compute the same facts set-wise:

  * the log is folded into one row per logged file (its events, first and
    last event, whether it is the newest file): a log-sized table that the
    planner broadcasts after measuring it;
  * raw rows of those files are joined to it and aggregated once per
    ``row_hash`` (partial aggregation first, so copies combine map-side);
    the set of events holding a hash is bounded by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.operators.events import event_files, ntz
from ironledger.operators.snapshots import hashed


def file_events(ingest_log: DataFrame) -> DataFrame:
    """Events that name a file: event_id, file, prev_event_id (the previous
    event with a file), is_last (the highest such event).

    The ingest log gains one row per landing, so the ordering windows run
    on a log-sized table."""
    order = Window.orderBy("event_id")
    return (event_files(ingest_log).where(F.col("file").isNotNull())
            .withColumn("prev_event_id", F.lag("event_id").over(order))
            .withColumn("is_last", F.col("event_id") == F.max("event_id").over(Window.partitionBy())))


def logged_files(events: DataFrame) -> DataFrame:
    """One row per logged file: source_file, first_event, last_event,
    event_ids (ascending), holds_last, plus any boolean flag columns of
    ``events`` other than those, or'ed per file."""
    flags = [c for c, t in events.dtypes if t == "boolean" and c != "is_last"]
    return (events.groupBy(F.col("file").alias("source_file"))
            .agg(F.min("event_id").alias("first_event"), F.max("event_id").alias("last_event"),
                 F.array_sort(F.collect_list("event_id")).alias("event_ids"),
                 F.max("is_last").alias("holds_last"),
                 *[F.max(c).alias(c) for c in flags]))


def hash_events(raw: DataFrame, files: DataFrame, with_events: bool = False) -> DataFrame:
    """Per hash over the logged files: first_event_id, last_event_id,
    files_present, is_live and, with ``with_events``, the ascending
    ``event_ids`` whose file holds it. ``files`` has a row per file and is
    broadcast, so no task gets all rows of a file."""
    rows = hashed(raw).join(F.broadcast(files), "source_file")
    aggs = [F.min("first_event").alias("first_event_id"),
            F.max("last_event").alias("last_event_id"),
            F.size(F.collect_set("source_file")).alias("files_present"),
            F.max("holds_last").alias("is_live")]
    if with_events:
        aggs.append(F.array_sort(F.array_distinct(F.flatten(F.collect_set("event_ids"))))
                    .alias("event_ids"))
    return rows.groupBy("row_hash").agg(*aggs)


def first_events(ingest_log: DataFrame, raw: DataFrame) -> DataFrame:
    """row_hash, first_event_id, last_event_id, files_present, is_live."""
    return hash_events(raw, logged_files(file_events(ingest_log)))


def file_stats(ingest_log: DataFrame, raw: DataFrame) -> DataFrame:
    """event_id, source_file, prev_event_id, source_rows for every event with
    a file (0 when the file has no rows). Row counts per file combine
    map-side to one row per file and task."""
    events = file_events(ingest_log)
    counts = (raw.join(F.broadcast(events.select(F.col("file").alias("source_file")).distinct()),
                       "source_file", "left_semi")
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("source_rows")))
    return (events.join(counts, events["file"] == counts["source_file"], "left")
            .select("event_id", F.col("file").alias("source_file"), "prev_event_id",
                    F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows")))


def load_counts(ingest_log: DataFrame, raw: DataFrame) -> DataFrame:
    """event_id, source_rows, rows_to_load for every event with a file."""
    news = (first_events(ingest_log, raw).groupBy("first_event_id")
            .agg(F.count(F.lit(1)).alias("rows_to_load")))
    return (file_stats(ingest_log, raw)
            .join(news, F.col("event_id") == F.col("first_event_id"), "left")
            .select(F.col("event_id").cast("bigint"), "source_rows",
                    F.coalesce("rows_to_load", F.lit(0)).cast("bigint").alias("rows_to_load")))


def snapshot_changes(ingest_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per event with a file: source, distinct, new, deleted and revived rows
    against everything loaded before.

    Each hash's ascending event list is exploded with its position: the
    first position is new; a later one is revived when the previous holder
    is not the previous event with a file. deleted = (hashes seen before) -
    (this file's hashes seen before), with "seen before" a running sum of new
    rows over the log-sized event table."""
    events = file_events(ingest_log)
    per_hash = hash_events(raw, logged_files(events), with_events=True)
    held = per_hash.select(F.posexplode("event_ids").alias("pos", "event_id"), "event_ids")
    held = held.withColumn("holder_before",
                           F.when(F.col("pos") > 0, F.element_at("event_ids", F.col("pos"))))
    marked = (held.join(F.broadcast(events.select("event_id", "prev_event_id")), "event_id")
              .groupBy("event_id")
              .agg(F.count(F.lit(1)).alias("distinct_rows"),
                   F.count_if(F.col("pos") == 0).alias("new_rows"),
                   F.count_if((F.col("pos") > 0)
                              & (F.col("prev_event_id").isNull()
                                 | (F.col("holder_before") != F.col("prev_event_id"))))
                   .alias("revived_rows")))
    stats = (file_stats(ingest_log, raw).join(marked, "event_id", "left")
             .fillna(0, ["distinct_rows", "new_rows", "revived_rows"]))
    seen_before = F.coalesce(
        F.sum("new_rows").over(Window.orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    return stats.select(
        F.col("event_id").cast("bigint"), "source_file", "source_rows",
        F.col("distinct_rows").cast("bigint"),
        F.col("new_rows").cast("bigint"),
        (seen_before - (F.col("distinct_rows") - F.col("new_rows"))).cast("bigint").alias("deleted_rows"),
        F.col("revived_rows").cast("bigint"),
    )


def live_as_of(ingest_log: DataFrame, raw: DataFrame, moment) -> DataFrame:
    """Hashes live at ``moment`` (held by the file of the highest event with
    a file and ``ingest_ts`` at or before it), with the first event holding each."""
    events = (file_events(ingest_log).join(ingest_log.select("event_id", "ingest_ts"), "event_id"))
    not_after = F.col("ingest_ts").cast("timestamp_ntz") <= ntz(moment)
    marked = events.withColumn(
        "is_as_of",
        F.col("event_id") == F.max(F.when(not_after, F.col("event_id"))).over(Window.partitionBy()))
    files = logged_files(marked.drop("ingest_ts"))
    return (hashed(raw).join(F.broadcast(files), "source_file")
            .groupBy("row_hash")
            .agg(F.min("first_event").alias("first_event_id"), F.max("is_as_of").alias("live"))
            .where("live")
            .select("row_hash", F.col("first_event_id").cast("bigint")))
