"""Event time text and date-partitioned landing keys (all times UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def format_ts(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss.ffffff' (six zero-padded fraction digits)."""
    return F.date_format(ts, TS_TEXT_FORMAT)


def parse_ts(text: Column) -> Column:
    """Timestamp text back to a zone-less timestamp; NULL when unparsable."""
    return text.try_cast("timestamp_ntz")


def landing_prefix(dataset: str, ts: Column) -> Column:
    """``<dataset>/year=YYYY/month=MM/day=DD`` of an ingest time."""
    return F.concat(
        F.lit(f"{dataset}/year="), F.date_format(ts, "yyyy"),
        F.lit("/month="), F.date_format(ts, "MM"),
        F.lit("/day="), F.date_format(ts, "dd"),
    )


def landing_key(dataset: str, ts: Column, member: Column) -> Column:
    """Landing key of an archive member: the date prefix plus the member's base name."""
    return F.concat(landing_prefix(dataset, ts), F.lit("/"), F.substring_index(member, "/", -1))
