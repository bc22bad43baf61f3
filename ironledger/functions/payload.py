"""Ingest-event payloads: JSON text with string keys.

The landed file of an event is the value at the top-level key
``s3_location`` when that value is a JSON string. Anything else (key missing,
JSON null, a number, an object, an array, or text that is not JSON) means the
event names no file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_LOCATION = "invalid"

PAYLOAD_KEYS = [
    "ingest_ts", "event_producer", "event_type", "source_system",
    "file_md5_hash", "s3_location",
]


def payload_string(payload: Column | str, key: str) -> Column:
    """The string at top-level ``key`` of a JSON text, else NULL.

    Parses into a VARIANT so the JSON type of the value is known: a nested
    object is not silently rendered as text the way ``get_json_object`` does.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    value = F.try_variant_get(F.try_parse_json(col), f"$.{key}", "variant")
    return F.when(
        F.schema_of_variant(value) == F.lit("STRING"),
        F.try_variant_get(value, "$", "string"),
    )


def payload_location(payload: Column | str) -> Column:
    """The event's landed file, or NULL when the payload names none."""
    return payload_string(payload, "s3_location")


def payload_location_or_invalid(payload: Column | str) -> Column:
    return F.coalesce(payload_location(payload), F.lit(INVALID_LOCATION))


def encode_payload(ingest_ts_text: Column, producer: Column, event_type: Column,
                   source_system: Column, md5: Column, location: Column) -> Column:
    """JSON object of the six payload keys, in their fixed order."""
    return F.to_json(F.struct(
        ingest_ts_text.alias("ingest_ts"),
        producer.alias("event_producer"),
        event_type.alias("event_type"),
        source_system.alias("source_system"),
        md5.alias("file_md5_hash"),
        location.alias("s3_location"),
    ))
