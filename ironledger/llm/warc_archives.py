"""WARC archives of web pages in which equal payloads are stored once."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironledger.llm.stages import Stages

SMALLEST_REVISIT = 1000
#: An archive holds so many records and about so many bytes at most, as it is read back as one value.
MOST_RECORDS, MOST_BYTES = 10_000, 1 << 29
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_LINE = "\r\n"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null; line breaks in a value would end the header."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\\r\\n]+", " "), F.lit(_LINE)), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html", smallest: int = SMALLEST_REVISIT) -> None:
    """Writes one WARC record per page to gzipped archives in the folder ``path``.

    Payloads are UTF-8, null as empty. Of pages with equal payloads of
    ``smallest`` bytes or more, the one with the largest id is stored as a
    response; the others become revisit records that name it and hold headers
    only. All smaller payloads are stored. Ids are unique; other columns are
    ignored.

    Payload digests and ids find the originals, and each page then meets its
    original by digest. Spark's own writer commits the files, so a lost task is
    simply written again; a record ends in two empty lines, which serve as its
    line separator."""
    stages = Stages(pages.sparkSession, "warc")
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    keyed = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), html.alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    originals = stages.put(keyed.where(F.col("size") >= smallest).groupBy("digest")
                           .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "originals")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("id"))
    reply = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=UTF-8{_LINE}"),
                     _line("Content-Length", F.col("size")), F.lit(_LINE))
    block = F.when(revisit, reply).otherwise(F.concat(reply, "html"))
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE}"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), "id", F.lit(">"))), _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{_ID}"), "original", F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), F.lit(f"Content-Type: application/http;msgtype=response{_LINE}"),
        _line("Content-Length", F.octet_length(block)), F.lit(_LINE), block)
    largest = pages.agg(F.max(F.octet_length(F.col(html_column).cast("string")))).first()[0] or 0
    records = max(1, min(MOST_RECORDS, MOST_BYTES // (largest + 1000)))
    (keyed.join(originals, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", _LINE * 2).option("compression", "gzip").option("maxRecordsPerFile", records).text(path))


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := lines.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _number(name: str | None) -> int | None:
    return int(name.strip("<>").removeprefix(_ID)) if name else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            held, size = [], 0
            with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as packed, io.BufferedReader(packed, 1 << 20) as file:
                while version := file.readline():
                    if not version.startswith(b"WARC/"):
                        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
                    about = _headers(file)
                    block = io.BytesIO(file.read(int(about["content-length"])))
                    file.read(4)
                    block.readline()
                    reply = _headers(block)
                    payload = block.read() if about["warc-type"] == "response" else None
                    held.append((_number(about["warc-record-id"]), about["warc-type"], about.get("warc-target-uri"),
                                 _number(about.get("warc-refers-to")), about["warc-payload-digest"].removeprefix("sha1:"),
                                 int(reply["content-length"]), payload))
                    size += len(payload or b"")
                    if size > 4 << 20:
                        yield _batch(held, schema)
                        held, size = [], 0
            if held:
                yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Reads the records of all archives in a folder.

    Returns (id, record_type, url, refers_to, payload_digest, payload_bytes,
    payload). Digest and size are those that the headers state, for a revisit
    those of the payload it refers to; its own ``payload`` is null."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
            .mapInArrow(_records, "id long, record_type string, url string, refers_to long, payload_digest string, "
                                  "payload_bytes long, payload binary"))
