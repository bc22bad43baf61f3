"""Downloaded ZIP archives: fingerprints, first CSV member, unpacking and landing.

An archive listing has the columns of Spark's ``binaryFile`` source: path,
modification_time, length and content (the archive bytes). A ZIP cannot be
split, so work is parallel across archives; each archive is handled by one
task that streams its member out in bounded Arrow batches.

The member of an archive is the first entry name, in archive order, ending
in '.csv' (case-sensitive); an archive may have none.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

LINE_BATCH_ROWS = 8192
READ_BLOCK_BYTES = 4 << 20
CSV_SUFFIX = ".csv"


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """The archives under ``inbox`` as a binary-file listing."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(inbox)
            .withColumnRenamed("modificationTime", "modification_time"))


def first_csv_member_name(content: bytes | None) -> str | None:
    """The first entry name ending in '.csv', in archive order; None if there
    is none or the bytes are not a ZIP archive."""
    if content is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if info.filename.endswith(CSV_SUFFIX) and not info.is_dir():
                    return info.filename
    except zipfile.BadZipFile:
        return None
    return None


@pandas_udf(StringType())
def first_csv_member(content: pd.Series) -> pd.Series:
    """Arrow-batched: reads each archive's central directory only."""
    return content.map(first_csv_member_name)


def fingerprints(archives: DataFrame) -> DataFrame:
    """path, md5 (lower-case hex MD5 of the whole archive bytes), length."""
    return archives.select("path", F.md5("content").alias("md5"),
                           F.octet_length("content").cast("bigint").alias("length"))


def with_member(archives: DataFrame) -> DataFrame:
    """path, md5, member (NULL when the archive holds no CSV member)."""
    return archives.select("path", F.md5("content").alias("md5"),
                           first_csv_member("content").alias("member"))


def _text(line: bytes) -> str | None:
    try:
        return line.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _member_lines(path: str, content: bytes) -> Iterator[tuple[str, str, int, str | None]]:
    member = first_csv_member_name(content)
    if member is None:
        return
    with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open(member) as stream:
        index = 0
        pending = b""
        while True:
            block = stream.read(READ_BLOCK_BYTES)
            if not block:
                break
            pieces = (pending + block).split(b"\n")
            pending = pieces.pop()
            for piece in pieces:
                yield path, member, index, _text(piece)
                index += 1
        if pending:
            yield path, member, index, _text(pending)


LINES_SCHEMA = "path string, member string, line_index bigint, line string"


def _line_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["path", "member", "line_index", "line"])


def _lines_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            buf: list[tuple] = []
            for row in _member_lines(path, content):
                buf.append(row)
                if len(buf) >= LINE_BATCH_ROWS:
                    yield _line_batch(buf)
                    buf = []
            if buf:
                yield _line_batch(buf)


def extract_lines(archives: DataFrame) -> DataFrame:
    """path, member, line_index, line: the first CSV member of each archive
    decoded as UTF-8 and split at '\\n' (a final empty piece after a trailing
    break is not a line). A line that is not valid UTF-8 is NULL, never altered
    text. Archives without a member give no rows."""
    return archives.select("path", "content").mapInArrow(_lines_batches, LINES_SCHEMA)


def _filesystem(uri: str):
    from pyarrow import fs as pafs

    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else uri)


def write_member(content: bytes, member: str, target: str) -> int:
    """Streams the member's bytes unchanged to ``target``, a path with a scheme; returns bytes written.
    Rewriting the same target gives the same bytes, so task retries are safe."""
    filesystem, path = _filesystem(target)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    written = 0
    with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open(member) as src, \
            filesystem.open_output_stream(path) as dst:
        while True:
            block = src.read(READ_BLOCK_BYTES)
            if not block:
                break
            dst.write(block)
            written += len(block)
    return written


LANDED_SCHEMA = "path string, location string, bytes_written bigint"


def land_members(archives: DataFrame) -> DataFrame:
    """Writes each archive's member to its ``target`` column (executors write
    directly to the shared store); returns path, location, bytes_written."""
    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_path, out_loc, out_n = [], [], []
            for path, content, member, target in zip(
                    batch.column("path").to_pylist(), batch.column("content").to_pylist(),
                    batch.column("member").to_pylist(), batch.column("target").to_pylist()):
                out_path.append(path)
                out_loc.append(target)
                out_n.append(write_member(content, member, target))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_path, pa.string()), pa.array(out_loc, pa.string()),
                 pa.array(out_n, pa.int64())], names=["path", "location", "bytes_written"])

    return archives.select("path", "content", "member", "target").mapInArrow(land, LANDED_SCHEMA)
