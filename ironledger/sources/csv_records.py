"""CSV records from landed text lines, without reading any file in one task.

Landed files arrive as rows (file_path, line_index, line). A CSV record may
span physical lines when a quoted field holds a line break, so a line ends a
record exactly when the number of '"' characters from the start of the file
through that line is even (a doubled quote adds two and changes nothing).

That is a running sum per file. A window over a whole file would put the
file in one task, so the sum is computed in two levels instead:

  1. lines are grouped into chunks of ``CHUNK_LINES`` consecutive line
     indices; a window inside each (file, chunk) gives each line's running
     quote count and, for both possible parities entering the chunk, how
     many records end before it;
  2. separately, each chunk's lines are summarized into one row (quote count
     and records ending for either entering parity), and that small table is
     folded per file with a window to get the parity entering each chunk
     and the records ended before it;
  3. the chunk offsets are joined back, giving each line its record number.

A file on storage is read by many tasks, each a split of it. ``read_lines``
takes these splits as the chunks, so record numbers follow from the splits'
offsets and the quotes and records in each, and no line has to know its number.

Single-line records (nearly all) are parsed in place; only lines of
multi-line records are grouped to join their text. Fields are split on
commas outside quotes with a regular expression and unquoted, all in JVM
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_LINES = 100_000

# A field behind its comma. Nothing in it is tried twice, so the time follows
# the record's length; an unclosed quote reaches to the end.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text lines of all files under ``path``: file_path, chunk, line_index, line.

    ``chunk`` is the byte offset of the split that a line was read in, and
    ``line_index`` ascends within it."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("chunk"),
                    F.monotonically_increasing_id().alias("line_index"), F.col("value").alias("line")))


def _chunked(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """(file_path, chunk, line_index, line), with chunks of line indices where ``lines`` brings none."""
    chunk = F.col("chunk") if "chunk" in lines.columns else F.floor(F.col("line_index") / chunk_lines)
    return lines.select("file_path", chunk.alias("chunk"), "line_index", "line")


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _chunk_summaries(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """One row per (file, chunk): the chunk's quote count and how many of its
    lines end with an even / odd running count from the chunk start.

    Built from the lines directly: each chunk's (line_index, quotes) pairs,
    at most ``chunk_lines`` small structs, are sorted and folded."""
    pairs = _chunked(lines, chunk_lines).select("file_path", "chunk", "line_index", _quotes(F.col("line")).alias("q"))
    folded = F.aggregate(
        F.sort_array(F.collect_set(F.struct("line_index", "q"))),
        F.struct(F.lit(0).cast("bigint").alias("q"), F.lit(0).cast("bigint").alias("even"),
                 F.lit(0).cast("bigint").alias("odd")),
        lambda acc, x: F.struct(
            (acc["q"] + x["q"]).alias("q"),
            (acc["even"] + F.when((acc["q"] + x["q"]) % 2 == 0, 1).otherwise(0)).alias("even"),
            (acc["odd"] + F.when((acc["q"] + x["q"]) % 2 == 1, 1).otherwise(0)).alias("odd")))
    return (pairs.groupBy("file_path", "chunk").agg(folded.alias("s"))
            .select("file_path", "chunk", F.col("s.q").alias("chunk_q"),
                    F.col("s.even").alias("chunk_even"), F.col("s.odd").alias("chunk_odd")))


def numbered_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Each line with its record number within its file (1 = header record),
    and flags ``starts`` / ``ends`` telling whether the line opens or closes
    a record. Repeated (file_path, line_index) rows are copies and count once."""
    in_chunk = Window.partitionBy("file_path", "chunk").orderBy("line_index")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    # Copies of a line sit next to each other in the chunk's sort order, so
    # comparing with the previous row drops them without another aggregation.
    rows = (_chunked(lines, chunk_lines)
            .withColumn("_prev", F.lag("line_index").over(in_chunk))
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_index")))
            .drop("_prev")
            .withColumn("q", _quotes(F.col("line"))))
    rows = rows.withColumn("local_q", F.sum("q").over(upto))
    even = (F.col("local_q") % 2) == 0
    rows = (rows
            .withColumn("even_before", F.coalesce(F.count_if(even).over(before), F.lit(0)))
            .withColumn("odd_before", F.coalesce(F.count_if(~even).over(before), F.lit(0))))

    by_file = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = _chunk_summaries(lines, chunk_lines)
    chunks = chunks.withColumn("enter_odd", (F.coalesce(F.sum("chunk_q").over(by_file), F.lit(0)) % 2) == 1)
    ends_in_chunk = F.when(F.col("enter_odd"), F.col("chunk_odd")).otherwise(F.col("chunk_even"))
    chunks = (chunks.withColumn("ends_in_chunk", ends_in_chunk)
              .withColumn("ended_before", F.coalesce(F.sum("ends_in_chunk").over(by_file), F.lit(0)))
              .select("file_path", "chunk", "enter_odd", "ended_before"))

    joined = rows.join(chunks, ["file_path", "chunk"])
    odd_in = F.col("enter_odd").cast("int")
    ended_here = F.when(F.col("enter_odd"), F.col("odd_before")).otherwise(F.col("even_before"))
    return joined.select(
        "file_path", "chunk", "line_index", "line",
        (F.col("ended_before") + ended_here + 1).alias("record_number"),
        (((odd_in + F.col("local_q") - F.col("q")) % 2) == 0).alias("starts"),
        (((odd_in + F.col("local_q")) % 2) == 0).alias("ends"),
    )


def records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """file_path, record_number, first_line_index, physical_lines, text.

    Lines of a multi-line record are joined with '\\n' in line order; only
    those lines are shuffled to be grouped. The numbered lines feed several
    branches, so they are written once to the session's checkpoint folder
    (a reliable checkpoint that survives executor loss) instead of being
    recomputed per branch."""
    numbered = numbered_lines(lines, chunk_lines).checkpoint(eager=True)
    single = (numbered.where(F.col("starts") & F.col("ends"))
              .select("file_path", "record_number",
                      F.col("line_index").alias("first_line_index"),
                      F.lit(1).alias("physical_lines"),
                      F.col("line").alias("text")))
    parts = (numbered.where(~(F.col("starts") & F.col("ends")))
             .groupBy("file_path", "record_number")
             .agg(F.sort_array(F.collect_list(F.struct("chunk", "line_index", "line"))).alias("parts")))
    multi = parts.select(
        "file_path", "record_number",
        F.col("parts")[0]["line_index"].alias("first_line_index"),
        F.size("parts").alias("physical_lines"),
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"))
    return single.unionByName(multi)


def split_fields(text: Column) -> Column:
    """The record's fields as read: split on commas outside quotes; a quoted
    field loses its outer quotes and a doubled quote becomes one.

    Records without any quote (nearly all) take a plain split on ','; only
    quoted ones pay for the quote-aware pattern."""
    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
    plain = F.split(text, ",", -1)
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1)), unquote)
    return F.when(F.instr(text, '"') == 0, plain).otherwise(quoted)


def _parsed(found: DataFrame) -> DataFrame:
    return (found.withColumn("fields", split_fields(F.col("text")))
            .withColumn("field_count", F.size("fields")))


def parsed_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """records() plus ``fields`` (array of text) and ``field_count``."""
    return _parsed(records(lines, chunk_lines))


def parsed_headers(lines: DataFrame) -> DataFrame:
    """The first record of each file: file_path, record_number, text, fields, field_count.

    It is the first line, unless that leaves a quote open; only the lines of
    such files are numbered."""
    begins = lines.groupBy("file_path").agg(F.min("line_index").alias("line_index"))
    firsts = (lines.join(begins, ["file_path", "line_index"]).select("file_path", F.col("line").alias("text"))
              .dropDuplicates(["file_path"]))
    is_open = _quotes(F.col("text")) % 2 == 1
    longer = (numbered_lines(lines.join(F.broadcast(firsts.where(is_open)), "file_path", "left_semi")).where("record_number = 1")
              .groupBy("file_path").agg(F.sort_array(F.collect_list(F.struct("line_index", "line"))).alias("parts"))
              .select("file_path", F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text")))
    return _parsed(firsts.where(~is_open).unionByName(longer).withColumn("record_number", F.lit(1)))
