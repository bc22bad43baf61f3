"""Snapshot analytics over the landed raw table.

The raw table holds every landed snapshot (rows sharing ``source_file``).
Snapshots are near copies of each other, so most questions are about how a
row's content (its ``row_hash``) moves between snapshots: when it first
appeared, whether it vanished, came back, or is live in the newest one.

Scale notes. The raw table is the largest input: every snapshot is a full
copy of the dataset. All operators here
  * hash rows in a narrow projection (JVM, whole-stage codegen);
  * replace the long ``source_file`` text by a small snapshot number through
    a join with the snapshot catalog. It has one row per landed file and is
    always broadcast: dealt out by file or date, a whole snapshot would be one
    task's work;
  * aggregate once per hash, with partial aggregation before the shuffle, so
    a content repeated millions of times is combined map-side and never
    lands in one task. Where the set of snapshots holding a hash is needed,
    it is collected as a set of snapshot numbers, bounded by the number of
    snapshots (not by the data), which keeps these reports to one large
    shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions.hashing import row_hash
from ironledger.functions.rules import number_value
from ironledger.sources.raw import landing_date


def hashed(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Adds ``row_hash`` over the 42 source columns (never partitions or file).

    A table that already carries ``row_hash`` (see ``plans.hash_index``) is
    returned as it is, so reports over a hashed copy skip the SHA-256 work."""
    if columns is None and "row_hash" in raw.columns:
        return raw
    return raw.withColumn("row_hash", row_hash(columns or S.RAW_COLUMNS))


def hash_bytes() -> Column:
    """``row_hash`` as its 32 bytes, half of what its text takes in a shuffle."""
    return F.unhex("row_hash")


def file_filter(suffix: str) -> Column:
    return F.col("source_file").endswith(suffix)


def snapshot_rows(raw: DataFrame, suffix: str) -> DataFrame:
    """Rows of the snapshot whose ``source_file`` ends in ``suffix``.

    A file name cannot prune a table partitioned by landing date, so the
    rows are also semi-joined to the partitions that hold the file, found
    from a narrow read of the partition and file columns. On a partitioned
    table Spark turns that join into dynamic partition pruning, and the
    large scan reads only the snapshot's folders. These few folders are
    broadcast, as dealing rows out by date would put the snapshot in one task."""
    chosen = raw.where(file_filter(suffix))
    if not all(c in raw.columns for c in S.PARTITION_COLUMNS):
        return chosen
    folders = chosen.select(*S.PARTITION_COLUMNS).distinct()
    return (raw.join(F.broadcast(folders), S.PARTITION_COLUMNS, "left_semi").where(file_filter(suffix))
            .select(*raw.columns))


def snapshot_catalog(raw: DataFrame, chosen_suffix: str | None = None) -> DataFrame:
    """One row per landed snapshot, numbered by landing order.

    Columns: source_file, year, month, day, landed ('YYYY-MM-DD'), seq (1 for
    the earliest), prev_landed (landing date of the snapshot before, NULL for
    the first), n_snapshots, is_latest and, with ``chosen_suffix``,
    chosen_seq (the number of the snapshot whose file ends in it). Ties in
    landing date are ordered by file name. The distinct runs as a partial
    aggregate over four columns, leaving one row per file, so the ordering
    windows work on a handful of rows. Joins broadcast it."""
    files = (raw.select("source_file", "year", "month", "day").distinct()
             .withColumn("landed", landing_date()))
    order = Window.orderBy("landed", "source_file")
    everything = Window.partitionBy()
    cat = (files
           .withColumn("seq", F.row_number().over(order))
           .withColumn("prev_landed", F.lag("landed").over(order))
           .withColumn("n_snapshots", F.count(F.lit(1)).over(everything))
           .withColumn("is_latest", F.col("seq") == F.col("n_snapshots")))
    if chosen_suffix is not None:
        cat = cat.withColumn(
            "chosen_seq", F.max(F.when(file_filter(chosen_suffix), F.col("seq"))).over(everything))
    return F.broadcast(cat)


def numbered(raw: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Raw rows hashed, with their snapshot number ``seq`` and the catalog's
    other columns: a join to the one-row-per-file catalog, which is broadcast."""
    cat = catalog if catalog is not None else snapshot_catalog(raw)
    return hashed(raw).join(cat.drop("year", "month", "day"), "source_file")


def federation_key(col: str = "federation") -> Column:
    """Federation as a group key: '' and NULL are one group, shown as NULL."""
    return F.nullif(F.col(col), F.lit(""))


# --- one snapshot ---------------------------------------------------------

def copies_per_hash(snapshot: DataFrame) -> DataFrame:
    """row_hash, copies: how many rows of a snapshot share each content."""
    return hashed(snapshot).groupBy("row_hash").agg(F.count(F.lit(1)).alias("copies"))


def dedup(snapshot: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per row_hash with the source values.

    Copies of a hash differ at most in NULL versus ''; ``max`` per column
    settles that deterministically (it prefers '' to NULL), and it
    aggregates partially before the shuffle."""
    cols = columns or S.RAW_COLUMNS
    return (hashed(snapshot, cols).groupBy("row_hash")
            .agg(*[F.max(c).alias(c) for c in cols]))


def empty_to_null(snapshot: DataFrame, headers: list[str] | None = None) -> DataFrame:
    """Exactly-empty text becomes NULL in the optional numeric and code columns;
    nothing is trimmed and the other columns stay as read."""
    targets = {h.lower() for h in (headers or S.EMPTY_AS_NULL_FIELDS)}
    return snapshot.select(*[
        F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c)
        for c in S.RAW_COLUMNS
    ])


# --- one snapshot against the others ------------------------------------

def new_rows(raw: DataFrame, suffix: str) -> DataFrame:
    """Hashes of the chosen snapshot held by no other row of the raw table.

    One aggregation per hash answers it: present in the snapshot and in no
    row elsewhere. That is a single shuffle, where an anti join would shuffle
    both sides."""
    in_file = file_filter(suffix)
    return (hashed(raw)
            .groupBy("row_hash")
            .agg(F.max(in_file).alias("in_file"), F.max(~in_file).alias("elsewhere"))
            .where(F.col("in_file") & ~F.col("elsewhere"))
            .select("row_hash"))


def soft_delete_flags(raw: DataFrame, suffix: str) -> DataFrame:
    """Every stored hash, flagged deleted exactly when the chosen snapshot
    lacks it; a hash present again is not deleted (revived)."""
    return (hashed(raw).groupBy("row_hash")
            .agg((~F.max(file_filter(suffix))).alias("is_deleted")))


def deleted_rows(raw: DataFrame, suffix: str) -> DataFrame:
    """Stored rows missing from the chosen snapshot, with identifying values
    and the latest-landed snapshot that still held them."""
    landed = F.struct(landing_date().alias("landed"), F.col("source_file"))
    return (hashed(raw).groupBy("row_hash")
            .agg(F.max(file_filter(suffix)).alias("in_file"),
                 F.max("name").alias("name"),
                 F.max("federation").alias("federation"),
                 F.max("date").alias("date"),
                 F.max("meetname").alias("meetname"),
                 F.max(landed)["source_file"].alias("last_source_file"))
            .where(~F.col("in_file"))
            .drop("in_file"))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """(source_file, row_hash, copies) for contents repeated within one snapshot."""
    return (hashed(raw).groupBy("source_file", "row_hash")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def partitions(raw: DataFrame) -> DataFrame:
    """Landed partitions and files with their row and distinct-row counts."""
    return (hashed(raw).groupBy("year", "month", "day", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(hash_bytes()).alias("distinct_rows")))


# --- histories across snapshots -----------------------------------------

def hash_history(raw: DataFrame) -> DataFrame:
    """Per hash: first_seq, last_seq, snapshots (how many hold it)."""
    return (numbered(raw).groupBy("row_hash")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.size(F.collect_set("seq")).alias("snapshots")))


def revived_rows(raw: DataFrame, suffix: str) -> DataFrame:
    """Hashes of the chosen snapshot that were missing from some snapshot
    between their first appearance and it.

    Every snapshot holding the hash lies in [first, chosen], so the gaps are
    (chosen - first + 1) - snapshots; no per-hash list is built."""
    catalog = snapshot_catalog(raw, suffix)
    hist = (numbered(raw, catalog.select("source_file", "seq", "chosen_seq"))
            .where(F.col("seq") <= F.col("chosen_seq"))
            .groupBy("row_hash", "chosen_seq")
            .agg(F.min("seq").alias("first_seq"),
                 F.size(F.collect_set("seq")).alias("snapshots"),
                 F.max(F.col("seq") == F.col("chosen_seq")).alias("in_chosen")))
    gaps = F.col("chosen_seq") - F.col("first_seq") + 1 - F.col("snapshots")
    return (hist.where(F.col("in_chosen") & (gaps > 0))
            .join(catalog.select(F.col("seq").alias("first_seq"),
                                 F.col("source_file").alias("first_source_file")), "first_seq")
            .select("row_hash", "first_source_file", gaps.alias("missing_snapshots")))


def first_appearance(raw: DataFrame) -> DataFrame:
    """Per hash: first_source_file and whether the latest-landed snapshot
    lacks it (is_deleted): the cleansed row set rebuilt from the raw table."""
    catalog = snapshot_catalog(raw)
    return (hash_history(raw)
            .join(catalog.select(F.col("seq").alias("first_seq"),
                                 F.col("source_file").alias("first_source_file"),
                                 "n_snapshots"), "first_seq")
            .select("row_hash", "first_source_file",
                    (F.col("last_seq") != F.col("n_snapshots")).alias("is_deleted")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per snapshot after the first: new hashes, and those whose meet date is
    a real date before the previous snapshot landed."""
    from ironledger.functions.rules import date_value

    catalog = snapshot_catalog(raw)
    firsts = (numbered(raw, catalog.select("source_file", "seq")).groupBy("row_hash")
              .agg(F.min("seq").alias("seq"), F.max("date").alias("date")))
    later = catalog.where(F.col("seq") > 1)
    counted = (firsts.join(later.select("seq", "prev_landed"), "seq")
               .groupBy("seq")
               .agg(F.count(F.lit(1)).alias("new_rows"),
                    F.count_if(date_value(F.col("date")) < F.to_date("prev_landed")).alias("late_rows")))
    return (later.join(counted, "seq", "left")
            .select("source_file",
                    F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
                    F.coalesce("late_rows", F.lit(0)).alias("late_rows")))


def changes_by_federation(raw: DataFrame) -> DataFrame:
    """Per snapshot after the first and federation: hashes added and removed
    against the snapshot landed just before.

    One aggregation per hash collects the set of snapshot numbers holding
    it (at most one entry per snapshot). A number ``s`` in the set without
    ``s-1`` is an addition at ``s`` (if s > 1); one without ``s+1`` is a
    removal at ``s+1`` (if a later snapshot exists). The changes are then
    counted per (snapshot, federation), combining map-side."""
    catalog = snapshot_catalog(raw)
    per_hash = (numbered(raw, catalog.select("source_file", "seq", "n_snapshots"))
                .groupBy("row_hash")
                .agg(F.array_sort(F.collect_set("seq")).alias("seqs"),
                     F.max(federation_key()).alias("federation"),
                     F.max("n_snapshots").alias("n")))
    held = F.col("seqs")
    added = F.transform(F.filter(held, lambda x: (x > 1) & ~F.array_contains(held, x - 1)),
                        lambda x: F.struct(x.alias("at"), F.lit(1).alias("a"), F.lit(0).alias("r")))
    removed = F.transform(
        F.filter(held, lambda x: (x < F.col("n")) & ~F.array_contains(held, x + 1)),
        lambda x: F.struct((x + 1).alias("at"), F.lit(0).alias("a"), F.lit(1).alias("r")))
    changes = (per_hash.select("federation", F.explode(F.concat(added, removed)).alias("c"))
               .groupBy(F.col("c.at").alias("at"), "federation")
               .agg(F.sum("c.a").alias("added"), F.sum("c.r").alias("removed")))
    return (changes.join(catalog.select(F.col("seq").alias("at"), "source_file"), "at")
            .select("source_file", "federation",
                    F.col("added").cast("bigint").alias("added"),
                    F.col("removed").cast("bigint").alias("removed")))


# --- live rows of one snapshot ------------------------------------------

def live_rows(raw: DataFrame, suffix: str, columns: list[str]) -> DataFrame:
    """Distinct hashes of the chosen snapshot with a few content columns."""
    return (hashed(snapshot_rows(raw, suffix)).groupBy("row_hash")
            .agg(*[F.max(c).alias(c) for c in columns]))


def live_rows_by_federation(raw: DataFrame, suffix: str) -> DataFrame:
    return (live_rows(raw, suffix, ["federation"])
            .groupBy(federation_key().alias("federation"))
            .agg(F.count(F.lit(1)).alias("live_rows"))
            .orderBy(F.desc("live_rows")))


def live_median_total_by_federation(raw: DataFrame, suffix: str) -> DataFrame:
    """Exact median of valid totals per federation among live rows.

    ``median`` keeps a count per distinct value in the aggregation buffer and
    merges buffers map-side, so memory follows the number of distinct
    totals of a group, not its row count."""
    total = number_value(F.col("totalkg"))
    valid_total = F.when(total >= 0, total)
    return (live_rows(raw, suffix, ["federation", "totalkg"])
            .groupBy(federation_key().alias("federation"))
            .agg(F.count(valid_total).alias("n"),
                 F.median(valid_total).alias("median_total_kg")))


def federation_sizes(raw: DataFrame) -> DataFrame:
    """Distinct contents per snapshot and federation ('' and NULL as NULL):
    how the dataset, and the share of its largest federations, grows."""
    per_hash = (hashed(raw).groupBy("source_file", "row_hash")
                .agg(F.max(federation_key()).alias("federation")))
    return (per_hash.groupBy("source_file", "federation")
            .agg(F.count(F.lit(1)).alias("distinct_rows")))
