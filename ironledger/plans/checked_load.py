"""Loading CSV files only after they have been checked, record by record.

A run lands each archive's CSV, reads the landed files back as records, and
writes under its own folder:

  errors       archives without a CSV
  rejected     files whose header is not the expected one, with their number of fields
  checked      every record of the accepted files with its number and its errors
  quarantine   the records with errors, one row per error

Valid records are appended to the cleansed store, each content once.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironledger import schema as S
from ironledger.functions.hashing import row_hash
from ironledger.functions.timefmt import landing_prefix
from ironledger.operators import landed_files as V
from ironledger.operators.cleanse import to_cleansed_names, unseen, with_audit
from ironledger.operators.events import ntz
from ironledger.plans.ingest import landed_location, qualified, report_without_csv
from ironledger.plans.store import CleansedStore, Run
from ironledger.sources import archives as A
from ironledger.sources.csv_records import parsed_records, read_lines

_log = logging.getLogger("ironledger.checked_load")

LOADED, REPEATED, QUARANTINED = "loaded", "repeated", "quarantined"


def _land(archives: DataFrame, members: DataFrame, landing_root: str, run: Run) -> None:
    """Writes each distinct archive's CSV below ``landing_root``, bytes unchanged."""
    target = landed_location(qualified(archives.sparkSession, landing_root), landing_prefix(S.LANDING_DATASET, ntz(run.now)))
    firsts = members.where("member is not null").groupBy("md5", "member").agg(F.min("path").alias("path")).withColumn("target", target)
    A.land_members(archives.select("path", "content").join(firsts, "path")).write.format("noop").mode("overwrite").save()


def load_checked(store: CleansedStore, archives: DataFrame, landing_root: str, work_dir: str, run: Run) -> DataFrame:
    """Returns path, line_number, errors and outcome for every record of accepted files.

    Records are numbered from 2, after the header. ``errors`` counts failing
    fields, or is 1 for a record of another width. Of valid records with equal
    values, the first by path and number is loaded and the others are repeated;
    equal archives each bring their records. ``landing_root`` must be new, as all
    files below it are read."""
    spark = store.spark

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work_dir, name))

    members = written(A.with_member(archives), "members")
    report_without_csv(members, os.path.join(work_dir, "errors"))
    if members.where("member is not null").isEmpty():
        return spark.createDataFrame([], "path string, line_number bigint, errors int, outcome string")
    _land(archives, members, landing_root, run)

    md5 = F.regexp_extract("file_path", r"/([0-9a-f]{32})-[^/]*\z", 1).alias("md5")
    parsed = parsed_records(read_lines(spark, landing_root))
    rejected = written(V.header_verdicts(parsed).where(~F.col("header_ok")).select("file_path", "header_fields"), "rejected")
    records = V.checked(V.accepted_records(parsed)).withColumn("rule_errors", V.record_errors())
    values = [F.coalesce(F.get("fields", F.lit(n)), F.lit("")).alias(c) for n, c in enumerate(S.RAW_COLUMNS)]
    per_file = records.select(md5, "line_number", "error_count", "rule_errors", *values).withColumn("row_hash", row_hash(S.RAW_COLUMNS))
    checked = written(per_file.join(members.where("member is not null").select("path", "md5"), "md5"), "checked")

    valid = checked.where("error_count = 0")
    firsts = valid.groupBy("row_hash").agg(F.min(F.struct("path", "line_number")).alias("first")).select("first.*")
    loaded = written(valid.join(firsts, ["path", "line_number"], "left_semi"), "loaded")
    written(checked.where("error_count > 0").select("path", "line_number", F.explode("rule_errors").alias("error"))
            .select("path", "line_number", "error.*"), "quarantine")
    with store.writing():
        new = unseen(loaded.select(*S.RAW_COLUMNS, "row_hash", F.lit(None).cast("bigint").alias("first_event_id")), store.rows())
        spec = store.spec
        store.append_rows(with_audit(to_cleansed_names(new, spec), run.job_name, run.job_id, run.job_run_id, run.now,
                                     spec.source_system, spec.source_table))

    is_loaded = loaded.select("path", "line_number", F.lit(LOADED).alias("loaded"))
    outcome = F.when(F.col("error_count") > 0, QUARANTINED).otherwise(F.coalesce("loaded", F.lit(REPEATED)))
    found = written(checked.join(is_loaded, ["path", "line_number"], "left").select(
        "path", "line_number", F.col("error_count").alias("errors"), outcome.alias("outcome")), "outcomes")
    counts = {r["outcome"]: r["count"] for r in found.groupBy("outcome").count().collect()}
    _log.info("checked load %s: %s; files with a wrong header: %d", run.job_run_id, counts, rejected.count())
    return found
