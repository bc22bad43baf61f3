"""Validation run over landed files: verdicts and an error report, written.

Records are parsed once (the numbered lines are checkpointed) and feed both
outputs: per-file verdicts (header accepted or rejected, record counts) and
the error report listing every failing field by record number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ironledger.operators.landed_files import error_report, file_verdicts
from ironledger.sources.csv_records import parsed_records


def run_validation(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``<out_dir>/verdicts`` and ``<out_dir>/errors``; returns the verdicts."""
    parsed = parsed_records(lines)
    verdicts_path = os.path.join(out_dir, "verdicts")
    file_verdicts(lines, parsed).write.parquet(verdicts_path)
    error_report(lines, parsed).write.parquet(os.path.join(out_dir, "errors"))
    return spark.read.parquet(verdicts_path)
