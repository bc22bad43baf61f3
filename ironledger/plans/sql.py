"""Ad-hoc SQL over the pipeline's tables with bound parameters.

Tables are passed as DataFrames and referenced in the text as ``{name}``;
values are bound as named parameters (``:name``), never pasted into the
text. The result is a DataFrame: its columns and rows stay distributed
until the caller decides how to read them.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, params: dict[str, Any] | None = None,
            **tables: DataFrame) -> DataFrame:
    return spark.sql(text, args=params or {}, **tables)
