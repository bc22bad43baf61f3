"""The table profiler: describe columns, then group by one and measure another.

Columns are offered by display label: the name with '_' as spaces and each
word capitalized. Numeric columns (any integer, floating or decimal type)
are measures; every other column is a grouping. The statistic is one of a
fixed set; anything else is rejected before a query is built, and values
are never pasted into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

ALL_ROWS = "*"

# Offered statistics: label -> (result-name prefix, aggregate builder).
STATISTICS: dict[str, tuple[str, object]] = {
    "Count": ("count", F.count),
    "Sum": ("sum", F.sum),
    "Mean": ("avg", F.avg),
    "Median": ("median", F.median),
    "Min": ("min", F.min),
    "Max": ("max", F.max),
    "Std Dev": ("stddev", F.stddev_samp),
    "Variance": ("variance", F.var_samp),
}


def label_of(name: str) -> str:
    """'bodyweight_kg' -> 'Bodyweight Kg'."""
    return " ".join(w[:1].upper() + w[1:].lower() for w in name.replace("_", " ").split(" "))


def column_catalog(df: DataFrame) -> DataFrame:
    """ordinal, column_name, data_type, label, is_numeric for each column.

    Built from the schema alone (metadata, one row per column); no data is read."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), label_of(f.name),
             isinstance(f.dataType, NumericType)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, label string, is_numeric boolean")


def _by_label(df: DataFrame, label: str, numeric: bool) -> str:
    kind = "measure" if numeric else "grouping"
    named = [f.name for f in df.schema.fields if label_of(f.name) == label and isinstance(f.dataType, NumericType) == numeric]
    if not named:
        raise ValueError(f"{label!r} is not an offered {kind}")
    if len(named) > 1:
        raise ValueError(f"{label!r} names more than one {kind}: {', '.join(named)}")
    return named[0]


def measure(function: str, column: str | None) -> tuple[str, Column]:
    """(result name, aggregate) of an offered statistic; ``column`` None means '*'."""
    if function not in STATISTICS:
        raise ValueError(f"{function!r} is not an offered statistic")
    prefix, agg = STATISTICS[function]
    if column is None:
        if function != "Count":
            raise ValueError("'*' is offered for Count only")
        return "count_all", F.count(F.lit(1))
    return f"{prefix}_{column}", agg(F.col(f"`{column}`"))


def profile(df: DataFrame, grouping: str, function: str, argument: str) -> DataFrame:
    """Groups ``df`` by the column labelled ``grouping`` and computes
    ``function`` of the column labelled ``argument`` ('*' for row counts).

    Rows with a NULL group are dropped (empty strings stay), and groups are
    ordered by the measure, largest first, NULLs last. Aggregates combine
    map-side; the exact median keeps one count per distinct value of a
    group in its buffer."""
    column = None if argument == ALL_ROWS else _by_label(df, argument, numeric=True)
    return profile_column(df, _by_label(df, grouping, numeric=False), function, column)


def profile_column(df: DataFrame, by: str, function: str, column: str | None) -> DataFrame:
    """As ``profile`` but naming columns directly."""
    name, agg = measure(function, column)
    return (df.where(F.col(f"`{by}`").isNotNull())
            .groupBy(F.col(f"`{by}`")).agg(agg.alias(name))
            .orderBy(F.col(f"`{name}`").desc_nulls_last()))


def approx_median(df: DataFrame, by: str, column: str, relative_error: float = 0.001) -> DataFrame:
    """Per group: n (exact count of non-NULL values) and a median whose rank
    is within ``relative_error`` * n of the middle, from a mergeable sketch
    (``percentile_approx``); memory per group is bounded by the accuracy,
    not the group size."""
    accuracy = int(round(1.0 / relative_error))
    return (df.where(F.col(by).isNotNull())
            .groupBy(by)
            .agg(F.count(column).alias("n"),
                 F.percentile_approx(F.col(column), 0.5, accuracy).cast("double")
                 .alias(f"approx_median_{column}"))
            .orderBy(F.col(f"approx_median_{column}").desc_nulls_last()))
