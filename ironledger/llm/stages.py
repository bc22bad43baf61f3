"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ironledger.session import new_work_dir

_BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Before a join moves wide rows, Spark drops those whose key a filtered table surely lacks.
#: The filter takes 4 MB whatever the table; it stops to help where that table has over a gigabyte.
FILTER_JOINS = {f"{_BLOOM}.applicationSideScanSizeThreshold": "0", f"{_BLOOM}.creationSideThreshold": "1g",
                f"{_BLOOM}.expectedNumItems": "4000000", f"{_BLOOM}.numBits": str(1 << 25)}


class Stages:
    """Writes results as Parquet and reads them back, which cuts their lineage.

    A lost executor then costs a re-read, not a recomputation, and the shuffle
    files behind a table are freed once it is written. The tables lie under
    ``spark.checkpoint.dir``; ``drop`` removes one that this object wrote."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self._written: dict[str, str] = {}

    def put(self, df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
        """Writes one table; ``settings`` hold for this write alone."""
        path = os.path.join(self.root, name)
        settings = FREE_SHUFFLES | (settings or {})
        conf = self.spark.conf
        before = {key: conf.get(key) for key in settings}
        for key, value in settings.items():
            conf.set(key, value)
        try:
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                conf.set(key, value)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all_but(self, *names: str) -> None:
        for name in [n for n in self._written if n not in names]:
            self.drop(name)
