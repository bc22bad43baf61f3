"""Session helpers: shared work folders and passing settings."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Lets a task keep a file open for each partition folder, up to so many, instead of sorting (and spilling) whole rows by folder.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context). A
    cluster must name a folder every executor can reach, so there is no
    machine-local fallback: without one this raises."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state")
    return configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"ironledger-{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Holds session settings for the jobs started inside, and puts the earlier ones back."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
