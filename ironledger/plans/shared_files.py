"""Small marker files on shared storage, by which runs on different machines agree."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: A run that has not renewed its lease for so many seconds counts as dead.
SILENT_SECONDS = 600


class RunRefused(RuntimeError):
    """Another run is at work on the same tables."""


class SharedFolder:
    """Marker files in one folder of any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self.path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path, name)

    def make(self) -> None:
        self._fs.mkdirs(self.path)

    def names(self) -> list[str]:
        """Names of the files, in order."""
        if not self._fs.exists(self.path):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(self.path) if status.isFile())

    def create(self, name: str) -> bool:
        """Creates an empty file; False if it exists. Of several callers, one gets True."""
        self.make()
        if self._fs.getScheme() == "file":
            # Hadoop's local file system checks first and creates later, which lets two callers in.
            return self._jvm.java.io.File(self._child(name).toUri().getPath()).createNewFile()
        try:
            self._fs.create(self._child(name), False).close()
        except Exception:
            if self._fs.exists(self._child(name)):
                return False
            raise
        return True

    def renew(self, name: str) -> None:
        self._fs.setTimes(self._child(name), int(time.time() * 1000), -1)

    def age(self, name: str) -> float:
        """Seconds since the file was created or renewed; endless once it is gone."""
        if not self._fs.exists(self._child(name)):
            return float("inf")
        return time.time() - self._fs.getFileStatus(self._child(name)).getModificationTime() / 1000

    def remove_own(self, name: str) -> None:
        """Removes a file that this object's caller has created."""
        self._fs.delete(self._child(name), False)


@contextmanager
def single_run(spark: SparkSession, path: str, silent_seconds: float = SILENT_SECONDS) -> Iterator[None]:
    """Lets one run at a time work; any other raises ``RunRefused`` before it does anything.

    A run holds a numbered lease file in the folder ``path`` and renews it until it
    ends. A killed run stops renewing, so after ``silent_seconds`` the next one
    takes the next number. Numbers are created, never overwritten: of runs that
    start together, only one gets it."""
    folder = SharedFolder(spark, path)
    last = folder.names()[-1:]
    if last and folder.age(last[0]) < silent_seconds:
        raise RunRefused(f"a run is at work: {folder.path}/{last[0]}")
    own = f"{int(last[0]) + 1 if last else 1:08d}"
    if not folder.create(own):
        raise RunRefused(f"another run has just started: {folder.path}/{own}")
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(silent_seconds / 4):
            folder.renew(own)

    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    try:
        yield
    finally:
        ended.set()
        renewing.join()
        folder.remove_own(own)
