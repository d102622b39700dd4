"""Report tables that readers never see half-written.

Each write of a report goes to a new version folder under the table's folder.
Spark's job commit writes the ``_SUCCESS`` marker only after every task's
files are in place, so the current version is the newest folder holding that
marker; a write that stops midway leaves an unmarked folder nobody reads.
Rewriting the same content gives the same table, so a failed step can be
repeated safely.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"
_PREFIX = "v-"


class ReportStore:
    """Versioned Parquet tables under ``root`` (a shared folder on a cluster).

    ``clock`` tells the time of a write in seconds since 1970.
    """

    def __init__(self, spark: SparkSession, root: str, clock: Callable[[], float] = time.time):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clock = clock
        self._written: list[tuple[str, str, float]] = []

    # -- file system access through the session's Hadoop configuration --
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return fs.exists(hpath)

    def children(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``, in order; none if it does not exist."""
        fs, hpath = self._fs_path(path)
        if not fs.exists(hpath):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(hpath))

    # -- tables --
    def table_folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        """Folder of the newest committed version of ``name``, or None."""
        folder = self.table_folder(name)
        for child in reversed(self.children(folder)):
            if child.startswith(_PREFIX) and self._exists(f"{folder}/{child}/{_MARKER}"):
                return f"{folder}/{child}"
        return None

    def version_number(self, name: str) -> int | None:
        """Time of the current version of ``name`` in milliseconds, which grows with every write."""
        version = self.current_version(name)
        return None if version is None else int(version.rsplit("/", 1)[1].removeprefix(_PREFIX).split("-")[0])

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``name``; returns its folder."""
        at = self.clock()
        version = f"{_PREFIX}{int(at * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_folder(name)}/{version}"
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._written.append((name, path, at))
        return path

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``."""
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, name: str) -> str:
        """Name of a session view of ``name``, which later calls move on to the newest version."""
        view = f"stored_{name}_{zlib.crc32(self.root.encode()):08x}"
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM parquet.`{self.current_version(name)}`")
        return view

    def expire(self, age: dt.timedelta) -> list[str]:
        """Delete the versions that this store wrote longer than ``age`` ago; returns their folders.

        The current version of a table always stays, and so do versions that other
        stores and earlier processes have written.
        """
        now, expired = self.clock(), []
        current = {name: self.current_version(name) for name, _, _ in self._written}
        for entry in list(self._written):
            name, path, at = entry
            if now - at > age.total_seconds() and path != current[name]:
                self._delete(entry)
                expired.append(path)
        return expired

    def discard(self, path: str) -> None:
        """Delete a version that this store wrote, such as one that was only needed for a while."""
        for entry in [e for e in self._written if e[1] == path]:
            self._delete(entry)

    def _delete(self, entry: tuple[str, str, float]) -> None:
        fs, hpath = self._fs_path(entry[1])
        fs.delete(hpath, True)
        self._written.remove(entry)

    # -- small markers used by resumable jobs --
    def mark(self, relative: str, text: str = "") -> None:
        fs, hpath = self._fs_path(f"{self.root}/{relative}")
        stream = fs.create(hpath, True)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()

    def marked(self, relative: str) -> bool:
        return self._exists(f"{self.root}/{relative}")

    def read_mark(self, relative: str) -> str:
        fs, hpath = self._fs_path(f"{self.root}/{relative}")
        stream = fs.open(hpath)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return line or ""
        finally:
            stream.close()

