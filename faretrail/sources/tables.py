"""Stored tables that are replaced atomically.

A stored table is a folder of immutable Parquet snapshots plus a commit log. Writing a
new version first writes its snapshot under a fresh name, then publishes it by creating
the next numbered commit file (written aside and renamed into place; the rename fails if
another writer got there first). A reader follows the highest commit, so a job that
stops mid-write leaves the previous version in force and never a half-written table.

Each commit carries a small JSON note, which incremental jobs use to remember what
they have already applied (for example, the last micro-batch id of a stream).

A table has one writer at a time (one job or one stream). Earlier versions stay in
place, so a reader that started on them can finish, until ``drop_superseded`` removes
those that this program wrote. Versions from earlier programs are never removed here;
``superseded`` lists them for whoever keeps the storage.

Paths go through Hadoop's FileSystem API, so the same code runs on a local disk,
HDFS or an object store mounted through a Hadoop connector.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"
#: Snapshots that this program wrote; only these may be removed.
_written: set[str] = set()


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.root = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def list_names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def write_text(self, p, text: str) -> None:
        out = self.fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p) -> str:
        stream = self.fs.open(p)
        try:
            data = self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            return bytes(data).decode("utf-8")
        finally:
            stream.close()


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs = _FS(spark, path)
    return bool(fs.fs.exists(fs.root) and fs.fs.getFileStatus(fs.root).isFile())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    return _FS(spark, path).list_names()


def written(path: str) -> str:
    """Marks ``path`` as a folder that this program writes, and returns it."""
    _written.add(path)
    return path


def remove_written(spark: SparkSession, paths: list[str]) -> None:
    """Remove those of ``paths`` that lie in folders which this program wrote."""
    for path in paths:
        if path in _written or path.rpartition("/")[0] in _written:
            fs = _FS(spark, path)
            fs.fs.delete(fs.root, True)


class SnapshotTable:
    """A stored table with atomic, versioned replacement."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = _FS(spark, self.path)

    def _commit_numbers(self) -> list[int]:
        return sorted(int(n[:-5]) for n in self._fs.list_names(_COMMITS) if n.endswith(".json"))

    def version(self) -> int | None:
        """Number of the current version, or None for a table never written."""
        numbers = self._commit_numbers()
        return numbers[-1] if numbers else None

    def exists(self) -> bool:
        return self.version() is not None

    def note(self) -> dict:
        """The JSON note of the current version ({} for a table never written)."""
        v = self.version()
        if v is None:
            return {}
        return json.loads(self._fs.read_text(self._fs.path(_COMMITS, f"{v:010d}.json")))

    def read(self) -> DataFrame:
        """The current version as a DataFrame."""
        note = self.note()
        if not note.get("snapshot"):
            raise FileNotFoundError(f"no committed data in {self.path}")
        return self.spark.read.parquet(f"{self.path}/{note['snapshot']}")

    def commit(self, df: DataFrame | None, note: dict | None = None) -> int:
        """Write ``df`` as the next version and publish it; returns its number.

        With ``df`` None the data stays as it is and only the note changes.
        """
        current = self.version()
        number = 0 if current is None else current + 1
        if df is None:
            snapshot = self.note().get("snapshot")
        else:
            snapshot = f"v{number:010d}-{uuid.uuid4().hex}"
            _written.add(f"{self.path}/{snapshot}")
            df.write.parquet(f"{self.path}/{snapshot}")
        body = dict(note or {})
        body["snapshot"] = snapshot
        staged = self._fs.path(_COMMITS, f".{number:010d}-{uuid.uuid4().hex}.tmp")
        self._fs.write_text(staged, json.dumps(body, sort_keys=True))
        final = self._fs.path(_COMMITS, f"{number:010d}.json")
        if self._fs.fs.exists(final) or not self._fs.fs.rename(staged, final):
            self._fs.fs.delete(staged, False)
            raise RuntimeError(f"version {number} of {self.path} was committed concurrently")
        return number

    def superseded(self) -> list[str]:
        """Folders of snapshots that are not in force: earlier versions and stopped writes."""
        current = self.note().get("snapshot")
        return [f"{self.path}/{n}" for n in self._fs.list_names() if n.startswith("v") and n != current]

    def drop_superseded(self) -> list[str]:
        """Remove the superseded snapshots that this program wrote; returns those left."""
        for path in self.superseded():
            if path in _written:
                self._fs.fs.delete(self._fs.path(path.rpartition("/")[2]), True)
        return self.superseded()
