"""Stored rows in folders by date, so that a change rewrites only the dates it touches.

Which folders hold a date is published in one step through the commit log of
:class:`SnapshotTable`, so readers and a restarted job see all of a change or nothing.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.sources.tables import SnapshotTable, list_folder, remove_written, written

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
#: Rows of a date, about, that one task compares and writes as one file.
FILE_ROWS = 250_000


class DatedTable:
    """Rows with a date each, which may be null, kept in folders below ``path``.

    ``day`` is the date as an expression over the columns of ``schema``. One job writes at a
    time. Folders that are no longer in use are removed if this program wrote them; ``unused``
    lists the others.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day: Column):
        self.spark, self.path, self.schema, self.day = spark, path.rstrip("/"), schema, day
        self.log = SnapshotTable(spark, self.path)

    def folders(self) -> dict[str, list[str]]:
        """The folders in use by date, as text."""
        return self.log.note().get("dates", {})

    def read(self, days: list[date | None] | None = None) -> DataFrame:
        """The stored rows, or only those of ``days``; no other date's files are read."""
        folders = self.folders()
        chosen = folders if days is None else {_name(d) for d in days} & set(folders)
        paths = [f"{self.path}/{folder}" for name in sorted(chosen) for folder in folders[name]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, rows: DataFrame) -> None:
        """Add each distinct row that isn't stored yet, in new files; stored files stay as they are.

        Rows compare as in grouping: null equals null, and NaN equals NaN. Only the stored rows
        of the same dates are read. One shuffle brings equal rows together and the rows of a
        date into few files.
        """
        names = self.schema.names
        days = [row.day for row in rows.select(self.day.alias("day")).distinct().collect()]
        if not days:
            return
        both = rows.select(*names, F.lit(False).alias("_stored")).union(
            self.read(days).select(*names, F.lit(True))
        )
        most, total = both.groupBy(self.day).agg(F.count("*").alias("n")).agg(F.max("n"), F.sum("n")).first()
        exact = [f.name for f in self.schema.fields if not isinstance(f.dataType, T.DoubleType)]
        dealt = both.withColumns(
            {"_day": self.day, "_file": F.pmod(F.xxhash64(*exact), F.lit(1 + most // FILE_ROWS))}
        ).repartition(max(self.spark.sparkContext.defaultParallelism, 1 + total // FILE_ROWS), "_day", "_file")
        per_row = dealt.groupBy(*names, "_day", "_file").agg(F.bool_or("_stored").alias("_stored"))
        new, folders = self._write(per_row.where("NOT _stored")), self.folders()
        if new:
            merged = {name: folders.get(name, []) + new.get(name, []) for name in {*folders, *new}}
            self.log.commit(None, {"dates": merged})

    def rewrite(self, days: list[date | None], rows: DataFrame) -> None:
        """Replace all rows of ``days`` by ``rows``, which have no other dates.

        ``rows`` should come straight from ``read``: its tasks hold few dates each, so they are
        written as they lie.
        """
        new, gone = self._write(rows), {_name(d) for d in days}
        kept = {name: folders for name, folders in self.folders().items() if name not in gone}
        self.log.commit(None, {"dates": kept | new})
        remove_written(self.spark, self.unused())

    def unused(self) -> list[str]:
        """Folders that hold no current rows: replaced ones and those of stopped jobs."""
        used = {folder for folders in self.folders().values() for folder in folders}
        loads = [name for name in list_folder(self.spark, self.path) if name.startswith("rows-")]
        found = [f"{load}/{day}" for load in loads for day in list_folder(self.spark, f"{self.path}/{load}") if "=" in day]
        return [f"{self.path}/{folder}" for folder in found if folder not in used]

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Write ``rows`` to a new folder per date; each task writes a file per date that it has."""
        load = f"rows-{uuid.uuid4().hex}"
        dated = rows.select(*self.schema.names, self.day.alias("_day"))
        dated.write.partitionBy("_day").parquet(written(f"{self.path}/{load}"))
        days = [name for name in list_folder(self.spark, f"{self.path}/{load}") if name.startswith("_day=")]
        return {name.removeprefix("_day="): [f"{load}/{name}"] for name in days}


def _name(day: date | None) -> str:
    return _NO_DATE if day is None else day.isoformat()
