"""Maintenance of stored trip tables: removing forgotten taxis in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrail.operators.cleaning import forget_taxis, parse_forget_list
from faretrail.session import fresh_folder
from faretrail.sources.readers import read_forget_list, read_trips
from faretrail.sources.tables import SnapshotTable


def forget_in_place(spark: SparkSession, table_path: str, forget: DataFrame) -> DataFrame:
    """Rewrite the stored trip table without the trips of listed taxis.

    The new version is written beside the current one and published atomically, so a
    stop mid-run leaves the old table in force. A malformed forget-list entry fails
    the rewrite before anything is published. Earlier versions that this program wrote are
    then removed from the storage, so the trips are gone from the table's files too. If
    files of earlier programs still hold them, an error names the folders to remove; the
    table itself is in force without the trips by then. Returns one row: rows_before,
    rows_after, rows_removed. Running it again removes nothing more and writes no new version.
    """
    table = SnapshotTable(spark, table_path)
    current = table.read()
    before = current.count()
    kept = forget_taxis(current, parse_forget_list(forget))
    after = kept.count()
    if after < before:
        table.commit(kept, {"operation": "forget"})
    if left := table.drop_superseded():
        raise RuntimeError(f"remove these earlier versions, which may hold forgotten trips: {left}")
    return spark.createDataFrame(
        [(before, after, before - after)], "rows_before long, rows_after long, rows_removed long"
    )


def stored_trip_table(spark: SparkSession, sf_dir: str) -> str:
    """Copy the folder's trips into a new stored table; returns its path."""
    path = fresh_folder(spark, "stored-trips")
    SnapshotTable(spark, path).commit(
        read_trips(spark, f"{sf_dir}/taxi_trips.parquet"), {"operation": "load"}
    )
    return path


def forget_trips_in_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the trips as a table, removes forgotten taxis from it and counts the rows."""
    table = stored_trip_table(spark, sf_dir)
    return forget_in_place(spark, table, read_forget_list(spark, f"{sf_dir}/forget_requests.parquet"))


FORGET_TRIPS_IN_PLACE_SQL = """WITH forget_ids AS (
    SELECT DISTINCT CAST(trim(taxi_id) AS BIGINT) AS taxi_id FROM forget_requests WHERE taxi_id IS NOT NULL
)
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed FROM (
  SELECT (SELECT count(*) FROM taxi_trips) AS rows_before,
         (SELECT count(*) FROM taxi_trips t
          WHERE NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id)) AS rows_after
)"""
