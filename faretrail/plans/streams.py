"""Runnable streaming queries over a data folder.

Each query streams the folder's trip file to completion into fresh folders below
the session's shared work folder (its checkpoint and its sink) and returns the
final content of the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrail.plans.analytics import DEDUPE_TRIPS_SQL, TAXI_SHIFTS_SQL
from faretrail.plans.insights import folder_forget, folder_zones
from faretrail.plans.prepare import (
    FORGET_IDS_CTE,
    GEOCODED_TRIPS_INTENDED_SQL,
    INTENDED_CTES,
    geocoded_ctes,
)
from faretrail.session import fresh_folder
from faretrail.sources.tables import SnapshotTable
from faretrail.streaming import jobs


def _trips_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/taxi_trips.parquet"


def _table_or_empty(spark: SparkSession, table: SnapshotTable, schema: str) -> DataFrame:
    return table.read() if table.note().get("snapshot") else spark.createDataFrame([], schema)


def stream_geocode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled study-period trips appended from the trip stream."""
    work = fresh_folder(spark, "stream-geocode")
    jobs.stream_geocode(
        spark, _trips_path(data_dir), folder_zones(spark, data_dir), folder_forget(spark, data_dir),
        f"{work}/sink", f"{work}/checkpoint",
    )
    return spark.read.parquet(f"{work}/sink")


def stream_forget_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed trips of taxis not on the forget list."""
    work = fresh_folder(spark, "stream-forget")
    jobs.stream_forget(
        spark, _trips_path(data_dir), folder_forget(spark, data_dir), f"{work}/sink", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/sink")


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copies of every distinct streamed trip row."""
    work = fresh_folder(spark, "stream-dedupe")
    jobs.stream_dedupe(spark, _trips_path(data_dir), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def stream_hourly_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and one-hour window, maintained from the trip stream."""
    work = fresh_folder(spark, "stream-hourly")
    table = jobs.stream_hourly_zone_pickups(
        spark, _trips_path(data_dir), folder_zones(spark, data_dir), folder_forget(spark, data_dir),
        f"{work}/table", f"{work}/checkpoint",
    )
    return _table_or_empty(
        spark, table, "window_start timestamp_ntz, pickup_zone string, pickups bigint"
    )


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips per zone pair, maintained from the trip stream."""
    work = fresh_folder(spark, "stream-routes")
    table = jobs.stream_route_counts(
        spark, _trips_path(data_dir), folder_zones(spark, data_dir), folder_forget(spark, data_dir),
        f"{work}/table", f"{work}/checkpoint",
    )
    return _table_or_empty(spark, table, "pickup_zone string, dropoff_zone string, trips bigint")


def stream_taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi shifts maintained from the trip stream."""
    work = fresh_folder(spark, "stream-shifts")
    table = jobs.stream_taxi_shifts(
        spark, _trips_path(data_dir), folder_forget(spark, data_dir), f"{work}/work", f"{work}/checkpoint"
    )
    return _table_or_empty(
        spark, table, "taxi_id int, shift_start timestamp_ntz, shift_end timestamp_ntz, trips bigint"
    )


def stream_late_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips arriving more than an hour behind the newest pickup already seen."""
    work = fresh_folder(spark, "stream-late")
    late = jobs.stream_late_trips(spark, _trips_path(data_dir), f"{work}/work", f"{work}/checkpoint")
    if late is None:
        return spark.createDataFrame(
            [], "taxi_id int, tpep_pickup_datetime timestamp_ntz, high_water_mark timestamp_ntz, "
            "minutes_late double, batch_id int"
        )
    return late


def incremental_zone_pickup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups per zone, merged into a stored table file by file."""
    work = fresh_folder(spark, "incremental-pickups")
    table = jobs.incremental_zone_pickups(
        spark, _trips_path(data_dir), folder_zones(spark, data_dir), folder_forget(spark, data_dir),
        f"{work}/table", f"{work}/checkpoint", f"{work}/files",
    )
    return _table_or_empty(spark, table, "pickup_zone string, pickups bigint")


# Equivalent SQL: the final sink content equals these batch results over the whole table.

STREAM_GEOCODE_TRIPS_SQL = GEOCODED_TRIPS_INTENDED_SQL

STREAM_FORGET_FILTER_SQL = f"""WITH {FORGET_IDS_CTE}
SELECT * FROM taxi_trips t WHERE NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id)"""

STREAM_DEDUPE_TRIPS_SQL = DEDUPE_TRIPS_SQL

STREAM_HOURLY_ZONE_PICKUPS_SQL = f"""WITH {geocoded_ctes(period=False, dedup=True)}
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, pickup_zone, count(*) AS pickups
FROM geocoded WHERE tpep_pickup_datetime IS NOT NULL AND pickup_zone IS NOT NULL GROUP BY 1, 2"""

STREAM_ROUTE_COUNTS_SQL = f"""WITH {geocoded_ctes(period=False, dedup=True)}
SELECT pickup_zone, dropoff_zone, count(*) AS trips
FROM geocoded WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2"""

STREAM_TAXI_SHIFTS_SQL = TAXI_SHIFTS_SQL

INCREMENTAL_ZONE_PICKUP_TOTALS_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_zone, count(*) AS pickups FROM clean GROUP BY 1"""


def stream_taxi_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each taxi last set down a passenger, kept from the trip stream."""
    work = fresh_folder(spark, "stream-last-position")
    board = jobs.stream_last_positions(
        spark, _trips_path(data_dir), folder_zones(spark, data_dir), folder_forget(spark, data_dir),
        f"{work}/board", f"{work}/checkpoint",
    )
    schema = "taxi_id int, last_pickup timestamp_ntz, last_dropoff timestamp_ntz, dropoff_zone string, dropoff_borough string"
    return _table_or_empty(spark, board, schema)


STREAM_TAXI_LAST_POSITION_SQL = f"""WITH {geocoded_ctes(period=False, dedup=True)}
SELECT taxi_id, tpep_pickup_datetime AS last_pickup, tpep_dropoff_datetime AS last_dropoff, dropoff_zone, dropoff_borough
FROM geocoded
WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY tpep_pickup_datetime DESC, tpep_dropoff_datetime DESC,
                           dropoff_zone NULLS LAST, dropoff_borough NULLS LAST) = 1"""
