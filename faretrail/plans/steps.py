"""Single steps of the preparation chain as runnable queries, and sink round trips.

Each step of the job can be run on its own over a data folder, which is how a data
team inspects what one step does to the whole table. The round-trip queries write a
table through the CSV report sink and read it back, to show that text (commas,
quotes, accents, long names) survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.functions.cells import decode_hex_cell, parse_decimal_cell
from faretrail.operators.cleaning import forget_taxis, parse_forget_list, within_period, within_range
from faretrail.operators.geocoding import geocode, lookup_lines
from faretrail.plans.insights import folder_forget, folder_trips, folder_zones
from faretrail.plans.prepare import FORGET_IDS_CTE, PERIOD_SQL, ZONE_KEYS_CTE, decode_cell_sql
from faretrail.schemas import ZONE_COLUMNS
from faretrail.session import fresh_folder
from faretrail.sources.reports import read_report, write_report


def scan_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table conformed to the 22-column schema."""
    return folder_trips(spark, data_dir)


SCAN_TRIPS_PARQUET_SQL = "SELECT * FROM taxi_trips"


def scan_zones_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell lookup as text columns, by header name."""
    return folder_zones(spark, data_dir)


SCAN_ZONES_CSV_SQL = "SELECT h3_index, zone, borough, location_id FROM taxi_zones"


def scan_forget_list_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forget list as text."""
    return folder_forget(spark, data_dir)


SCAN_FORGET_LIST_CSV_SQL = "SELECT taxi_id FROM forget_requests"


def sink_csv_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup written as one ordered CSV file and read back."""
    zones = folder_zones(spark, data_dir)
    folder = fresh_folder(spark, "lookup-csv")
    write_report(zones, folder, order_by=ZONE_COLUMNS)
    return read_report(spark, folder, zones.schema)


SINK_CSV_SINGLE_FILE_SQL = SCAN_ZONES_CSV_SQL


def sink_csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup written over an earlier report in the same folder, then read back."""
    zones = folder_zones(spark, data_dir)
    folder = fresh_folder(spark, "lookup-csv")
    write_report(zones.select(*[F.lit("stale").alias(c) for c in ZONE_COLUMNS]), folder)
    write_report(zones, folder)
    return read_report(spark, folder, zones.schema)


SINK_CSV_OVERWRITE_SQL = SCAN_ZONES_CSV_SQL


def filter_pickup_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up from 2015-01-15 00:00:00 to 2015-02-15 00:00:00 inclusive."""
    return within_period(folder_trips(spark, data_dir))


FILTER_PICKUP_PERIOD_SQL = f"SELECT * FROM taxi_trips WHERE {PERIOD_SQL}"


def filter_distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose distance lies from 0 to 65 miles inclusive."""
    return within_range(folder_trips(spark, data_dir))


FILTER_DISTANCE_RANGE_SQL = (
    "SELECT * FROM taxi_trips WHERE trip_distance BETWEEN 0 AND 65 AND NOT isnan(trip_distance)"
)


def forget_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip (any period) whose taxi is not on the forget list."""
    return forget_taxis(folder_trips(spark, data_dir), parse_forget_list(folder_forget(spark, data_dir)))


FORGET_ANTI_JOIN_SQL = f"""WITH {FORGET_IDS_CTE}
SELECT * FROM taxi_trips t WHERE NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id)"""


def geocode_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips without forgotten taxis with pickup labels from every well-formed lookup line."""
    kept = forget_anti_join(spark, data_dir)
    return geocode(kept, lookup_lines(folder_zones(spark, data_dir)), "pickup")


GEOCODE_PICKUP_SQL = f"""WITH {FORGET_IDS_CTE},
{ZONE_KEYS_CTE},
kept AS (SELECT t.*, {decode_cell_sql('t.pickup_h3_index')} AS _pc FROM taxi_trips t
         WHERE NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id))
SELECT k.* EXCLUDE (_pc), z.zone AS pickup_zone, z.borough AS pickup_borough
FROM kept k LEFT JOIN (SELECT * FROM zone_keys WHERE cell IS NOT NULL) z ON z.cell = k._pc"""


def normalize_cell_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cell text of trips (base 16) and lookup (base 10) with its common
    bigint key, or NULL when the text is not a well-formed id."""
    trips = folder_trips(spark, data_dir)
    texts = trips.select(F.col("pickup_h3_index").alias("cell_text")).union(
        trips.select(F.col("dropoff_h3_index").alias("cell_text"))
    )
    trip_keys = (
        texts.where(F.col("cell_text").isNotNull())
        .distinct()
        .select(F.lit("trips").alias("source"), "cell_text", decode_hex_cell("cell_text").alias("cell"))
    )
    lookup_keys = (
        folder_zones(spark, data_dir)
        .where(F.col("h3_index").isNotNull())
        .select(F.col("h3_index").alias("cell_text"))
        .distinct()
        .select(F.lit("lookup").alias("source"), "cell_text", parse_decimal_cell("cell_text").alias("cell"))
    )
    return trip_keys.unionByName(lookup_keys)


NORMALIZE_CELL_KEYS_SQL = rf"""SELECT DISTINCT 'trips' AS source, cell_text, {decode_cell_sql('cell_text')} AS cell
FROM (SELECT pickup_h3_index AS cell_text FROM taxi_trips UNION ALL SELECT dropoff_h3_index FROM taxi_trips)
WHERE cell_text IS NOT NULL
UNION ALL
SELECT DISTINCT 'lookup', h3_index, TRY_CAST(regexp_extract(h3_index, '^\s*([0-9]{{1,19}})\s*$', 1) AS BIGINT)
FROM taxi_zones WHERE h3_index IS NOT NULL"""
