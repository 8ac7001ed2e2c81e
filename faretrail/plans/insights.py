"""Runnable queries over an exported data folder: prepared tables, audits and insights.

Each function takes a session and the folder holding ``taxi_trips``, ``taxi_zones``
and ``forget_requests`` and returns a DataFrame. Queries whose product is a stored
table or a CSV report write it below the session's shared work folder and return
what was written, read back with its schema. Each ``*_SQL`` constant states the same
result in DuckDB's dialect; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import CODED, INTENDED, PERIOD_END, PERIOD_START
from faretrail.functions.cells import decode_hex_cell
from faretrail.operators import audits, reports
from faretrail.operators.cleaning import parse_forget_list, within_period
from faretrail.operators.geocoding import dedup_lookup
from faretrail.plans.prepare import (
    CODED_CTES,
    FORGET_IDS_CTE,
    INTENDED_CTES,
    PERIOD_SQL,
    ZONE_KEYS_CTE,
    clean_from_geocoded,
    geocoded_trips,
)
from faretrail.schemas import PICKUP, TRIP_COLUMNS
from faretrail.session import fresh_folder
from faretrail.sources.readers import load_folder, read_forget_list, read_trips, read_zones
from faretrail.sources.reports import read_report, write_report


def folder_inputs(spark: SparkSession, data_dir: str):
    return load_folder(spark, data_dir)


def stored_copy(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh work folder and read it back."""
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def reported_copy(spark: SparkSession, df: DataFrame, purpose: str, order_by) -> DataFrame:
    """Write ``df`` as a single-file CSV report and read it back with its schema."""
    folder = fresh_folder(spark, purpose)
    write_report(df, folder, order_by=order_by)
    return read_report(spark, folder, df.schema)


def folder_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, f"{data_dir.rstrip('/')}/taxi_trips.parquet")


def folder_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, f"{data_dir.rstrip('/')}/taxi_zones.parquet")


def folder_forget(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_forget_list(spark, f"{data_dir.rstrip('/')}/forget_requests.parquet")


# ---------------------------------------------------------------- prepared tables


def geocoded_intended_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoded_trips(folder_inputs(spark, data_dir), INTENDED)


def clean_intended_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_from_geocoded(geocoded_intended_df(spark, data_dir), INTENDED)


def geocoded_coded_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoded_trips(folder_inputs(spark, data_dir), CODED)


def clean_coded_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_from_geocoded(geocoded_coded_df(spark, data_dir), CODED)


def geocoded_trips_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-period trips without forgotten taxis, labelled at both ends; stored."""
    return stored_copy(spark, geocoded_intended_df(spark, data_dir), "geocoded-trips")


def clean_trips_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully labelled study-period trips within the distance limit; stored."""
    return stored_copy(spark, clean_intended_df(spark, data_dir), "clean-trips")


def geocoded_trips_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips without forgotten taxis, labelled through every lookup line."""
    return geocoded_coded_df(spark, data_dir)


def clean_trips_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the coded labelled trips with all four labels present."""
    return clean_coded_df(spark, data_dir)


# ---------------------------------------------------------------- lookup and forget list


def zone_lookup_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable row per cell: cell, zone, borough."""
    return dedup_lookup(folder_zones(spark, data_dir))


ZONE_LOOKUP_DEDUP_SQL = f"""WITH {ZONE_KEYS_CTE}
SELECT cell, zone, borough FROM zone_keys
WHERE cell IS NOT NULL AND zone IS NOT NULL AND borough IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell ORDER BY zone, borough) = 1"""


def forget_list_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxi ids of the forget list; fails on a malformed entry."""
    return parse_forget_list(folder_forget(spark, data_dir))


FORGET_LIST_PARSED_SQL = f"WITH {FORGET_IDS_CTE} SELECT taxi_id FROM forget_ids"


def cell_key_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null trip cell text with its 64-bit cell, or NULL."""
    trips = folder_trips(spark, data_dir)
    texts = trips.select(F.col("pickup_h3_index").alias("cell_text")).union(
        trips.select(F.col("dropoff_h3_index").alias("cell_text"))
    )
    return (
        texts.where(F.col("cell_text").isNotNull())
        .distinct()
        .select("cell_text", decode_hex_cell(F.col("cell_text")).alias("cell"))
    )


CELL_KEY_DECODE_SQL = r"""SELECT cell_text,
       TRY_CAST('0x' || regexp_extract(cell_text, '^\s*(?:0[xX])?([0-9a-fA-F]{1,16})\s*$', 1) AS BIGINT) AS cell
FROM (SELECT pickup_h3_index AS cell_text FROM taxi_trips
      UNION SELECT dropoff_h3_index FROM taxi_trips)
WHERE cell_text IS NOT NULL"""


# ---------------------------------------------------------------- audits


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest pickup and latest dropoff of the study-period trips."""
    return audits.time_extent(within_period(folder_trips(spark, data_dir), PICKUP, PERIOD_START, PERIOD_END))


TIME_EXTENT_SQL = f"""SELECT min(tpep_pickup_datetime) AS min_date, max(tpep_dropoff_datetime) AS max_date
FROM taxi_trips WHERE {PERIOD_SQL}"""


def distinct_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxi ids of the trip table, NULL counting as one."""
    return audits.distinct_count(folder_trips(spark, data_dir), "taxi_id", "taxi_ids")


DISTINCT_TAXIS_SQL = "SELECT count(*) AS taxi_ids FROM (SELECT DISTINCT taxi_id FROM taxi_trips)"


def forget_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxis before and after forgetting, and trip rows removed."""
    return audits.forget_audit(folder_trips(spark, data_dir), parse_forget_list(folder_forget(spark, data_dir)))


FORGET_AUDIT_SQL = f"""WITH {FORGET_IDS_CTE},
per_taxi AS (
    SELECT taxi_id, count(*) AS n,
           EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id) AS listed
    FROM taxi_trips t GROUP BY taxi_id
)
SELECT count(*) AS ids_before,
       count(*) FILTER (WHERE NOT listed) AS ids_after,
       count(*) FILTER (WHERE listed) AS ids_removed,
       CAST(coalesce(sum(n) FILTER (WHERE listed), 0) AS BIGINT) AS rows_removed
FROM per_taxi"""


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the coded labelled trips before and after the label filter."""
    return audits.completeness_audit(geocoded_coded_df(spark, data_dir))


COMPLETENESS_AUDIT_SQL = f"""WITH {CODED_CTES}
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL
                        AND dropoff_zone IS NOT NULL AND dropoff_borough IS NOT NULL) AS rows_after,
       rows_before - rows_after AS rows_dropped
FROM geocoded"""


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five study-period trips in a fixed total order."""
    return audits.preview(within_period(folder_trips(spark, data_dir)), 5)


_PREVIEW_ORDER_SQL = ", ".join(
    f"{c} NULLS FIRST" for c in [PICKUP] + [c for c in TRIP_COLUMNS if c != PICKUP]
)
PREVIEW_TRIPS_SQL = f"""SELECT * FROM taxi_trips WHERE {PERIOD_SQL}
ORDER BY {_PREVIEW_ORDER_SQL} LIMIT 5"""


# ---------------------------------------------------------------- insights


def exact_mean_sql(column: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({column})) > 0 THEN 'NaN'::DOUBLE "
        f"ELSE CAST(sum(CAST(CASE WHEN isnan({column}) THEN NULL ELSE {column} END AS DECIMAL(18,2))) AS DOUBLE)"
        f" / count({column}) END"
    )


def rounded_mean_sql(column: str, places: int) -> str:
    m = 10**places
    s = f"sum(CAST(CAST(CASE WHEN isnan({column}) THEN NULL ELSE {column} END AS DECIMAL(18,2)) * 100 AS HUGEINT))"
    n = f"count({column})"
    return (
        f"CASE WHEN count(*) FILTER (WHERE isnan({column})) > 0 THEN 'NaN'::DOUBLE "
        f"WHEN {n} = 0 THEN NULL "
        f"ELSE CAST(sign({s}) * ((2 * abs({s}) * {m} + 100 * {n}) // (200 * {n})) AS DOUBLE) / {m} + 0.0 END"
    )


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 1 as coded: mean fare and trips per whole-mile distance; CSV report."""
    df = reports.fare_by_distance(geocoded_coded_df(spark, data_dir), "fare_amount")
    return reported_copy(spark, df, "fare-by-distance", ["trip_distance"])


FARE_BY_DISTANCE_SQL = f"""WITH {CODED_CTES}
SELECT CASE WHEN round(trip_distance, 0) = 0 THEN 0.0 ELSE round(trip_distance, 0) END AS trip_distance,
       {exact_mean_sql('fare_amount')} AS average_total_fare,
       count(*) AS number_of_trips
FROM geocoded GROUP BY 1"""


def fare_by_distance_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 1 within 0 to 65 miles, with an integer bucket; CSV report."""
    df = reports.fare_by_distance_bounded(geocoded_coded_df(spark, data_dir), "fare_amount")
    return reported_copy(spark, df, "fare-by-distance-bounded", ["trip_distance"])


FARE_BY_DISTANCE_BOUNDED_SQL = f"""WITH {CODED_CTES}
SELECT CAST(round(trip_distance, 0) AS INTEGER) AS trip_distance,
       {exact_mean_sql('fare_amount')} AS average_total_fare,
       count(*) AS number_of_trips
FROM geocoded WHERE trip_distance BETWEEN 0 AND 65 AND NOT isnan(trip_distance) GROUP BY 1"""


def pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 2: pickups per zone, busiest first; CSV report."""
    df = reports.pickup_counts(clean_coded_df(spark, data_dir), "zone")
    return reported_copy(spark, df, "pickups-by-zone", [F.desc("number_of_pickups"), "zone"])


PICKUPS_BY_ZONE_SQL = f"""WITH {CODED_CTES}
SELECT pickup_zone AS zone, count(*) AS number_of_pickups FROM clean GROUP BY 1"""


def pickups_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 3: pickups per borough, busiest first; CSV report."""
    df = reports.pickup_counts(clean_coded_df(spark, data_dir), "borough")
    return reported_copy(spark, df, "pickups-by-borough", [F.desc("number_of_pickups"), "borough"])


PICKUPS_BY_BOROUGH_SQL = f"""WITH {CODED_CTES}
SELECT pickup_borough AS borough, count(*) AS number_of_pickups FROM clean GROUP BY 1"""


def _area_sql(ctes: str, role: str, level: str, fare: str) -> str:
    return f"""WITH {ctes}
SELECT {role}_{level} AS {level}, count(*) AS number_of_dropoffs,
       {rounded_mean_sql(fare, 2)} AS average_total_fare,
       {rounded_mean_sql('trip_distance', 1)} AS average_trip_distance
FROM clean GROUP BY 1"""


def pickup_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 4 as coded: per pickup zone, trips, mean fare and distance; CSV report."""
    df = reports.area_stats(clean_coded_df(spark, data_dir), "zone", "pickup", "fare_amount")
    return reported_copy(spark, df, "pickup-zone-stats", None)


PICKUP_ZONE_STATS_SQL = _area_sql(CODED_CTES, "pickup", "zone", "fare_amount")


def pickup_borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 5 as coded: per pickup borough, ordered by borough; CSV report."""
    df = reports.area_stats(clean_coded_df(spark, data_dir), "borough", "pickup", "fare_amount")
    return reported_copy(spark, df, "pickup-borough-stats", ["borough"])


PICKUP_BOROUGH_STATS_SQL = _area_sql(CODED_CTES, "pickup", "borough", "fare_amount")


def dropoff_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 4 as specified: per dropoff zone, mean total charged; CSV report."""
    df = reports.area_stats(clean_intended_df(spark, data_dir), "zone", "dropoff", "total_amount")
    return reported_copy(spark, df, "dropoff-zone-stats", ["zone"])


DROPOFF_ZONE_STATS_SQL = _area_sql(INTENDED_CTES, "dropoff", "zone", "total_amount")


def dropoff_borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 5 as specified: per dropoff borough, ordered by borough; CSV report."""
    df = reports.area_stats(clean_intended_df(spark, data_dir), "borough", "dropoff", "total_amount")
    return reported_copy(spark, df, "dropoff-borough-stats", ["borough"])


DROPOFF_BOROUGH_STATS_SQL = _area_sql(INTENDED_CTES, "dropoff", "borough", "total_amount")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per directed zone pair of the coded clean trips."""
    return reports.route_counts(clean_coded_df(spark, data_dir))


ROUTE_COUNTS_SQL = f"""WITH {CODED_CTES}
SELECT pickup_zone, dropoff_zone, count(*) AS number_of_dropoffs FROM clean GROUP BY 1, 2"""


def route_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route ranked within its pickup zone by trip count, without a cut."""
    return reports.rank_routes(reports.route_counts(clean_coded_df(spark, data_dir)))


ROUTE_RANKS_SQL = f"""WITH {CODED_CTES},
routes AS (SELECT pickup_zone, dropoff_zone, count(*) AS number_of_dropoffs FROM clean GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY pickup_zone ORDER BY number_of_dropoffs DESC) AS INTEGER) AS rank
FROM routes"""


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 6: the five most frequent dropoff zones per pickup zone; CSV report."""
    df = reports.top_destinations(clean_coded_df(spark, data_dir), 5)
    return reported_copy(spark, df, "top-destinations", ["pickup_zone", "rank", "dropoff_zone"])


TOP_DESTINATIONS_SQL = f"SELECT * FROM ({ROUTE_RANKS_SQL}) WHERE rank <= 5"


def hourly_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 7 as coded: trips per hour of day, as a double; CSV report."""
    df = reports.hourly_trips(clean_coded_df(spark, data_dir), per_day=False)
    return reported_copy(spark, df, "hourly-trip-totals", ["hour_of_day"])


HOURLY_TRIP_TOTALS_SQL = f"""WITH {CODED_CTES}
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, CAST(count(*) AS DOUBLE) AS average_trips
FROM clean GROUP BY 1"""


def hourly_trip_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 7 as specified: mean trips per hour over dates with trips; CSV report."""
    df = reports.hourly_trips(clean_intended_df(spark, data_dir), per_day=True)
    return reported_copy(spark, df, "hourly-trip-average", ["hour_of_day"])


HOURLY_TRIP_AVERAGE_SQL = f"""WITH {INTENDED_CTES},
slots AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
                 count(*) AS n FROM clean GROUP BY 1, 2)
SELECT hour_of_day, avg(n) AS average_trips FROM slots GROUP BY 1"""

