"""Runnable analytics beyond the eight insight reports: quality, time, fares and taxis.

Same conventions as :mod:`faretrail.plans.insights`: each query takes a session and
a data folder, and each ``*_SQL`` constant restates the result in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import INTENDED
from faretrail.operators import activity, fares, quality, temporal
from faretrail.operators.cleaning import forget_taxis, parse_forget_list
from faretrail.operators.geocoding import dedup_lookup
from faretrail.plans.insights import (
    exact_mean_sql,
    folder_forget,
    folder_inputs,
    stored_copy,
    folder_trips,
    folder_zones,
    clean_coded_df,
    clean_intended_df,
    geocoded_intended_df,
)
from faretrail.plans.prepare import (
    CODED_CTES,
    FORGET_IDS_CTE,
    INTENDED_CTES,
    PERIOD_SQL,
    ZONE_KEYS_CTE,
    decode_cell_sql,
    forgotten_removed,
)
from faretrail.session import fresh_folder

TRIP_COLS_SQL = (
    "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "pickup_longitude, pickup_latitude, rate_code_id, store_and_forward, dropoff_longitude, "
    "dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, total_amount, pickup_h3_index, dropoff_h3_index, taxi_id"
)

DEDUP_LOOKUP_SQL_CTE = f"""{ZONE_KEYS_CTE},
lookup AS (
    SELECT cell, zone, borough FROM zone_keys
    WHERE cell IS NOT NULL AND zone IS NOT NULL AND borough IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY zone, borough) = 1
)"""


def period_trips_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-period trips without forgotten taxis (the intended rows, labels unused)."""
    return forgotten_removed(folder_inputs(spark, data_dir), INTENDED)


def all_trips_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip without forgotten taxis, any period."""
    return forget_taxis(folder_trips(spark, data_dir), parse_forget_list(folder_forget(spark, data_dir)))


PERIOD_FORGOTTEN_CTE = f"""{FORGET_IDS_CTE},
kept AS (
    SELECT * FROM taxi_trips t WHERE {PERIOD_SQL}
      AND NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id)
)"""

ALL_FORGOTTEN_CTE = f"""{FORGET_IDS_CTE},
kept AS (
    SELECT * FROM taxi_trips t
    WHERE NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id)
)"""


# ---------------------------------------------------------------- data quality


def trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows failing each data-quality rule."""
    return quality.trip_quality_audit(folder_trips(spark, data_dir), dedup_lookup(folder_zones(spark, data_dir)))


def _cell_known_sql(column: str) -> str:
    return f"EXISTS (SELECT 1 FROM lookup l WHERE l.cell = {decode_cell_sql(column)})"


_RULES = [
    "pickup_null", "dropoff_null", "dropoff_before_pickup", "pickup_outside_period",
    "distance_missing", "distance_out_of_range", "fare_missing", "taxi_missing",
    "pickup_cell_invalid", "dropoff_cell_invalid", "pickup_cell_unknown", "dropoff_cell_unknown",
]

_FLAG_COLUMNS_SQL = f"""tpep_pickup_datetime IS NULL AS pickup_null,
      tpep_dropoff_datetime IS NULL AS dropoff_null,
      coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false) AS dropoff_before_pickup,
      coalesce(NOT ({PERIOD_SQL}), false) AS pickup_outside_period,
      (trip_distance IS NULL OR isnan(trip_distance)) AS distance_missing,
      coalesce(NOT isnan(trip_distance) AND (trip_distance < 0 OR trip_distance > 65), false) AS distance_out_of_range,
      (fare_amount IS NULL OR isnan(fare_amount)) AS fare_missing,
      taxi_id IS NULL AS taxi_missing,
      {decode_cell_sql('pickup_h3_index')} IS NULL AS pickup_cell_invalid,
      {decode_cell_sql('dropoff_h3_index')} IS NULL AS dropoff_cell_invalid,
      ({decode_cell_sql('pickup_h3_index')} IS NOT NULL AND NOT {_cell_known_sql('pickup_h3_index')}) AS pickup_cell_unknown,
      ({decode_cell_sql('dropoff_h3_index')} IS NOT NULL AND NOT {_cell_known_sql('dropoff_h3_index')}) AS dropoff_cell_unknown"""

_FLAG_COUNTS_SQL = ",\n    ".join(f"count(*) FILTER (WHERE {r}) AS {r}" for r in _RULES)

TRIP_QUALITY_AUDIT_SQL = f"""WITH {DEDUP_LOOKUP_SQL_CTE},
flags AS (SELECT {_FLAG_COLUMNS_SQL} FROM taxi_trips)
SELECT rule, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
  SELECT {_FLAG_COUNTS_SQL} FROM flags
) UNPIVOT (failing_rows FOR rule IN (*))
UNION ALL
SELECT 'repeated_row', CAST((SELECT count(*) FROM taxi_trips)
                            - (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_trips)) AS BIGINT)"""


def invalid_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits trips into a valid table and a quarantine; returns the quarantine."""
    _, quarantined = quality.split_quarantine(folder_trips(spark, data_dir), fresh_folder(spark, "trip-quality"))
    return spark.read.parquet(quarantined)


INVALID_TRIP_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT {TRIP_COLS_SQL},
    CASE
      WHEN tpep_pickup_datetime IS NULL THEN 'pickup_null'
      WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
      WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 OR trip_distance > 65 THEN 'distance_invalid'
      WHEN {decode_cell_sql('pickup_h3_index')} IS NULL THEN 'pickup_cell_invalid'
      WHEN {decode_cell_sql('dropoff_h3_index')} IS NULL THEN 'dropoff_cell_invalid'
    END AS reason
  FROM taxi_trips) WHERE reason IS NOT NULL"""


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip row, written as a table."""
    return stored_copy(spark, quality.duplicate_free(folder_trips(spark, data_dir)), "deduplicated-trips")


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"


def repeated_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis reported more than once at one pickup instant."""
    return quality.repeated_trip_keys(folder_trips(spark, data_dir))


REPEATED_TRIP_KEYS_SQL = """WITH d AS (
    SELECT *, count(*) AS copies FROM taxi_trips
    WHERE taxi_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT taxi_id, tpep_pickup_datetime, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM d GROUP BY 1, 2 HAVING sum(copies) > 1"""


def unmatched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip cell texts that get no label, with reason and trip count."""
    return quality.unmatched_cells(folder_trips(spark, data_dir), dedup_lookup(folder_zones(spark, data_dir)))


UNMATCHED_CELLS_SQL = f"""WITH {DEDUP_LOOKUP_SQL_CTE},
texts AS (
    SELECT 'pickup' AS role, pickup_h3_index AS cell_text, count(*) AS trips
    FROM taxi_trips WHERE pickup_h3_index IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'dropoff', dropoff_h3_index, count(*) FROM taxi_trips
    WHERE dropoff_h3_index IS NOT NULL GROUP BY 2
),
decoded AS (SELECT *, {decode_cell_sql('cell_text')} AS cell FROM texts)
SELECT role, cell_text,
       CASE WHEN cell IS NULL THEN 'invalid' ELSE 'unknown' END AS reason, trips
FROM decoded d
WHERE cell IS NULL OR NOT EXISTS (SELECT 1 FROM lookup l WHERE l.cell = d.cell)"""


def zone_lookup_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup lines with a problem, written as a quarantine table."""
    return stored_copy(spark, quality.zone_lookup_issues(folder_zones(spark, data_dir)), "lookup-issues")


ZONE_LOOKUP_ISSUES_SQL = r"""WITH keyed AS (
    SELECT *, TRY_CAST(regexp_extract(h3_index, '^\s*([0-9]{1,19})\s*$', 1) AS BIGINT) AS cell
    FROM taxi_zones
),
conflicts AS (
    SELECT cell FROM keyed
    WHERE cell IS NOT NULL AND zone IS NOT NULL AND borough IS NOT NULL
    GROUP BY cell HAVING count(DISTINCT (zone, borough)) > 1
)
SELECT * FROM (
  SELECT h3_index, zone, borough, location_id,
         CASE WHEN cell IS NULL THEN 'bad_key'
              WHEN zone IS NULL OR borough IS NULL THEN 'missing_label'
              WHEN cell IN (SELECT cell FROM conflicts) THEN 'conflict' END AS issue
  FROM keyed) WHERE issue IS NOT NULL"""


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-period trips by whether each end got a label."""
    g = geocoded_intended_df(spark, data_dir)
    return g.groupBy(
        (F.col("pickup_zone").isNotNull() & F.col("pickup_borough").isNotNull()).alias(
            "pickup_labelled"
        ),
        (F.col("dropoff_zone").isNotNull() & F.col("dropoff_borough").isNotNull()).alias(
            "dropoff_labelled"
        ),
    ).agg(F.count(F.lit(1)).alias("trips"))


LABEL_COVERAGE_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL AS pickup_labelled,
       dropoff_zone IS NOT NULL AND dropoff_borough IS NOT NULL AS dropoff_labelled,
       count(*) AS trips
FROM geocoded GROUP BY 1, 2"""


def idle_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup zones that no clean trip starts or ends in."""
    pairs = dedup_lookup(folder_zones(spark, data_dir)).select("zone", "borough").distinct()
    clean = clean_intended_df(spark, data_dir)
    ends = F.array(
        *[F.struct(F.col(f"{end}_zone").alias("zone"), F.col(f"{end}_borough").alias("borough")) for end in ("pickup", "dropoff")]
    )
    used = clean.select(F.inline(ends)).distinct()
    return pairs.join(used, on=["zone", "borough"], how="left_anti")


IDLE_ZONES_SQL = f"""WITH {INTENDED_CTES}
SELECT DISTINCT zone, borough FROM lookup l
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.pickup_zone = l.zone AND c.pickup_borough = l.borough)
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.dropoff_zone = l.zone AND c.dropoff_borough = l.borough)"""


# ---------------------------------------------------------------- demand over time


def zone_hour_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per pickup zone and hour of day."""
    return temporal.zone_hour_pickups(clean_intended_df(spark, data_dir))


ZONE_HOUR_PICKUPS_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_zone, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS pickups
FROM clean GROUP BY 1, 2"""


def borough_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per pickup borough and calendar date of the clean trips."""
    return temporal.borough_daily_pickups(clean_intended_df(spark, data_dir))


BOROUGH_DAILY_PICKUPS_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS pickups
FROM clean GROUP BY 1, 2"""


def weekday_hour_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per ISO weekday and hour over the dates with trips in that slot."""
    return temporal.weekday_hour_average(clean_intended_df(spark, data_dir))


WEEKDAY_HOUR_AVERAGE_SQL = f"""WITH {INTENDED_CTES},
slots AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h,
                 count(*) AS n FROM clean GROUP BY 1, 2)
SELECT CAST(isodow(d) AS INTEGER) AS weekday, h AS hour_of_day, avg(n) AS average_trips, count(*) AS dates
FROM slots GROUP BY 1, 2"""


def hourly_average_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per pickup borough and hour over the dates with trips in that slot."""
    return temporal.hourly_average_by_borough(clean_intended_df(spark, data_dir))


HOURLY_AVERAGE_BY_BOROUGH_SQL = f"""WITH {INTENDED_CTES},
slots AS (SELECT pickup_borough, CAST(tpep_pickup_datetime AS DATE) AS d,
                 CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS n
          FROM clean GROUP BY 1, 2, 3)
SELECT pickup_borough, hour_of_day, avg(n) AS average_trips FROM slots GROUP BY 1, 2"""


def daily_trips_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date with the running total over the period."""
    return temporal.daily_trips_cumulative(clean_intended_df(spark, data_dir))


DAILY_TRIPS_CUMULATIVE_SQL = f"""WITH {INTENDED_CTES},
daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM clean GROUP BY 1)
SELECT pickup_date, trips, CAST(sum(trips) OVER (ORDER BY pickup_date) AS BIGINT) AS cumulative_trips FROM daily"""


def rolling_7day_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per zone with the total over the trailing seven days."""
    return temporal.rolling_7day_zone_pickups(clean_intended_df(spark, data_dir))


ROLLING_7DAY_ZONE_PICKUPS_SQL = f"""WITH {INTENDED_CTES},
daily AS (SELECT pickup_zone, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS pickups
          FROM clean GROUP BY 1, 2)
SELECT a.pickup_zone, a.pickup_date, a.pickups,
       CAST((SELECT sum(b.pickups) FROM daily b WHERE b.pickup_zone = a.pickup_zone
             AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date) AS BIGINT) AS pickups_7d
FROM daily a"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month of all non-forgotten trips: trips, taxis and mean charge."""
    return temporal.monthly_summary(all_trips_kept(spark, data_dir))


MONTHLY_SUMMARY_SQL = f"""WITH {ALL_FORGOTTEN_CTE}
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips,
       count(DISTINCT taxi_id) AS taxis, {exact_mean_sql('total_amount')} AS average_total_amount
FROM kept GROUP BY 1"""


def zone_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by pickups within each calendar month (legacy clean trips)."""
    return temporal.zone_rank_by_month(clean_coded_df(spark, data_dir))


ZONE_RANK_BY_MONTH_SQL = f"""WITH {CODED_CTES},
m AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, pickup_zone, count(*) AS pickups
      FROM clean WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY pickups DESC) AS INTEGER) AS rank FROM m"""


def peak_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour (ties kept) of each pickup zone."""
    return temporal.peak_hour_per_zone(clean_intended_df(spark, data_dir))


PEAK_HOUR_PER_ZONE_SQL = f"""SELECT pickup_zone, hour_of_day, pickups FROM ({ZONE_HOUR_PICKUPS_SQL})
QUALIFY pickups = max(pickups) OVER (PARTITION BY pickup_zone)"""


def top_pickup_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest pickup zones of each borough, ties kept."""
    return temporal.top_pickup_zones_per_borough(clean_intended_df(spark, data_dir), 5)


TOP_PICKUP_ZONES_PER_BOROUGH_SQL = f"""WITH {INTENDED_CTES},
c AS (SELECT pickup_borough, pickup_zone, count(*) AS pickups FROM clean GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY pickups DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5"""


def zone_share_of_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's share of its borough's pickups."""
    return temporal.zone_share_of_borough(clean_intended_df(spark, data_dir))


ZONE_SHARE_OF_BOROUGH_SQL = f"""WITH {INTENDED_CTES},
c AS (SELECT pickup_borough, pickup_zone, count(*) AS pickups FROM clean GROUP BY 1, 2)
SELECT *, pickups / sum(pickups) OVER (PARTITION BY pickup_borough) AS share FROM c"""


def same_zone_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the share of trips that end in the same zone."""
    return temporal.same_zone_trip_share(clean_intended_df(spark, data_dir))


SAME_ZONE_TRIP_SHARE_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_zone, count(*) AS trips, count(*) FILTER (WHERE dropoff_zone = pickup_zone) AS same_zone_trips,
       same_zone_trips / trips AS share
FROM clean GROUP BY 1"""


def trip_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean and longest duration in minutes per pickup zone."""
    return temporal.trip_duration_by_zone(clean_intended_df(spark, data_dir))


_SECS_SQL = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"

TRIP_DURATION_BY_ZONE_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_zone, count(*) AS trips,
       CAST(sum({_SECS_SQL}) AS DOUBLE) / (count(*) * 60) AS average_duration_minutes,
       max({_SECS_SQL}) / 60.0 AS max_duration_minutes
FROM clean WHERE tpep_dropoff_datetime >= tpep_pickup_datetime GROUP BY 1"""


# ---------------------------------------------------------------- fares


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean charge and mean distance per (pickup, dropoff) borough pair."""
    return fares.borough_flow_matrix(clean_intended_df(spark, data_dir))


BOROUGH_FLOW_MATRIX_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_borough, dropoff_borough, count(*) AS trips,
       {exact_mean_sql('total_amount')} AS average_total_fare,
       {exact_mean_sql('trip_distance')} AS average_trip_distance
FROM clean GROUP BY 1, 2"""


def route_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed zone pair: trips, mean charge, distance and duration."""
    return fares.route_fare_stats(clean_intended_df(spark, data_dir))


ROUTE_FARE_STATS_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_zone, dropoff_zone, count(*) AS trips,
       {exact_mean_sql('total_amount')} AS average_total_fare,
       {exact_mean_sql('trip_distance')} AS average_trip_distance,
       CAST(sum({_SECS_SQL}) FILTER (WHERE tpep_dropoff_datetime >= tpep_pickup_datetime) AS DOUBLE)
         / (count(*) FILTER (WHERE tpep_dropoff_datetime >= tpep_pickup_datetime) * 60) AS average_duration_minutes
FROM clean GROUP BY 1, 2"""


def fare_by_distance_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean charge per pickup borough and whole-mile distance."""
    return fares.fare_by_distance_by_borough(clean_intended_df(spark, data_dir))


FARE_BY_DISTANCE_BY_BOROUGH_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_borough, CAST(round(trip_distance, 0) AS INTEGER) AS trip_distance, count(*) AS trips,
       {exact_mean_sql('total_amount')} AS average_total_fare
FROM clean GROUP BY 1, 2"""


def median_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median charge per pickup zone."""
    m = fares.median_by_group(clean_intended_df(spark, data_dir), "pickup_zone", "total_amount")
    return m.withColumnRenamed("median", "median_total_amount")


MEDIAN_FARE_BY_ZONE_SQL = f"""WITH {INTENDED_CTES},
v AS (SELECT pickup_zone, total_amount AS x,
             row_number() OVER (PARTITION BY pickup_zone ORDER BY total_amount) AS r,
             count(*) OVER (PARTITION BY pickup_zone) AS n
      FROM clean WHERE total_amount IS NOT NULL AND NOT isnan(total_amount))
SELECT pickup_zone, max(n) AS values,
       (max(x) FILTER (WHERE r = (n + 1) // 2) + max(x) FILTER (WHERE r = n // 2 + 1)) / 2 AS median_total_amount
FROM v GROUP BY 1"""


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose charge is over three standard deviations from their distance bucket's mean."""
    return fares.fare_anomalies(clean_intended_df(spark, data_dir))


FARE_ANOMALIES_SQL = f"""WITH {INTENDED_CTES},
rows AS (SELECT *, CASE WHEN round(trip_distance, 0) = 0 THEN 0.0 ELSE round(trip_distance, 0) END AS b
         FROM clean WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
s AS (SELECT b, CAST(count(*) AS HUGEINT) AS n,
             sum(CAST(total_amount AS DECIMAL(18,2))) AS s1,
             sum(CAST(total_amount AS DECIMAL(18,2)) * CAST(total_amount AS DECIMAL(18,2))) AS s2
      FROM rows GROUP BY b),
st AS (SELECT b, CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) AS bucket_mean,
              sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS sd FROM s)
SELECT taxi_id, tpep_pickup_datetime, trip_distance, total_amount, bucket_mean,
       (total_amount - bucket_mean) / sd AS z_score
FROM rows JOIN st USING (b) WHERE sd > 0 AND abs((total_amount - bucket_mean) / sd) > 3"""


def fare_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of charge against distance per pickup borough."""
    return fares.fare_distance_regression(clean_intended_df(spark, data_dir))


FARE_DISTANCE_REGRESSION_SQL = f"""WITH {INTENDED_CTES},
s AS (SELECT pickup_borough, count(*) AS n,
             sum(CAST(trip_distance AS DECIMAL(18,2))) AS sx, sum(CAST(total_amount AS DECIMAL(18,2))) AS sy,
             sum(CAST(trip_distance AS DECIMAL(18,2)) * CAST(trip_distance AS DECIMAL(18,2))) AS sxx,
             sum(CAST(total_amount AS DECIMAL(18,2)) * CAST(total_amount AS DECIMAL(18,2))) AS syy,
             sum(CAST(trip_distance AS DECIMAL(18,2)) * CAST(total_amount AS DECIMAL(18,2))) AS sxy
      FROM clean WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) GROUP BY 1),
v AS (SELECT *, CAST(n * sxx - sx * sx AS DOUBLE) AS vxx, CAST(n * syy - sy * sy AS DOUBLE) AS vyy,
             CAST(n * sxy - sx * sy AS DOUBLE) AS vxy FROM s)
SELECT pickup_borough, n,
       CASE WHEN vxx <> 0 THEN vxy / vxx END AS slope,
       CASE WHEN vxx <> 0 THEN (CAST(sy AS DOUBLE) - (vxy / vxx) * CAST(sx AS DOUBLE)) / n END AS intercept,
       CASE WHEN vxx <> 0 AND vyy <> 0 THEN (vxy * vxy) / (vxx * vyy) END AS r2
FROM v"""


# ---------------------------------------------------------------- taxis


def taxi_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi over the study period: trips, active days, revenue, first and last pickup."""
    return activity.taxi_activity(period_trips_kept(spark, data_dir))


_REVENUE_SQL = (
    "CASE WHEN count(*) FILTER (WHERE isnan(total_amount)) > 0 THEN 'NaN'::DOUBLE "
    "ELSE CAST(sum(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS DECIMAL(18,2))) AS DOUBLE) END"
)

TAXI_ACTIVITY_SQL = f"""WITH {PERIOD_FORGOTTEN_CTE}
SELECT taxi_id, count(*) AS trips, count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS active_days,
       {_REVENUE_SQL} AS revenue,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM kept WHERE taxi_id IS NOT NULL GROUP BY 1"""


def top_taxis_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten taxis with the highest study-period revenue, ties kept."""
    return activity.top_taxis_by_revenue(period_trips_kept(spark, data_dir), 10)


TOP_TAXIS_BY_REVENUE_SQL = f"""WITH {PERIOD_FORGOTTEN_CTE},
r AS (SELECT taxi_id, {_REVENUE_SQL} AS revenue FROM kept WHERE taxi_id IS NOT NULL GROUP BY 1),
k AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM r WHERE revenue IS NOT NULL)
SELECT * FROM k WHERE rank <= 10"""


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxi's shifts: runs of trips with no gap over an hour without a passenger."""
    return activity.taxi_shifts(period_trips_kept(spark, data_dir))


def forgotten_taxi_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows of every taxi on the forget list (0 when none), for the removal record."""
    return activity.forgotten_taxi_trip_counts(
        folder_trips(spark, data_dir), parse_forget_list(folder_forget(spark, data_dir))
    )


FORGOTTEN_TAXI_TRIP_COUNTS_SQL = f"""WITH {FORGET_IDS_CTE}
SELECT f.taxi_id, CAST((SELECT count(*) FROM taxi_trips t WHERE t.taxi_id = f.taxi_id) AS BIGINT) AS trips
FROM forget_ids f"""


TAXI_SHIFTS_SQL = f"""WITH {PERIOD_FORGOTTEN_CTE},
r AS (SELECT taxi_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM kept
      WHERE taxi_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
        AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime),
m AS (SELECT *, max(d) OVER (PARTITION BY taxi_id ORDER BY p, d
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_end FROM r),
f AS (SELECT *, CASE WHEN last_end IS NULL OR p > last_end + INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS opens FROM m),
g AS (SELECT *, sum(opens) OVER (PARTITION BY taxi_id ORDER BY p, d ROWS UNBOUNDED PRECEDING) AS shift FROM f)
SELECT taxi_id, min(p) AS shift_start, max(d) AS shift_end, count(*) AS trips FROM g GROUP BY taxi_id, shift"""


# ---------------------------------------------------------------- further reports


def tip_share_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping by payment type and pickup borough over the clean study-period trips."""
    return fares.tip_share_by_payment(clean_intended_df(spark, data_dir))


TIP_SHARE_BY_PAYMENT_TYPE_SQL = f"""WITH {INTENDED_CTES},
t AS (SELECT *, fare_amount IS NOT NULL AND NOT isnan(fare_amount)
                AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) AS both_present FROM clean)
SELECT payment_type, pickup_borough, count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       {exact_mean_sql('tip_amount')} AS average_tip,
       CASE WHEN sum(CAST(fare_amount AS DECIMAL(18,2))) FILTER (WHERE both_present) <> 0 THEN
         CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) FILTER (WHERE both_present) AS DOUBLE)
         / CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) FILTER (WHERE both_present) AS DOUBLE) END AS tip_share
FROM t GROUP BY 1, 2"""


def hourly_speed_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles per hour of moving clean trips per pickup borough and hour of day."""
    return temporal.hourly_speed_by_borough(clean_intended_df(spark, data_dir))


HOURLY_SPEED_BY_BOROUGH_SQL = f"""WITH {INTENDED_CTES}
SELECT pickup_borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) * 3600.0 / CAST(sum({_SECS_SQL}) AS DOUBLE) AS miles_per_hour
FROM clean WHERE tpep_dropoff_datetime IS NOT NULL AND {_SECS_SQL} > 0 AND trip_distance > 0 GROUP BY 1, 2"""


def vendor_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows failing each data-quality rule, per reporting vendor."""
    return quality.vendor_quality_audit(folder_trips(spark, data_dir), dedup_lookup(folder_zones(spark, data_dir)))


VENDOR_QUALITY_AUDIT_SQL = f"""WITH {DEDUP_LOOKUP_SQL_CTE},
flags AS (SELECT vendor_id, {_FLAG_COLUMNS_SQL} FROM taxi_trips),
counts AS (SELECT vendor_id, {_FLAG_COUNTS_SQL} FROM flags GROUP BY vendor_id)
SELECT vendor_id, rule, CAST(failing_rows AS BIGINT) AS failing_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE vendor_id) INTO NAME rule VALUE failing_rows)
UNION ALL
SELECT vendor_id, 'repeated_row', CAST(sum(copies - 1) AS BIGINT)
FROM (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL) GROUP BY vendor_id"""


def busiest_cell_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour, trips into or out of the busiest pickup cell of the clean trips."""
    return temporal.busiest_cell_by_hour(clean_intended_df(spark, data_dir))


_PICKUP_CELL_SQL = decode_cell_sql("pickup_h3_index")
_DROPOFF_CELL_SQL = decode_cell_sql("dropoff_h3_index")

BUSIEST_CELL_HOURLY_SUMMARY_SQL = f"""WITH {INTENDED_CTES},
cells AS (SELECT *, {_PICKUP_CELL_SQL} AS pcell, {_DROPOFF_CELL_SQL} AS dcell FROM clean),
busiest AS (
    SELECT pcell AS cell FROM cells WHERE pcell IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, cell LIMIT 1
),
hits AS (SELECT cells.*, busiest.cell FROM cells JOIN busiest ON cells.pcell = busiest.cell OR cells.dcell = busiest.cell)
SELECT cell, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       count(*) FILTER (WHERE pcell = cell) AS pickups,
       count(*) FILTER (WHERE dcell = cell) AS dropoffs,
       {exact_mean_sql('total_amount')} AS average_total_fare,
       CAST(sum({_SECS_SQL}) FILTER (WHERE tpep_dropoff_datetime >= tpep_pickup_datetime) AS DOUBLE)
         / (count(*) FILTER (WHERE tpep_dropoff_datetime >= tpep_pickup_datetime) * 60) AS average_duration_minutes
FROM hits GROUP BY 1, 2"""
