"""Runnable statements over a data folder, each with its equivalent SQL in DuckDB's dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretrail.config import CODED, INTENDED, JobConfig
from faretrail.operators import restatement, statements
from faretrail.plans import insights
from faretrail.plans.insights import clean_intended_df, exact_mean_sql, folder_inputs, stored_copy
from faretrail.plans.job import report_columns, report_frames
from faretrail.plans.prepare import CODED_CTES, INTENDED_CTES, clean_from_geocoded, geocoded_trips
from faretrail.session import stored


def weekly_revenue_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, taxis and revenue per week, borough and zone, with subtotals and a grand total."""
    return statements.weekly_revenue(clean_intended_df(spark, data_dir))


WEEKLY_REVENUE_STATEMENT_SQL = f"""WITH {INTENDED_CTES}
SELECT CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start, pickup_borough, pickup_zone,
       count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE isfinite(total_amount)) AS DOUBLE) AS revenue
FROM clean GROUP BY ROLLUP (week_start, pickup_borough, pickup_zone)"""


def daily_demand_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's pickups per borough beside what is usual for that weekday."""
    return statements.daily_deviation(clean_intended_df(spark, data_dir))


DAILY_DEMAND_DEVIATION_SQL = f"""WITH {INTENDED_CTES},
days AS (
    SELECT pickup_borough, CAST(unnest(generate_series(DATE '2015-01-15', DATE '2015-02-14', INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT pickup_borough FROM clean WHERE tpep_pickup_datetime < TIMESTAMP '2015-02-15')
),
counts AS (
    SELECT d.pickup_borough, day, count(c.pickup_borough) AS pickups
    FROM days d LEFT JOIN clean c ON c.pickup_borough = d.pickup_borough AND CAST(c.tpep_pickup_datetime AS DATE) = day
    GROUP BY ALL
),
usual AS (
    SELECT a.pickup_borough, a.day AS pickup_date, a.pickups, median(b.pickups) AS usual_pickups
    FROM counts a JOIN counts b
      ON a.pickup_borough = b.pickup_borough AND dayofweek(a.day) = dayofweek(b.day) AND a.day != b.day
    GROUP BY ALL
)
SELECT *, CASE WHEN usual_pickups != 0 THEN pickups / usual_pickups - 1 END AS deviation FROM usual"""


def anonymous_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts and mean charges that each rest on five taxis or more; stored as a table."""
    return stored_copy(spark, statements.anonymous_counts(clean_intended_df(spark, data_dir)), "anonymous-trips")


ANONYMOUS_TRIP_RELEASE_SQL = f"""WITH {INTENDED_CTES},
hourly AS (SELECT *, hour(tpep_pickup_datetime)::INT AS hour_of_day FROM clean),
taxis AS (
    SELECT pickup_zone, dropoff_zone, hour_of_day, count(DISTINCT taxi_id) AS n FROM hourly GROUP BY ALL
),
leveled AS (
    SELECT CASE WHEN n >= 5 THEN 'zone' ELSE 'borough' END AS level,
           CASE WHEN n >= 5 THEN pickup_zone ELSE pickup_borough END AS origin,
           CASE WHEN n >= 5 THEN dropoff_zone ELSE dropoff_borough END AS destination,
           hour_of_day, taxi_id, total_amount
    FROM hourly JOIN taxis USING (pickup_zone, dropoff_zone, hour_of_day)
)
SELECT level, origin, destination, hour_of_day, count(*) AS trips, {exact_mean_sql("total_amount")} AS average_total_fare
FROM leveled GROUP BY level, origin, destination, hour_of_day HAVING count(DISTINCT taxi_id) >= 5"""


REPORT_NAMES = ["insight1", "insight1_filtered", *(f"insight{n}" for n in range(2, 8))]


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the reports with the legacy semantics beside the one that the specification asks for."""

    def version(config: JobConfig) -> dict[str, DataFrame]:
        labelled = stored(report_columns(geocoded_trips(folder_inputs(spark, data_dir), config), config), "labelled-trips")
        frames = report_frames(labelled, clean_from_geocoded(labelled, config), config)
        return dict(zip(REPORT_NAMES, (frame for frame, _ in frames.values()), strict=True))

    return restatement.restated(version(CODED), version(INTENDED))


def _corrected_sql(sql: str) -> str:
    return sql.replace(CODED_CTES, INTENDED_CTES).replace("fare_amount", "total_amount")


def _figures_sql(name: str, keys: tuple[str, str, str], measures: str, published: str, corrected: str) -> str:
    place, destination, bucket = keys
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, {place}::VARCHAR AS place, {destination}::VARCHAR AS destination, "
        f"{bucket}::DOUBLE AS bucket, '{measure}' AS measure, {side} AS side, {measure}::DOUBLE AS value FROM ({sql})"
        for measure in measures.split()
        for side, sql in ((1, published), (2, corrected))
    )


_FARES = "average_total_fare number_of_trips"
_AREAS = "number_of_dropoffs average_total_fare average_trip_distance"
_REPORTS_SQL = [
    (("NULL", "NULL", "trip_distance"), _FARES, insights.FARE_BY_DISTANCE_SQL, None),
    (("NULL", "NULL", "trip_distance"), _FARES, insights.FARE_BY_DISTANCE_BOUNDED_SQL, None),
    (("zone", "NULL", "NULL"), "number_of_pickups", insights.PICKUPS_BY_ZONE_SQL, None),
    (("borough", "NULL", "NULL"), "number_of_pickups", insights.PICKUPS_BY_BOROUGH_SQL, None),
    (("zone", "NULL", "NULL"), _AREAS, insights.PICKUP_ZONE_STATS_SQL, insights.DROPOFF_ZONE_STATS_SQL),
    (("borough", "NULL", "NULL"), _AREAS, insights.PICKUP_BOROUGH_STATS_SQL, insights.DROPOFF_BOROUGH_STATS_SQL),
    (("pickup_zone", "dropoff_zone", "NULL"), "number_of_dropoffs rank", insights.TOP_DESTINATIONS_SQL, None),
    (("NULL", "NULL", "hour_of_day"), "average_trips", insights.HOURLY_TRIP_TOTALS_SQL, insights.HOURLY_TRIP_AVERAGE_SQL),
]
_ALL_FIGURES_SQL = " UNION ALL ".join(
    _figures_sql(name, keys, measures, published, corrected or _corrected_sql(published))
    for name, (keys, measures, published, corrected) in zip(REPORT_NAMES, _REPORTS_SQL, strict=True)
)
REPORT_RESTATEMENT_SQL = f"""SELECT report, place, destination, bucket, measure,
       max(value) FILTER (WHERE side = 1) AS published, max(value) FILTER (WHERE side = 2) AS corrected
FROM ({_ALL_FIGURES_SQL}) GROUP BY ALL"""
