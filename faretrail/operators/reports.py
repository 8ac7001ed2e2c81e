"""The insight reports: fares by distance, activity by area, routes and hourly demand.

Every report is a grouped aggregate over the prepared trips. Spark computes each one
as a partial aggregate per task followed by a shuffle of at most one row per group
per task, so a borough or zone that holds most of the trips costs no more than any
other. Groups are bounded (zones, boroughs, hours, distance buckets), and so is every
report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.config import DISTANCE_HIGH, DISTANCE_LOW
from faretrail.functions.stats import exact_mean, rounded_exact_mean
from faretrail.operators.cleaning import within_range
from faretrail.schemas import PICKUP


def distance_bucket(column: str = "trip_distance") -> Column:
    """Distance rounded to whole miles, halves away from zero; -0.0 reads as 0.0."""
    b = F.round(F.col(column), 0)
    return F.when(b == 0, F.lit(0.0)).otherwise(b)


def fare_by_distance(df: DataFrame, fare: str = "fare_amount") -> DataFrame:
    """Per whole-mile distance: mean fare (unrounded) and number of trips.

    NULL and NaN distances form buckets of their own; trips with a NULL fare count
    but do not enter the mean.
    """
    return df.groupBy(distance_bucket().alias("trip_distance")).agg(
        exact_mean(fare).alias("average_total_fare"),
        F.count(F.lit(1)).alias("number_of_trips"),
    )


def fare_by_distance_bounded(
    df: DataFrame,
    fare: str = "fare_amount",
    low: float = DISTANCE_LOW,
    high: float = DISTANCE_HIGH,
) -> DataFrame:
    """:func:`fare_by_distance` over distances in [low, high], with an int bucket."""
    bounded = within_range(df, "trip_distance", low, high)
    return bounded.groupBy(
        F.round(F.col("trip_distance"), 0).cast("int").alias("trip_distance")
    ).agg(
        exact_mean(fare).alias("average_total_fare"),
        F.count(F.lit(1)).alias("number_of_trips"),
    )


def pickup_counts(df: DataFrame, level: str = "zone", role: str = "pickup") -> DataFrame:
    """Trips per ``{role}_{level}``: columns ``level`` and ``number_of_pickups``."""
    return df.groupBy(F.col(f"{role}_{level}").alias(level)).agg(
        F.count(F.lit(1)).alias("number_of_pickups")
    )


def area_stats(
    df: DataFrame, level: str = "zone", role: str = "pickup", fare: str = "fare_amount"
) -> DataFrame:
    """Per ``{role}_{level}``: trips, mean fare (2 places) and mean distance (1 place).

    The count column keeps the report's historical name ``number_of_dropoffs``
    whichever end the report groups by.
    """
    return df.groupBy(F.col(f"{role}_{level}").alias(level)).agg(
        F.count(F.lit(1)).alias("number_of_dropoffs"),
        rounded_exact_mean(fare, 2).alias("average_total_fare"),
        rounded_exact_mean("trip_distance", 1).alias("average_trip_distance"),
    )


def route_counts(df: DataFrame) -> DataFrame:
    """Trips per directed (pickup_zone, dropoff_zone) pair, as number_of_dropoffs."""
    return df.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("number_of_dropoffs")
    )


def rank_routes(routes: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 + pairs of the same pickup zone with a strictly larger count.

    The window runs over route counts (at most zones^2 rows), never over trips.
    """
    w = Window.partitionBy("pickup_zone").orderBy(F.col("number_of_dropoffs").desc())
    return routes.withColumn("rank", F.rank().over(w).cast("int"))


def top_destinations(df: DataFrame, k: int = 5) -> DataFrame:
    """Per pickup zone, the dropoff zones ranked at most ``k``; ties are all kept.

    With ``k`` a literal, Spark plans the cut as a window group limit, dropping rows
    that cannot reach rank ``k`` before the window is evaluated.
    """
    return rank_routes(route_counts(df)).where(F.col("rank") <= F.lit(k))


def hourly_trips(df: DataFrame, per_day: bool = False, column: str = PICKUP) -> DataFrame:
    """Trips per hour of day as ``average_trips`` (double).

    ``per_day=False`` gives the total per hour; ``per_day=True`` the mean count over
    the dates on which that hour had trips (dates without trips are not zeros).
    """
    hour = F.hour(F.col(column)).alias("hour_of_day")
    if not per_day:
        return df.groupBy(hour).agg(F.count(F.lit(1)).cast("double").alias("average_trips"))
    per_slot = df.groupBy(F.to_date(F.col(column)).alias("_date"), hour).agg(
        F.count(F.lit(1)).alias("_trips")
    )
    return per_slot.groupBy("hour_of_day").agg(F.avg("_trips").alias("average_trips"))
