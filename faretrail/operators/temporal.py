"""Demand over time: per hour, date, weekday and month, with rankings and windows.

Every window here runs over counts that were aggregated first (one row per zone and
day, per zone and hour, ...), never over trips, so a busy zone does not become a
busy window partition: its rows were already collapsed by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.cells import decode_hex_cell
from faretrail.functions.stats import exact_mean, exact_sum
from faretrail.schemas import DROPOFF, PICKUP


def _count(alias: str = "pickups"):
    return F.count(F.lit(1)).alias(alias)


def pickup_date():
    return F.to_date(F.col(PICKUP))


def pickup_hour():
    return F.hour(F.col(PICKUP))


def zone_hour_pickups(df: DataFrame) -> DataFrame:
    """Pickups per (pickup_zone, hour_of_day)."""
    return df.groupBy("pickup_zone", pickup_hour().alias("hour_of_day")).agg(_count())


def borough_daily_pickups(df: DataFrame) -> DataFrame:
    """Pickups per (pickup_borough, pickup_date)."""
    return df.groupBy("pickup_borough", pickup_date().alias("pickup_date")).agg(_count())


def weekday_hour_average(df: DataFrame) -> DataFrame:
    """Mean trips per (ISO weekday, hour) over the dates with trips in that slot."""
    slots = df.groupBy(pickup_date().alias("_date"), pickup_hour().alias("hour_of_day")).agg(
        _count("_trips")
    )
    return slots.groupBy(
        (F.weekday("_date") + 1).alias("weekday"), "hour_of_day"
    ).agg(F.avg("_trips").alias("average_trips"), F.count(F.lit(1)).alias("dates"))


def hourly_average_by_borough(df: DataFrame) -> DataFrame:
    """Mean trips per (pickup_borough, hour) over the dates with trips in that slot."""
    slots = df.groupBy(
        "pickup_borough", pickup_date().alias("_date"), pickup_hour().alias("hour_of_day")
    ).agg(_count("_trips"))
    return slots.groupBy("pickup_borough", "hour_of_day").agg(
        F.avg("_trips").alias("average_trips")
    )


def daily_trips_cumulative(df: DataFrame) -> DataFrame:
    """Trips per pickup date and the running total up to that date.

    The running total is a window over one row per date, so its single partition
    holds as many rows as the data has dates.
    """
    daily = df.groupBy(pickup_date().alias("pickup_date")).agg(_count("trips"))
    w = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_trips", F.sum("trips").over(w).cast("bigint"))


def rolling_7day_zone_pickups(df: DataFrame) -> DataFrame:
    """Daily pickups per zone and the total over that day and the six before it."""
    daily = df.groupBy("pickup_zone", pickup_date().alias("pickup_date")).agg(_count())
    w = (
        Window.partitionBy("pickup_zone")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily.withColumn("pickups_7d", F.sum("pickups").over(w).cast("bigint"))


def monthly_summary(trips: DataFrame) -> DataFrame:
    """Per pickup month: trips, distinct non-null taxis and mean total charged."""
    month = F.trunc(F.to_date(F.col(PICKUP)), "month").alias("month")
    return trips.groupBy(month).agg(
        _count("trips"),
        F.count_distinct("taxi_id").alias("taxis"),
        exact_mean("total_amount").alias("average_total_amount"),
    )


def zone_rank_by_month(df: DataFrame) -> DataFrame:
    """Pickups per (month, zone) and the zone's rank within its month."""
    month = F.trunc(F.to_date(F.col(PICKUP)), "month").alias("month")
    counts = df.where(F.col(PICKUP).isNotNull()).groupBy(month, "pickup_zone").agg(_count())
    w = Window.partitionBy("month").orderBy(F.col("pickups").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def peak_hour_per_zone(df: DataFrame) -> DataFrame:
    """The hour (or tied hours) with the most pickups in each zone."""
    counts = zone_hour_pickups(df)
    w = Window.partitionBy("pickup_zone")
    return (
        counts.withColumn("_max", F.max("pickups").over(w))
        .where(F.col("pickups") == F.col("_max"))
        .drop("_max")
    )


def top_pickup_zones_per_borough(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones of each borough, ties kept."""
    counts = df.groupBy("pickup_borough", "pickup_zone").agg(_count())
    w = Window.partitionBy("pickup_borough").orderBy(F.col("pickups").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def zone_share_of_borough(df: DataFrame) -> DataFrame:
    """Each pickup zone's pickups and share of its borough's pickups."""
    counts = df.groupBy("pickup_borough", "pickup_zone").agg(_count())
    w = Window.partitionBy("pickup_borough")
    return counts.withColumn("share", F.col("pickups") / F.sum("pickups").over(w))


def same_zone_trip_share(df: DataFrame) -> DataFrame:
    """Per pickup zone: trips, trips ending in the same zone, and their share."""
    return (
        df.groupBy("pickup_zone")
        .agg(
            _count("trips"),
            F.count(F.when(F.col("dropoff_zone") == F.col("pickup_zone"), 1)).alias(
                "same_zone_trips"
            ),
        )
        .withColumn("share", F.col("same_zone_trips") / F.col("trips"))
    )


def duration_seconds():
    """Seconds from pickup to dropoff (wall-clock, no time-zone shift)."""
    return F.timestamp_diff("SECOND", F.col(PICKUP), F.col(DROPOFF))


def trip_duration_by_zone(df: DataFrame) -> DataFrame:
    """Per pickup zone, over trips with a dropoff not before pickup: trips, mean and
    maximum duration in minutes."""
    valid = df.where(F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP)))
    secs = duration_seconds()
    return valid.groupBy("pickup_zone").agg(
        _count("trips"),
        (F.sum(secs).cast("double") / (F.count(F.lit(1)) * 60)).alias("average_duration_minutes"),
        (F.max(secs) / 60.0).alias("max_duration_minutes"),
    )


def hourly_speed_by_borough(df: DataFrame) -> DataFrame:
    """Mean travel speed (miles per hour) per pickup borough and hour of day.

    Over trips with a positive duration and distance: total miles divided by total
    hours, so long trips weigh by their length rather than each trip counting once.
    A congestion profile: low values mark slow hours.
    """
    secs = duration_seconds()
    moving = df.where(F.col(DROPOFF).isNotNull() & (secs > 0) & (F.col("trip_distance") > 0))
    return moving.groupBy("pickup_borough", pickup_hour().alias("hour_of_day")).agg(
        _count("trips"),
        (
            exact_sum("trip_distance")
            * 3600.0
            / F.sum(secs).cast("double")
        ).alias("miles_per_hour"),
    )


def busiest_cell_by_hour(df: DataFrame, fare: str = "total_amount") -> DataFrame:
    """Traffic through the busiest pickup cell, per hour of day of the pickup.

    The busiest cell is the decoded pickup cell with the most trips (the lowest cell
    number among equals), such as an airport rank. Every trip that starts or ends in
    it is summarised per pickup hour: trips, pickups and dropoffs there (a trip inside
    the cell counts as both), the mean charge, and the mean duration in minutes over
    trips whose dropoff is not before their pickup.

    The cell is found by an ordinary partial aggregate and enters the trip filter as
    a scalar subquery: one value, so no join and nothing collected by the caller.
    """
    cells = df.select(
        "*",
        decode_hex_cell(F.col("pickup_h3_index")).alias("_pickup_cell"),
        decode_hex_cell(F.col("dropoff_h3_index")).alias("_dropoff_cell"),
    )
    busiest = (
        cells.where(F.col("_pickup_cell").isNotNull())
        .groupBy("_pickup_cell")
        .agg(F.count(F.lit(1)).alias("_pickups"))
        .orderBy(F.col("_pickups").desc(), F.col("_pickup_cell").asc())
        .limit(1)
        .select("_pickup_cell")
        .scalar()
    )
    starts = F.col("_pickup_cell") == busiest
    ends = F.col("_dropoff_cell") == busiest
    secs = duration_seconds()
    timed = F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP))
    return (
        cells.where(starts | ends)
        .groupBy(busiest.alias("cell"), pickup_hour().alias("hour_of_day"))
        .agg(
            _count("trips"),
            F.count(F.when(starts, 1)).alias("pickups"),
            F.count(F.when(ends, 1)).alias("dropoffs"),
            exact_mean(fare).alias("average_total_fare"),
            (F.sum(F.when(timed, secs)).cast("double") / (F.count(F.when(timed, 1)) * 60)).alias(
                "average_duration_minutes"
            ),
        )
    )
