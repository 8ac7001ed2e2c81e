"""Models over trips with Spark ML: pickup hot spots, trip duration and demand.

Training runs as distributed Spark ML jobs; nothing is collected to the driver
except model parameters (k cluster centres, tree splits).
"""

from __future__ import annotations

import math
from datetime import datetime, time, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.config import PERIOD_END, PERIOD_START
from faretrail.operators.temporal import duration_seconds
from faretrail.schemas import DROPOFF, PICKUP
from faretrail.session import fresh_folder


def _valid_position(lon: str, lat: str):
    x, y = F.col(lon), F.col(lat)
    return (
        x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        & ~((x == 0) & (y == 0))
        & x.between(-180, 180) & y.between(-90, 90)
    )


def pickup_hot_spots(trips: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means clusters of pickup positions (positions without a fix are skipped).

    Output per cluster: cluster, center_longitude, center_latitude, pickups, and
    mean_distance_km, the mean distance of its pickups from the centre (a flat-earth
    approximation that is accurate over a city).
    """
    points = trips.where(_valid_position("pickup_longitude", "pickup_latitude")).select(
        "pickup_longitude", "pickup_latitude"
    )
    features = VectorAssembler(
        inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features"
    ).transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    centres = assigned.groupBy("cluster").agg(
        F.avg("pickup_longitude").alias("center_longitude"),
        F.avg("pickup_latitude").alias("center_latitude"),
        F.count(F.lit(1)).alias("pickups"),
    )
    # There are k centres, so each task gets them all, and no trip moves to its cluster.
    with_centre = assigned.join(F.broadcast(centres), on="cluster")
    km_per_deg = 111.32
    dx = (F.col("pickup_longitude") - F.col("center_longitude")) * km_per_deg * F.cos(
        F.radians(F.col("center_latitude"))
    )
    dy = (F.col("pickup_latitude") - F.col("center_latitude")) * km_per_deg
    spread = with_centre.groupBy("cluster", "center_longitude", "center_latitude", "pickups").agg(
        F.avg(F.sqrt(dx * dx + dy * dy)).alias("mean_distance_km")
    )
    return spread.select(
        F.col("cluster").cast("int").alias("cluster"),
        "center_longitude",
        "center_latitude",
        "pickups",
        "mean_distance_km",
    )


def duration_training_rows(df: DataFrame) -> DataFrame:
    """Labelled trips that take time, with what is known about them at the start."""
    return (
        df.where(F.col(DROPOFF).isNotNull() & F.col(PICKUP).isNotNull())
        .withColumn("duration_minutes", duration_seconds() / 60.0)
        .where("duration_minutes > 0")
        .select(
            F.hour(PICKUP).cast("double").alias("hour"),
            (F.weekday(F.to_date(PICKUP)) + 1).cast("double").alias("weekday"),
            F.col("trip_distance"),
            "pickup_zone",
            "dropoff_zone",
            "duration_minutes",
        )
    )


def trip_duration_model(
    df: DataFrame, seed: int = 11, test_fraction: float = 0.2, trees: int = 20, depth: int = 8
) -> DataFrame:
    """Train a random-forest duration model and report its held-out accuracy.

    The model learns the logarithm of the minutes, and all errors are in that unit: a trip
    whose meter ran for a year counts like any other instead of drowning them.
    Features: pickup hour, ISO weekday, distance, and for each end the mean of the training
    trips of its zone, so any number of zones will do; a zone without training trips counts
    as average. Returns one row: train_rows, test_rows, rmse, mae, r2 on the held-out split,
    and baseline_rmse, the error of always predicting the training mean.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "duration-rows")
    trips = duration_training_rows(df).withColumn("log_minutes", F.log("duration_minutes"))
    trips.withColumn("held_out", F.rand(seed) < test_fraction).write.parquet(path)
    rows = spark.read.parquet(path)
    train = rows.where("NOT held_out")
    train_rows, mean = train.agg(F.count(F.lit(1)), F.avg("log_minutes")).first()
    features = ["hour", "weekday", "trip_distance"]
    for zone in ("pickup_zone", "dropoff_zone"):
        usual = train.groupBy(zone).agg(F.avg("log_minutes").alias(f"{zone}_usual"))
        # One short row per zone: each task gets them all, so that a busy zone's trips stay spread.
        rows = rows.join(F.broadcast(usual), zone, "left").fillna(mean or 0.0, [f"{zone}_usual"])
        features.append(f"{zone}_usual")
    ready = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="log_minutes", numTrees=trees, maxDepth=depth, seed=seed
    )
    scored = forest.fit(ready.where("NOT held_out")).transform(ready.where("held_out"))
    label = F.col("log_minutes")
    error = label - F.col("prediction")
    return scored.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (1 - F.avg(error * error) / F.var_pop(label)).alias("r2"),
        F.sqrt(F.avg(F.pow(label - F.lit(mean), 2))).alias("baseline_rmse"),
    )


def weekly_demand_forecast(df: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Expected pickups per zone for each hour of the week after the study period.

    Seasonal average: for a zone, weekday and hour, the pickups in that slot over the whole
    days of the period divided by how many times that weekday occurs in it (days without
    pickups count as zero). The day that ``end`` opens is the first forecast; a pickup at
    that very instant belongs to it. Output: pickup_zone, forecast_hour (timestamp),
    expected_pickups.
    """
    day = F.to_date(PICKUP)
    opening = datetime.fromisoformat(start)
    first = opening.date() + timedelta(days=int(opening.time() > time()))
    last = datetime.fromisoformat(end).date() - timedelta(days=1)
    df = df.where(day.between(F.lit(first), F.lit(last)))
    slots = df.groupBy(
        "pickup_zone",
        (F.weekday(day) + 1).alias("weekday"),
        F.hour(PICKUP).alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("_pickups"))
    # How often each weekday occurs in the observed span, from the calendar itself.
    weekday_days = {}
    span_days = (last - first).days + 1
    for offset in range(span_days):
        wd = (first.weekday() + offset) % 7 + 1
        weekday_days[wd] = weekday_days.get(wd, 0) + 1
    days_of = F.create_map(*[F.lit(x) for kv in sorted(weekday_days.items()) for x in kv])
    averages = slots.select(
        "pickup_zone",
        "weekday",
        "hour_of_day",
        (F.col("_pickups") / days_of[F.col("weekday")]).alias("_avg"),
    )
    start = f"{last.isoformat()} 00:00:00"
    hours = F.sequence(
        F.to_timestamp_ntz(F.lit(start)) + F.expr("INTERVAL 1 DAY"),
        F.to_timestamp_ntz(F.lit(start)) + F.expr("INTERVAL 8 DAYS") - F.expr("INTERVAL 1 HOUR"),
        F.expr("INTERVAL 1 HOUR"),
    )
    grid = (
        df.select("pickup_zone")
        .distinct()
        .select("pickup_zone", F.explode(hours).alias("forecast_hour"))
        .withColumn("weekday", F.weekday(F.to_date("forecast_hour")) + 1)
        .withColumn("hour_of_day", F.hour("forecast_hour"))
    )
    return grid.join(averages, on=["pickup_zone", "weekday", "hour_of_day"], how="left").select(
        "pickup_zone",
        "forecast_hour",
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("expected_pickups"),
    )


def distance_limit(df: DataFrame, min_share: float = 1e-5) -> DataFrame:
    """Choose the upper distance limit for the bounded fare report.

    Trips are bucketed by whole mile. Starting at 0, buckets stay trustworthy while
    each holds at least ``min_share`` of the trips with a finite, non-negative
    distance (and at least one trip); the limit is the last bucket of that unbroken
    run. Past it buckets are missing or too thin for a meaningful mean, which is
    where absurd distances live. Output: one row with upper_limit, min_trips (the
    per-bucket threshold), trips, trips_within_limit and share_within_limit.
    """
    d = F.col("trip_distance")
    valid = df.where(d.isNotNull() & ~F.isnan(d) & (d >= 0))
    # One pass over the trips; everything below reads its stored counts.
    path = fresh_folder(df.sparkSession, "distance-buckets")
    valid.groupBy(F.round(d, 0).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(d <= F.round(d, 0), 1)).alias("up_to_bucket")
    ).write.parquet(path)
    buckets = df.sparkSession.read.parquet(path)
    totals = buckets.agg(F.sum("n").alias("trips")).first()
    trips = totals["trips"] or 0
    min_trips = max(1, math.ceil(min_share * trips))
    # Buckets are one row per whole mile present, so this window is small.
    run = (
        buckets.where(F.col("n") >= min_trips)
        .withColumn("_position", F.row_number().over(Window.orderBy("bucket")) - 1)
        .where(F.col("bucket") == F.col("_position"))
    )
    limit_row = run.agg(F.max("bucket").alias("upper_limit")).first()
    limit = int(limit_row["upper_limit"]) if limit_row["upper_limit"] is not None else 0
    within = F.when(F.col("bucket") < limit, F.col("n")).when(F.col("bucket") == limit, F.col("up_to_bucket"))
    return buckets.agg(
        F.lit(limit).alias("upper_limit"),
        F.lit(min_trips).cast("bigint").alias("min_trips"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("trips"),
        F.coalesce(F.sum(within), F.lit(0)).alias("trips_within_limit"),
    ).withColumn("share_within_limit", F.col("trips_within_limit") / F.col("trips"))
