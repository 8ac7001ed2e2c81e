"""Fare statistics: by route, by borough pair, medians, anomalies and regression.

Moments are summed as exact decimals (values are recorded in cents and hundredths
of a mile) and divided once, so results do not depend on how rows are split
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.config import DISTANCE_HIGH, DISTANCE_LOW
from faretrail.functions.stats import exact_mean, exact_sum
from faretrail.operators.cleaning import within_range
from faretrail.operators.reports import distance_bucket
from faretrail.operators.temporal import duration_seconds
from faretrail.schemas import DROPOFF, PICKUP


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


def _finite_values(df: DataFrame, c: str) -> DataFrame:
    return df.where(F.abs(F.col(c)) < float("inf"))


def borough_flow_matrix(df: DataFrame, fare: str = "total_amount") -> DataFrame:
    """Per (pickup_borough, dropoff_borough): trips, mean charge, mean distance."""
    return df.groupBy("pickup_borough", "dropoff_borough").agg(
        _count("trips"),
        exact_mean(fare).alias("average_total_fare"),
        exact_mean("trip_distance").alias("average_trip_distance"),
    )


def route_fare_stats(df: DataFrame, fare: str = "total_amount") -> DataFrame:
    """Per directed zone pair: trips, mean charge, distance and duration (minutes)."""
    secs = F.when(
        F.col(DROPOFF).isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP)), duration_seconds()
    )
    return df.groupBy("pickup_zone", "dropoff_zone").agg(
        _count("trips"),
        exact_mean(fare).alias("average_total_fare"),
        exact_mean("trip_distance").alias("average_trip_distance"),
        (F.sum(secs).cast("double") / (F.count(secs) * 60)).alias("average_duration_minutes"),
    )


def fare_by_distance_by_borough(df: DataFrame, fare: str = "total_amount") -> DataFrame:
    """Per (pickup_borough, whole-mile int bucket): trips and mean charge."""
    return df.groupBy(
        "pickup_borough", F.round(F.col("trip_distance"), 0).cast("int").alias("trip_distance")
    ).agg(_count("trips"), exact_mean(fare).alias("average_total_fare"))


def median_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (NULL and NaN skipped, repeats counted).

    Values are first collapsed to (group, value, copies), so a group's window holds
    its distinct values, not its rows; cumulative copies then locate the middle
    rank(s). Output: group, values (count), median.
    """
    present = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    hist = present.groupBy(group, value).agg(_count("_copies"))
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(group)
    ranked = (
        hist.withColumn("_upto", F.sum("_copies").over(ordered))
        .withColumn("_n", F.sum("_copies").over(whole))
        .withColumn("_from", F.col("_upto") - F.col("_copies") + 1)
    )
    low_rank = F.floor((F.col("_n") + 1) / 2)
    high_rank = F.floor(F.col("_n") / 2) + 1

    def holds(rank):
        return (F.col("_from") <= rank) & (rank <= F.col("_upto"))

    return ranked.groupBy(group).agg(
        F.max("_n").cast("bigint").alias("values"),
        ((F.max(F.when(holds(low_rank), F.col(value))) + F.max(F.when(holds(high_rank), F.col(value))))
         / 2).alias("median"),
    )


def fare_anomalies(
    df: DataFrame,
    fare: str = "total_amount",
    threshold: float = 3.0,
    low: float = DISTANCE_LOW,
    high: float = DISTANCE_HIGH,
) -> DataFrame:
    """Trips whose charge lies more than ``threshold`` population standard deviations
    from the mean charge of their whole-mile distance bucket.

    Only distances in [low, high] are scored (the clean table holds no others), so
    the bucket table has at most high - low + 2 rows whatever the data size, and it
    is broadcast to the trips. An infinite or missing charge takes no part.
    """
    rows = within_range(_finite_values(df, fare), "trip_distance", low, high).withColumn(
        "_bucket", distance_bucket()
    )
    stats = rows.groupBy("_bucket").agg(
        exact_mean(fare).alias("bucket_mean"),
        F.when(F.min(fare) == F.max(fare), 0.0).otherwise(F.stddev_pop(fare)).alias("_std"),
    )
    scored = rows.join(F.broadcast(stats), on="_bucket").withColumn(
        "z_score", (F.col(fare) - F.col("bucket_mean")) / F.col("_std")
    )
    return scored.where((F.col("_std") > 0) & (F.abs(F.col("z_score")) > threshold)).select(
        "taxi_id", PICKUP, "trip_distance", F.col(fare).alias("total_amount"), "bucket_mean", "z_score"
    )


def fare_distance_regression(df: DataFrame, fare: str = "total_amount") -> DataFrame:
    """Least-squares line fare = intercept + slope * distance per pickup borough.

    Trips whose charge or distance is missing, NaN or infinite take no part; n counts the
    others. slope, intercept and r2 are NULL when all distances are equal; r2 is NULL when
    all charges are equal.
    """
    x, y = F.col("trip_distance"), F.col(fare)
    varies = F.min(x) != F.max(x)
    return (
        _finite_values(_finite_values(df, fare), "trip_distance")
        .groupBy("pickup_borough")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.when(varies, F.regr_slope(y, x)).alias("slope"),
            F.when(varies, F.regr_intercept(y, x)).alias("intercept"),
            F.when(varies & (F.min(y) != F.max(y)), F.regr_r2(y, x)).alias("r2"),
        )
    )


def tip_share_by_payment(df: DataFrame, fare: str = "fare_amount", tip: str = "tip_amount") -> DataFrame:
    """Per (payment_type, pickup_borough): trips, tipped trips, mean tip and tips as a
    share of fares (sums of the rows with both values present and finite)."""
    both = (F.abs(F.col(fare)) < float("inf")) & (F.abs(F.col(tip)) < float("inf"))
    fares_sum = exact_sum(F.when(both, F.col(fare)))
    tips_sum = exact_sum(F.when(both, F.col(tip)))
    return df.groupBy("payment_type", "pickup_borough").agg(
        _count("trips"),
        F.count(F.when(F.col(tip) > 0, 1)).alias("tipped_trips"),
        exact_mean(tip).alias("average_tip"),
        F.when(fares_sum != 0, tips_sum / fares_sum).alias("tip_share"),
    )
