"""Statements for others: revenue with subtotals, unusual days, and counts safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.config import PERIOD_END, PERIOD_START
from faretrail.functions.stats import exact_mean, exact_sum
from faretrail.schemas import PICKUP
from faretrail.session import stored


def weekly_revenue(trips: DataFrame) -> DataFrame:
    """Trips, different taxis and revenue per week, borough and zone, with all subtotals.

    Weeks start on Monday. A subtotal has nulls in the columns that it adds up over. Taxis are
    counted anew at each level, as one taxi works in many zones. Charges that aren't finite
    add nothing.
    """
    charge = F.when(F.abs("total_amount") < float("inf"), F.col("total_amount"))
    rows = trips.select(
        F.trunc(F.to_date(PICKUP), "week").alias("week_start"),
        "pickup_borough",
        "pickup_zone",
        "taxi_id",
        charge.alias("charge"),
    )
    return rows.rollup("week_start", "pickup_borough", "pickup_zone").agg(
        F.count("*").alias("trips"), F.count_distinct("taxi_id").alias("taxis"), exact_sum("charge").alias("revenue")
    )


def daily_deviation(trips: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Each day's pickups per borough beside the median of the other days of the same weekday.

    Days run from ``start`` to the day before ``end``; days without a pickup count as 0. The
    deviation is pickups / usual_pickups - 1, or null if nothing is usual. Only one row per
    borough and day takes part in the comparison of days.
    """
    day = F.to_date(PICKUP)
    first, last = F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)
    counts = stored(
        trips.where(day.between(first, last))
        .groupBy("pickup_borough", day.alias("pickup_date"))
        .agg(F.count("*").alias("pickups")),
        "daily-pickups",
    )
    days = counts.select("pickup_borough").distinct().select(
        "pickup_borough", F.explode(F.sequence(first, last)).alias("pickup_date")
    )
    filled = days.join(counts, ["pickup_borough", "pickup_date"], "left").select(
        "pickup_borough", "pickup_date", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups")
    )
    others = filled.select("pickup_borough", F.col("pickup_date").alias("other"), F.col("pickups").alias("there"))
    same_weekday = F.datediff("other", "pickup_date") % 7 == 0
    return (
        filled.join(others, "pickup_borough")
        .groupBy("pickup_borough", "pickup_date", "pickups")
        .agg(F.median(F.when(same_weekday & (F.col("other") != F.col("pickup_date")), F.col("there"))).alias("usual_pickups"))
        .withColumn(
            "deviation", F.when(F.col("usual_pickups") != 0, F.col("pickups") / F.col("usual_pickups") - 1)
        )
    )


def anonymous_counts(trips: DataFrame, least_taxis: int = 5) -> DataFrame:
    """Trips and mean charges by origin, destination and hour, each from ``least_taxis`` taxis or more.

    Pairs of zones with enough different taxis in an hour of day are given as they are (level
    'zone'). The trips of all others are pooled by pairs of boroughs (level 'borough') and given
    where the pool has enough taxis. Every trip counts in one row at most, so no difference
    between two rows reveals a smaller group.
    """
    rows = trips.select(
        "pickup_zone",
        "dropoff_zone",
        "pickup_borough",
        "dropoff_borough",
        F.hour(PICKUP).alias("hour_of_day"),
        "taxi_id",
        "total_amount",
    )

    def published(part: DataFrame, level: str) -> DataFrame:
        groups = part.groupBy(
            F.lit(level).alias("level"),
            F.col(f"pickup_{level}").alias("origin"),
            F.col(f"dropoff_{level}").alias("destination"),
            "hour_of_day",
        )
        return (
            groups.agg(
                F.count("*").alias("trips"),
                exact_mean("total_amount").alias("average_total_fare"),
                F.count_distinct("taxi_id").alias("taxis"),
            )
            .where(F.col("taxis") >= least_taxis)
            .drop("taxis")
        )

    zones = stored(published(rows, "zone"), "published-zones")
    done = zones.select(F.col("origin").alias("pickup_zone"), F.col("destination").alias("dropoff_zone"), "hour_of_day")
    rest = rows.join(done, ["pickup_zone", "dropoff_zone", "hour_of_day"], "leftanti")
    return zones.union(published(rest, "borough"))
