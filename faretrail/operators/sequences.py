"""Trips in time order: what follows a trip, shared rides, the fleet in use, empty runs.

A taxi's or a route's trips are never gathered into one task, as one key may hold a large
part of all trips. They are ordered within hours, and only one row per key and hour (or per
hour) is looked at to carry an answer from one hour to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.config import PERIOD_END, PERIOD_START
from faretrail.functions.stats import exact_mean
from faretrail.schemas import DROPOFF, PICKUP, TRIP_COLUMNS

_EARLIER = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def with_next(rows: DataFrame, key: str, order: list[str], carry: list[str]) -> DataFrame:
    """Adds ``next``: the columns ``carry`` of the row that follows within ``key``, or null.

    Rows are ordered by the columns ``order``, ascending, nulls first and NaN last. The first of
    them is a time without nulls, whose hours the work is cut into.
    """
    hour = F.date_trunc("HOUR", order[0])
    rows = rows.withColumn("_hour", hour)
    item = F.struct(*carry)
    columns = [*order, *(c for c in carry if c not in order)]
    first = rows.groupBy(key, "_hour").agg(F.min(F.struct(*columns)).alias("_first"))
    following = first.select(
        key,
        "_hour",
        F.lead(F.struct(*(F.col(f"_first.{c}").alias(c) for c in carry)))
        .over(Window.partitionBy(key).orderBy("_hour"))
        .alias("_following"),
    )
    in_hour = Window.partitionBy(key, "_hour").orderBy(*order)
    return (
        rows.join(following, [key, "_hour"])
        .withColumn("next", F.coalesce(F.lead(item).over(in_hour), "_following"))
        .drop("_hour", "_following")
    )


def shared_rides(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Per route its trips and how many could be saved if two trips shared a taxi.

    Two trips of a route can share if their pickups lie at most ``minutes`` apart, and each trip
    shares with one other at most. Cut where neighbours lie further apart, the trips of a route
    fall into runs, and a run of n trips gives n / 2 pairs, rounded down: its first and second
    trip, its third and fourth, and so on. Runs are found in every hour, then joined up over hours;
    an hour has few, however many trips there are. ``trips`` has no repeated rows.
    """
    route = ["pickup_zone", "dropoff_zone"]
    gap = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    times = trips.groupBy(*route, PICKUP).agg(F.count("*").alias("n"))
    times = times.withColumn("_hour", F.date_trunc("HOUR", PICKUP))
    in_hour = Window.partitionBy(*route, "_hour").orderBy(PICKUP)
    cut = F.coalesce(F.col(PICKUP) > F.lag(PICKUP).over(in_hour) + gap, F.lit(True))
    pieces = (
        times.withColumn("_cut", cut.cast("int"))
        .withColumn("_piece", F.sum("_cut").over(in_hour.rowsBetween(*_SO_FAR)))
        .groupBy(*route, "_hour", "_piece")
        .agg(F.min(PICKUP).alias("_start"), F.max(PICKUP).alias("_end"), F.sum("n").alias("n"))
    )
    in_route = Window.partitionBy(*route).orderBy("_start")
    cut = F.coalesce(F.col("_start") > F.lag("_end").over(in_route) + gap, F.lit(True))
    runs = (
        pieces.withColumn("_cut", cut.cast("int"))
        .withColumn("_run", F.sum("_cut").over(in_route.rowsBetween(*_SO_FAR)))
        .groupBy(*route, "_run")
        .agg(F.sum("n").alias("n"))
    )
    return runs.groupBy(*route).agg(
        F.sum("n").cast("bigint").alias("trips"), F.sum(F.floor(F.col("n") / 2)).cast("bigint").alias("saved_trips")
    )


def merged_pickups(trips: DataFrame) -> DataFrame:
    """One row per taxi and pickup, with its latest dropoff and the taxi's next later pickup."""
    merged = (
        trips.where(F.col("taxi_id").isNotNull() & F.col(PICKUP).isNotNull())
        .groupBy("taxi_id", PICKUP)
        .agg(F.max(DROPOFF).alias(DROPOFF))
    )
    return with_next(merged, "taxi_id", [PICKUP], [PICKUP]).select(
        "taxi_id", PICKUP, DROPOFF, F.col(f"next.{PICKUP}").alias("next_pickup")
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Trips that end after the same taxi's next trip began, and by how many minutes."""
    apart = F.timestamp_diff("MICROSECOND", F.col("next_pickup"), F.col(DROPOFF))
    return (
        merged_pickups(trips)
        .where(F.col(DROPOFF) > F.col("next_pickup"))
        .withColumn("overlap_minutes", apart / 60_000_000)
    )


def fleet_in_use(trips: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Occupied taxis in each clock hour from ``start`` to ``end``, both full hours.

    A taxi is occupied from a pickup to the dropoff, at most to its next pickup. Columns:
    hour_start, peak_taxis (the most occupied at one instant), occupied_taxi_minutes.

    A sweep along the time line: pickups count +1 and ends -1, added up per instant first. Each
    hour starts with the sum of all earlier hours (one row per hour), and running sums within
    the hour give the number of taxis between one event and the next.
    """
    spans = merged_pickups(trips).select(
        F.col(PICKUP).alias("_from"), F.least(DROPOFF, "next_pickup").alias("_to"), DROPOFF
    )
    spans = spans.where(F.col(DROPOFF).isNotNull() & (F.col("_to") > F.col("_from")))
    origin = F.lit(start).cast("timestamp_ntz")
    hours = trips.sparkSession.range(1).select(
        F.explode(F.sequence(origin, F.lit(end).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("at")
    )
    changes = spans.select(
        F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("by")), F.struct(F.col("_to").alias("at"), F.lit(-1).alias("by")))).alias("e")
    ).select("e.*")
    events = (
        changes.union(hours.select("at", F.lit(0)))
        .groupBy("at")
        .agg(F.sum("by").alias("by"))
        .withColumn("hour", F.floor(F.timestamp_diff("SECOND", origin, F.col("at")) / 3600))
    )
    carried = events.groupBy("hour").agg(F.sum("by").alias("by")).select(
        "hour", F.coalesce(F.sum("by").over(Window.orderBy("hour").rowsBetween(*_EARLIER)), F.lit(0)).alias("before")
    )
    in_hour = Window.partitionBy("hour").orderBy("at")
    hour_start = F.timestamp_add("HOUR", F.col("hour"), origin)
    until = F.coalesce(F.lead("at").over(in_hour), F.timestamp_add("HOUR", F.col("hour") + 1, origin))
    levels = events.join(carried, "hour").select(
        "hour",
        (F.col("before") + F.sum("by").over(in_hour.rowsBetween(*_SO_FAR))).alias("taxis"),
        F.timestamp_diff("MICROSECOND", F.col("at"), until).alias("lasts"),
    )
    return (
        levels.groupBy("hour")
        .agg(
            F.max("taxis").cast("bigint").alias("peak_taxis"),
            (F.sum(F.col("taxis") * F.col("lasts")) / 60_000_000).alias("occupied_taxi_minutes"),
        )
        .select(hour_start.alias("hour_start"), "peak_taxis", "occupied_taxi_minutes")
        .join(F.broadcast(hours.withColumnRenamed("at", "hour_start")), "hour_start", "leftsemi")
    )


def empty_runs(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """Drives without a passenger: where from, where to, how long, and the next trip's charge.

    One row for each two neighbouring trips of a taxi with at most ``minutes`` between the
    dropoff and the next pickup, and none less. Trips need a taxi and a dropoff not before the
    pickup, and have no repeated rows; equal times are ordered by the other trip columns.
    """
    timed = trips.where(F.col("taxi_id").isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP)))
    order = [PICKUP, DROPOFF, *(c for c in TRIP_COLUMNS if c not in (PICKUP, DROPOFF, "taxi_id"))]
    runs = with_next(timed, "taxi_id", order, [PICKUP, "pickup_zone", "total_amount"]).select(
        F.col("dropoff_zone").alias("from_zone"),
        F.col("next.pickup_zone").alias("to_zone"),
        F.timestamp_diff("MICROSECOND", F.col(DROPOFF), F.col(f"next.{PICKUP}")).alias("empty"),
        F.hour(f"next.{PICKUP}").alias("hour_of_day"),
        F.col("next.total_amount").alias("next_fare"),
    )
    return runs.where(F.col("empty").between(0, minutes * 60_000_000)).select(
        "from_zone", "to_zone", "hour_of_day", (F.col("empty") / 60_000_000).alias("empty_minutes"), "next_fare", "empty"
    )


def empty_run_flows(trips: DataFrame) -> DataFrame:
    """Empty runs per pair of zones: their number, mean minutes, and mean charge of the next trip."""
    return (
        empty_runs(trips)
        .where(F.col("from_zone").isNotNull() & F.col("to_zone").isNotNull())
        .groupBy("from_zone", "to_zone")
        .agg(
            F.count("*").alias("runs"),
            (F.sum("empty") / (F.count("*") * 60_000_000)).alias("average_empty_minutes"),
            exact_mean("next_fare").alias("average_next_fare"),
        )
    )
