"""Travel times between zones and places with unusually many pickups."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.schemas import DROPOFF, PICKUP
from faretrail.session import stored

_HALF_MICROS_PER_MINUTE = 120_000_000


def travel_times(trips: DataFrame) -> DataFrame:
    """Typical minutes between zones: from_zone, to_zone, trips, minutes.

    A route with trips gets the median of their durations. Any other two zones that routes
    connect get the least sum of such medians over a chain of routes, with 0 trips. Trips
    without a dropoff, or with one before the pickup, are left out.

    Trips are first counted per route and duration, so a busy route is never gathered. Chains
    are joined end to end, which doubles their length each time; that works on pairs of zones,
    however many trips there are. Times are whole half microseconds, so sums are exact.
    """
    taken = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF))
    routes = stored(
        trips.where(F.col(DROPOFF) >= F.col(PICKUP))
        .groupBy(F.col("pickup_zone").alias("from_zone"), F.col("dropoff_zone").alias("to_zone"), taken.alias("taken"))
        .agg(F.count("*").alias("copies"))
        .groupBy("from_zone", "to_zone")
        .agg(
            F.sum("copies").alias("trips"),
            (F.percentile("taken", F.lit(0.5), F.col("copies")) * 2).cast("bigint").alias("time"),
        ),
        "route-times",
    )
    chains = routes.where("from_zone != to_zone").select("from_zone", "to_zone", "time")
    before = None
    while True:
        state = chains.agg(F.count("*"), F.sum(F.col("time").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        onward = chains.select(F.col("from_zone").alias("to_zone"), F.col("to_zone").alias("end"), F.col("time").alias("more"))
        joined = (
            chains.join(onward, "to_zone")
            .where("from_zone != end")
            .select("from_zone", F.col("end").alias("to_zone"), (F.col("time") + F.col("more")).alias("time"))
        )
        chains = stored(
            chains.union(joined).groupBy("from_zone", "to_zone").agg(F.min("time").alias("time")), "zone-chains"
        )
    detours = chains.join(routes, ["from_zone", "to_zone"], "leftanti")
    return routes.union(detours.select("from_zone", "to_zone", F.lit(0).cast("bigint"), "time")).select(
        "from_zone", "to_zone", "trips", (F.col("time") / _HALF_MICROS_PER_MINUTE).alias("minutes")
    )


def hot_spots(
    trips: DataFrame,
    x: tuple[int, int] = (-7425, -7371),
    y: tuple[int, int] = (4050, 4089),
    days: tuple[str, str] = ("2015-01-15", "2015-02-14"),
) -> DataFrame:
    """Pickups per place and day with the Getis-Ord score of each: how unusual its surroundings are.

    Places are hundredths of a degree; ``x``, ``y`` and ``days`` bound them, ends included, and
    pickups elsewhere or without a position are left out. Every cell of the grid gets a row:
    cell_x, cell_y, pickup_date, pickups, score. The score sets the pickups of a cell and its
    neighbours in place and time against the mean of all cells, in standard deviations; it is
    null if all cells are equal. Beyond the first count, the work depends on the grid alone.
    """
    first = datetime.date.fromisoformat(days[0])
    length = (datetime.date.fromisoformat(days[1]) - first).days
    bounds = {"cell_x": x, "cell_y": y, "day": (0, length)}

    def inside() -> Column:
        return reduce(Column.__and__, (F.col(c).between(*ends) for c, ends in bounds.items()))

    def cell(position: str) -> Column:
        # Not-a-number would become cell 0.
        return F.when(~F.isnan(position), F.floor(F.col(position) * 100.0)).cast("bigint")

    counted = (
        trips.select(
            cell("pickup_longitude").alias("cell_x"),
            cell("pickup_latitude").alias("cell_y"),
            F.datediff(F.to_date(PICKUP), F.lit(first)).cast("bigint").alias("day"),
        )
        .where(inside())
        .groupBy(*bounds)
        .agg(F.count("*").alias("pickups"))
    )
    spark = trips.sparkSession
    wide, high = x[1] - x[0] + 1, y[1] - y[0] + 1
    n = wide * high * (length + 1)
    grid = spark.range(n).select(
        (F.col("id") % wide + x[0]).alias("cell_x"),
        (F.floor(F.col("id") / wide) % high + y[0]).alias("cell_y"),
        F.floor(F.col("id") / (wide * high)).alias("day"),
    )
    cells = stored(grid.join(counted, list(bounds), "left").fillna(0, "pickups"), "pickup-grid")

    around = cells.where("pickups > 0")
    for column in bounds:
        around = around.withColumn(column, F.explode(F.array(*(F.col(column) + step for step in (-1, 0, 1)))))
    around = around.where(inside()).groupBy(*bounds).agg(F.sum("pickups").alias("near"))
    widths = [F.least(F.col(c) + 1, F.lit(hi)) - F.greatest(F.col(c) - 1, F.lit(lo)) + 1 for c, (lo, hi) in bounds.items()]
    mean, deviation = cells.agg(F.avg("pickups"), F.stddev_pop("pickups")).first()
    w = F.col("w")
    expected = F.lit(deviation) * F.sqrt((n * w - w * w) / (n - 1))
    return (
        cells.join(around, list(bounds), "left")
        .withColumn("w", reduce(Column.__mul__, widths))
        .select(
            F.col("cell_x").cast("int").alias("cell_x"),
            F.col("cell_y").cast("int").alias("cell_y"),
            F.date_add(F.lit(first), F.col("day").cast("int")).alias("pickup_date"),
            "pickups",
            F.when(expected > 0, (F.coalesce("near", F.lit(0)) - F.lit(mean) * w) / expected).alias("score"),
        )
    )
