"""Where an empty taxi should go: dynamic programming over zones and hours.

The trips teach three things: what a taxi earns per minute in each zone and hour, where its
passengers take it, and how long it drives between two zones. Going back from the end of a
shift, each hour's best choice follows from the values of the hour after it. The tables of the
recursion have a row per pair of zones and hour at most, however many trips there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.stats import exact_sum
from faretrail.operators.sequences import empty_runs
from faretrail.schemas import DROPOFF, PICKUP
from faretrail.session import stored

#: Trips of more minutes are taken for meter errors.
LONGEST_TRIP = 180


def _timed(trips: DataFrame) -> DataFrame:
    """Trips with both zones and a plausible time on the road, as pickup zone, dropoff zone, ..."""
    minutes = F.timestamp_diff("SECOND", F.col(PICKUP), F.col(DROPOFF)) / 60
    charge = F.when(F.abs("total_amount") < float("inf"), F.col("total_amount"))
    return trips.select(
        F.col("pickup_zone").alias("zone"),
        F.col("dropoff_zone").alias("to_zone"),
        F.hour(PICKUP).alias("hour_of_day"),
        minutes.alias("minutes"),
        charge.alias("charge"),
    ).where(F.col("minutes").between(0, LONGEST_TRIP) & F.col("zone").isNotNull() & F.col("to_zone").isNotNull())


def earnings_per_minute(trips: DataFrame) -> DataFrame:
    """Charges per minute of a taxi that works in a zone at an hour: zone, hour_of_day, rate.

    Its minutes are those with passengers and, for each trip, the zone's mean wait: the time
    between a dropoff and the next pickup in the zone, or the mean of all zones where none was
    seen. One more hour without a passenger is counted everywhere, so that a single good trip
    doesn't make a good place.
    """
    waits = empty_runs(trips).where("from_zone = to_zone").groupBy(F.col("from_zone").alias("zone"))
    waits = stored(waits.agg(F.sum("empty").alias("empty"), F.count("*").alias("runs")), "waits")
    total = waits.agg(F.sum("empty") / F.sum("runs") / 60_000_000).first()[0]
    worked = _timed(trips).groupBy("zone", "hour_of_day").agg(
        exact_sum("charge").alias("charge"), F.sum("minutes").alias("minutes"), F.count("*").alias("n")
    )
    wait = F.coalesce(F.col("empty") / F.col("runs") / 60_000_000, F.lit(total), F.lit(0.0))
    rate = F.coalesce("charge", F.lit(0.0)) / (F.col("minutes") + F.col("n") * wait + 60)
    return worked.join(waits, "zone", "left").select("zone", "hour_of_day", rate.alias("rate"))


def repositioning_advice(trips: DataFrame, shift_hours: int = 8) -> DataFrame:
    """The zone to drive to, for an empty taxi in each zone, hour of day and hours left to work.

    ``trips`` are labelled and have no repeated rows. A taxi may stay or drive to any zone that
    trips went to from there. It works there for the rest of the hour, and passengers then leave
    it in another zone with the probabilities seen from there. Columns: zone, hour_of_day,
    hours_left (1 to ``shift_hours``), go_to, drive_minutes, expected_earnings (until the end of
    the shift, in dollars) and gain, what going there earns more than staying. Equally good
    zones go by name.
    """
    routes = stored(
        _timed(trips).groupBy("zone", "to_zone").agg(F.count("*").alias("n"), F.avg("minutes").alias("drive")), "routes"
    )
    zones = routes.select("zone").union(routes.select("to_zone")).distinct()
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    rates = stored(
        zones.select("zone", hours)
        .join(earnings_per_minute(trips), ["zone", "hour_of_day"], "left")
        .select("zone", "hour_of_day", F.coalesce("rate", F.lit(0.0)).alias("rate")),
        "rates",
    )
    # A zone's own trip more than seen: a taxi without a passenger stays where it is.
    counted = routes.select("zone", "to_zone", "n").union(zones.select("zone", "zone", F.lit(1)))
    starts = counted.groupBy("zone").agg(F.sum("n").alias("of"))
    leads = stored(counted.join(starts, "zone").select("zone", "to_zone", (F.col("n") / F.col("of")).alias("share")), "leads")
    choices = stored(
        routes.where("zone != to_zone AND drive < 60")
        .select("zone", F.col("to_zone").alias("go_to"), "drive")
        .union(zones.select("zone", "zone", F.lit(0.0))),
        "choices",
    )
    worth = rates.select("zone", "hour_of_day", F.lit(0.0).alias("expected_earnings"))
    advice = []
    for left in range(1, shift_hours + 1):
        # What is left in the next hour counts for this one.
        after = worth.select(
            F.col("zone").alias("to_zone"), ((F.col("hour_of_day") + 23) % 24).alias("hour_of_day"), "expected_earnings"
        )
        later = (
            leads.join(after, "to_zone")
            .groupBy("zone", "hour_of_day")
            .agg(F.sum(F.col("share") * F.col("expected_earnings")).alias("later"))
        )
        there = rates.join(later, ["zone", "hour_of_day"]).withColumnRenamed("zone", "go_to")
        earned = F.round(F.col("rate") * (60 - F.col("drive")) + F.col("later"), 6)
        best = (
            choices.join(there, "go_to")
            .withColumn("earned", earned)
            .groupBy("zone", "hour_of_day")
            .agg(
                F.min(F.struct((-F.col("earned")).alias("less"), "go_to", "drive")).alias("best"),
                F.max(F.when(F.col("go_to") == F.col("zone"), F.col("earned"))).alias("stay"),
            )
        )
        worth = stored(
            best.select(
                "zone",
                "hour_of_day",
                F.lit(left).alias("hours_left"),
                "best.go_to",
                F.col("best.drive").alias("drive_minutes"),
                (-F.col("best.less")).alias("expected_earnings"),
                (-F.col("best.less") - F.col("stay")).alias("gain"),
            ),
            "advice",
        )
        advice.append(worth)
    return reduce(DataFrame.union, advice)
