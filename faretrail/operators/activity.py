"""Per-taxi activity: totals, revenue ranking, shifts and forget-request records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrail.functions.stats import exact_sum
from faretrail.schemas import DROPOFF, PICKUP


def taxi_activity(trips: DataFrame) -> DataFrame:
    """Per non-null taxi: trips, active days, revenue, first and last pickup."""
    return (
        trips.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct(F.to_date(F.col(PICKUP))).alias("active_days"),
            exact_sum("total_amount").alias("revenue"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def top_taxis_by_revenue(trips: DataFrame, k: int = 10) -> DataFrame:
    """The taxis ranked at most ``k`` by revenue (ties kept); NULL revenue left out.

    With ``k`` a literal, Spark keeps only each task's top candidates before the
    single-partition ranking window (a window group limit), so the window sees a
    few rows per task rather than every taxi.
    """
    revenue = (
        trips.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(exact_sum("total_amount").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.orderBy(F.col("revenue").desc())
    return revenue.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def forgotten_taxi_trip_counts(trips: DataFrame, ids: DataFrame) -> DataFrame:
    """Per listed taxi id: trips in the trip table (0 when none)."""
    per_taxi = (
        trips.where(F.col("taxi_id").isNotNull())
        .groupBy(F.col("taxi_id").cast("bigint").alias("taxi_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return ids.join(per_taxi, on="taxi_id", how="left").select(
        "taxi_id", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")
    )


def taxi_shifts(
    trips: DataFrame, gap_minutes: int = 60, chunk: str = "HOUR"
) -> DataFrame:
    """Split each taxi's trips into shifts.

    Rows need a taxi, a pickup and a dropoff not before the pickup. In pickup order,
    a trip opens a new shift when its pickup comes more than ``gap_minutes`` after
    the latest dropoff of the earlier trips; otherwise it joins the open shift.
    Output: taxi_id, shift_start (first pickup), shift_end (latest dropoff), trips.

    A taxi's trips are never gathered into one task. They are cut into time chunks
    (``chunk`` is a ``date_trunc`` unit), and the sequential scan is done as a
    parallel prefix:

    1. the latest dropoff of each chunk, carried forward over earlier chunks (a
       window over one row per taxi and chunk);
    2. inside each chunk, a running maximum marks the trips that open a shift,
       giving segments of trips between openings;
    3. the segment before a chunk's first opening belongs to the shift opened in
       an earlier chunk, found by a window over segments.

    Shift starts are more than ``gap_minutes`` apart, so a taxi has at most one
    shift per ``gap_minutes`` of its active time span, and the windows of steps 1
    and 3 stay small whatever share of all trips a single taxi holds.
    """
    p, d = F.col(PICKUP), F.col(DROPOFF)
    rows = trips.where(
        F.col("taxi_id").isNotNull() & p.isNotNull() & d.isNotNull() & (d >= p)
    ).select("taxi_id", p.alias("_p"), d.alias("_d"), F.date_trunc(chunk, p).alias("_chunk"))
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    chunk_end = rows.groupBy("taxi_id", "_chunk").agg(F.max("_d").alias("_chunk_end"))
    earlier_chunks = (
        Window.partitionBy("taxi_id")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = chunk_end.select(
        "taxi_id", "_chunk", F.max("_chunk_end").over(earlier_chunks).alias("_before_chunk")
    )

    in_chunk = Window.partitionBy("taxi_id", "_chunk").orderBy("_p")
    earlier_rows = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto_row = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = rows.join(carried, on=["taxi_id", "_chunk"], how="inner").withColumn(
        "_last_end", F.greatest(F.col("_before_chunk"), F.max("_d").over(earlier_rows))
    )
    opens = F.col("_last_end").isNull() | (F.col("_p") > F.col("_last_end") + gap)
    segments = (
        marked.withColumn("_open", F.when(opens, F.col("_p")))
        .withColumn("_segment", F.last("_open", ignorenulls=True).over(upto_row))
        .groupBy("taxi_id", "_chunk", "_segment")
        .agg(F.max("_d").alias("_end"), F.count(F.lit(1)).alias("_trips"))
    )

    by_time = (
        Window.partitionBy("taxi_id")
        .orderBy("_chunk", F.col("_segment").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = segments.withColumn(
        "shift_start", F.last("_segment", ignorenulls=True).over(by_time)
    )
    return resolved.groupBy("taxi_id", "shift_start").agg(
        F.max("_end").alias("shift_end"), F.sum("_trips").cast("bigint").alias("trips")
    )
