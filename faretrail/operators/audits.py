"""Audits of the preparation steps and the trip preview.

Each audit is a single aggregate over one scan: before-and-after figures come from
conditional counts, not from counting two DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.schemas import DROPOFF, LABEL_COLUMNS, PICKUP, TRIP_COLUMNS


def time_extent(trips: DataFrame) -> DataFrame:
    """One row: earliest pickup (min_date) and latest dropoff (max_date)."""
    return trips.agg(F.min(PICKUP).alias("min_date"), F.max(DROPOFF).alias("max_date"))


def distinct_count(df: DataFrame, column: str = "taxi_id", alias: str = "taxi_ids") -> DataFrame:
    """One row: the number of distinct values of ``column``, NULL counting as a value.

    ``count_distinct`` would skip NULL, so the values are grouped first.
    """
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(alias))


def forget_audit(trips: DataFrame, ids: DataFrame, column: str = "taxi_id") -> DataFrame:
    """One row: ids_before, ids_after, ids_removed, rows_removed.

    Trips are reduced to one row per taxi (with its trip count) before they meet the
    id list, so the audit shuffles one row per taxi per task, whatever the skew.
    """
    per_taxi = trips.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    listed = ids.select(F.col("taxi_id").alias("_forget_id"), F.lit(True).alias("_listed"))
    marked = per_taxi.join(
        listed, F.col(column).cast("bigint") == F.col("_forget_id"), "left"
    )
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    return marked.agg(
        F.count(F.lit(1)).alias("ids_before"),
        F.count(F.when(~is_listed, 1)).alias("ids_after"),
        F.count(F.when(is_listed, 1)).alias("ids_removed"),
        F.coalesce(F.sum(F.when(is_listed, F.col("_rows"))), F.lit(0)).cast("bigint").alias(
            "rows_removed"
        ),
    )


def completeness_audit(df: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """One row: rows_before, rows_after (all ``columns`` non-null), rows_dropped."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count(F.when(complete, 1)).alias("rows_after")
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
    )


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order (default: pickup, then every column).

    Spark plans ``orderBy().limit()`` as a per-task top-n followed by a merge, so the
    whole table is never sorted.
    """
    if order_by is None:
        order_by = [PICKUP] + [c for c in TRIP_COLUMNS if c != PICKUP and c in df.columns]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
