"""Row filters and the forget step.

All filters compare bare columns with literals, so Catalyst pushes them into the
Parquet scan; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.config import DISTANCE_HIGH, DISTANCE_LOW, PERIOD_END, PERIOD_START
from faretrail.functions.cells import parse_taxi_id_strict
from faretrail.functions.periods import period_condition
from faretrail.schemas import LABEL_COLUMNS, PICKUP


def within_period(
    df: DataFrame,
    column: str = PICKUP,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    whole_end_day: bool = False,
) -> DataFrame:
    """Rows whose ``column`` lies from ``start`` to ``end`` inclusive; NULL goes.

    The end bound is the first instant of ``end`` unless ``whole_end_day`` is set.
    """
    return df.where(period_condition(df, column, start, end, whole_end_day))


def within_range(
    df: DataFrame,
    column: str = "trip_distance",
    low: float = DISTANCE_LOW,
    high: float = DISTANCE_HIGH,
) -> DataFrame:
    """Rows whose ``column`` lies in [low, high], tested on the raw value; NULL and NaN go."""
    c = F.col(column)
    return df.where(c.between(F.lit(low), F.lit(high)) & ~F.isnan(c))


def require_labels(df: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Rows in which every column of ``columns`` is non-null.

    Written as ``isNotNull`` predicates (not ``dropna``) so that Catalyst can turn the
    preceding outer lookups into inner joins.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def parse_forget_list(forget: DataFrame, column: str = "taxi_id") -> DataFrame:
    """Distinct taxi ids to remove, as ``taxi_id bigint``.

    NULL lines are skipped; '0056', ' 56 ' and '56' are one id. A line that is not a
    decimal integer fitting 64 bits raises an error here, whatever the trips hold, so no
    job starts to write with a list that it can't honour.
    """
    forget.select(parse_taxi_id_strict(F.col(column)).alias("taxi_id")).agg(F.max("taxi_id")).collect()
    return (
        forget.select(parse_taxi_id_strict(F.col(column)).alias("taxi_id"))
        .where(F.col("taxi_id").isNotNull())
        .distinct()
    )


def forget_taxis(trips: DataFrame, ids: DataFrame, column: str = "taxi_id") -> DataFrame:
    """Remove every trip whose ``column`` equals a listed id; a NULL id stays.

    ``ids`` is the output of :func:`parse_forget_list`. The anti join compares as
    bigint, so an int column matches a zero-padded request. Spark broadcasts the id
    list when its estimated size is under the broadcast threshold and otherwise
    shuffles both sides; adaptive execution splits a skewed taxi's partition.
    """
    listed = ids.select(F.col("taxi_id").alias("_forget_id"))
    return trips.join(
        listed, F.col(column).cast("bigint") == F.col("_forget_id"), "left_anti"
    )
