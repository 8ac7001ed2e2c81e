"""Reports as single figures, so that two versions of them can be set side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that identify a report row, by what they tell; all others hold its figures.
PLACES = ("zone", "borough", "pickup_zone")
DESTINATIONS = ("dropoff_zone",)
BUCKETS = ("trip_distance", "hour_of_day")
KEYS = ["report", "place", "destination", "bucket", "measure"]


def figures(report: DataFrame, name: str) -> DataFrame:
    """One row per figure of ``report``: the columns of ``KEYS`` and ``value``.

    A key column that the report lacks is null.
    """

    def key(names: tuple[str, ...], kind: str) -> Column:
        found = [c for c in report.columns if c in names]
        return (F.col(found[0]) if found else F.lit(None)).cast(kind)

    measures = [c for c in report.columns if c not in PLACES + DESTINATIONS + BUCKETS]
    pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures]
    return report.select(
        F.lit(name).alias("report"),
        key(PLACES, "string").alias("place"),
        key(DESTINATIONS, "string").alias("destination"),
        key(BUCKETS, "double").alias("bucket"),
        F.inline(F.array(*pairs)),
    )


def restated(published: dict[str, DataFrame], corrected: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the published reports beside its corrected value.

    Rows match by their keys, null with null and NaN with NaN. A row that only one version has
    gets null for the other. Both versions are stacked and grouped, as a join would not match nulls.
    """
    sides = [
        figures(report, name).withColumn("is_published", F.lit(version is published))
        for version in (published, corrected)
        for name, report in version.items()
    ]
    return (
        reduce(DataFrame.union, sides)
        .groupBy(*KEYS)
        .agg(
            F.max(F.when(F.col("is_published"), F.col("value"))).alias("published"),
            F.max(F.when(~F.col("is_published"), F.col("value"))).alias("corrected"),
        )
    )
