"""Approximate answers with stated error bounds, for quick looks at full size.

- distinct taxis: HyperLogLog++ (``approx_count_distinct``) with a 1% relative
  standard deviation, so a 5% error is a five-sigma event;
- quantiles: Greenwald-Khanna (``percentile_approx``) with rank error 1/accuracy;
- heavy hitters: a frequent-items sketch (``approx_top_k``);
- sampling: a Bernoulli sample scaled back by the sampling fraction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.stats import exact_mean
from faretrail.operators.reports import distance_bucket


def approx_distinct(
    df: DataFrame, group: Column | str, value: str = "taxi_id", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` as ``estimated_taxis``."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("estimated_taxis")
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, the approximate quantiles of the non-null, non-NaN ``value``.

    Each result is one of the group's values whose rank is within n/accuracy of
    the exact rank. Columns are named p50, p90, p99, ...
    """
    values = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    q = F.percentile_approx(value, list(probabilities), accuracy)
    names = [f"p{round(p * 100):d}" for p in probabilities]
    return values.groupBy(group).agg(q.alias("_q")).select(
        group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(
    df: DataFrame,
    keys: list[str],
    support: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Key combinations holding at least ``support`` of the rows, without exact counts.

    One aggregate keeps a frequent-items sketch per task and merges them. Its estimates
    are never below the true count and at most ``error * N`` above it. So every key with
    at least ``support * N`` rows is returned, and none with fewer than
    ``(support - error) * N``. Output: the key columns and ``estimated_trips`` (double).
    """
    most = math.floor(1 / (support - error))
    # The sketch is off by at most 3.5 / (items tracked) of all rows.
    tracked = max(most, math.ceil(3.5 / error))
    key = F.to_json(F.struct(*keys))
    sketch = df.agg(
        F.call_function("approx_top_k", key, F.lit(most), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("rows"),
    )
    schema = T.StructType([df.schema[k] for k in keys])
    return (
        sketch.select("rows", F.inline("top"))
        .where(F.col("count") >= support * F.col("rows"))
        .select(F.from_json("item", schema).alias("key"), F.col("count").cast("double").alias("estimated_trips"))
        .select("key.*", "estimated_trips")
    )


def fare_by_distance_of_sample(sample: DataFrame, fraction: float, fare: str = "fare_amount") -> DataFrame:
    """Insight 1 estimated from labelled trips that are a random ``fraction`` of all.

    Per whole-mile bucket: mean fare of the sampled trips, sampled trips, and the
    estimated number of trips (sampled / fraction).
    """
    return sample.groupBy(distance_bucket().alias("trip_distance")).agg(
        exact_mean(fare).alias("average_total_fare"),
        F.count(F.lit(1)).alias("sampled_trips"),
        (F.count(F.lit(1)) / F.lit(fraction)).alias("estimated_trips"),
    )
