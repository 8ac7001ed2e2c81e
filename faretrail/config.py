"""Job settings, with two presets.

``CODED`` keeps the legacy report semantics (no study period, every lookup line joined,
pickup-grouped area statistics, hourly totals, means of ``fare_amount``); ``INTENDED``
is the specified analysis. Every difference between them is one field, so a user can
mix them with :func:`dataclasses.replace`.
"""

from __future__ import annotations

from dataclasses import dataclass

# The study period of the analysis: both bounds inclusive, local wall-clock time.
PERIOD_START = "2015-01-15 00:00:00"
PERIOD_END = "2015-02-15 00:00:00"

# Trip distances outside this closed range (miles) are treated as implausible.
DISTANCE_LOW = 0.0
DISTANCE_HIGH = 65.0


@dataclass(frozen=True)
class JobConfig:
    """What the preparation and reporting steps do.

    apply_period: keep only pickups inside [period_start, period_end] before forgetting.
    whole_end_day: extend the end bound to the whole last day instead of its first instant.
    distance_filter_clean: also restrict the clean table to [distance_low, distance_high].
    fare_column: the money column averaged by the fare and area reports.
    dedup_lookup: keep one (zone, borough) per cell instead of joining every lookup line.
    area_role: 'pickup' or 'dropoff'; the end of the trip that area statistics group by.
    hourly_per_day: average hourly counts over dates instead of reporting totals.
    """

    apply_period: bool
    distance_filter_clean: bool
    fare_column: str
    dedup_lookup: bool
    area_role: str
    hourly_per_day: bool
    whole_end_day: bool = False
    period_start: str = PERIOD_START
    period_end: str = PERIOD_END
    distance_low: float = DISTANCE_LOW
    distance_high: float = DISTANCE_HIGH
    top_k: int = 5


CODED = JobConfig(
    apply_period=False,
    distance_filter_clean=False,
    fare_column="fare_amount",
    dedup_lookup=False,
    area_role="pickup",
    hourly_per_day=False,
)

INTENDED = JobConfig(
    apply_period=True,
    distance_filter_clean=True,
    fare_column="total_amount",
    dedup_lookup=True,
    area_role="dropoff",
    hourly_per_day=True,
)

PRESETS = {"coded": CODED, "intended": INTENDED}
