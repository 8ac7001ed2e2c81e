"""The preparation chain: period, forget, label, completeness and distance filters.

It turns the three raw inputs into the two tables every report reads:
``geocoded`` (trips without forgotten taxis, labelled at both ends) and ``clean``
(the fully labelled subset). The plan is fully lazy; Catalyst pushes the period
filter into the trip scan, runs the forget step and both lookups as joins in one
stage when the small sides broadcast, and converts the outer lookups into inner
joins once the completeness filter follows them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from faretrail.config import INTENDED, JobConfig
from faretrail.operators.cleaning import (
    forget_taxis,
    parse_forget_list,
    require_labels,
    within_period,
    within_range,
)
from faretrail.operators.geocoding import dedup_lookup, geocode_both, lookup_lines
from faretrail.schemas import PICKUP
from faretrail.sources.readers import Inputs


@dataclass(frozen=True)
class Prepared:
    geocoded: DataFrame
    clean: DataFrame


def period_trips(trips: DataFrame, config: JobConfig) -> DataFrame:
    """The trips the run looks at: the study period, or everything if it has none."""
    if not config.apply_period:
        return trips
    return within_period(
        trips, PICKUP, config.period_start, config.period_end, config.whole_end_day
    )


def zone_lookup(zones: DataFrame, config: JobConfig) -> DataFrame:
    """The lookup the run joins: one row per cell, or every well-formed line."""
    return dedup_lookup(zones) if config.dedup_lookup else lookup_lines(zones)


def forgotten_removed(inputs: Inputs, config: JobConfig) -> DataFrame:
    """Period trips without the trips of listed taxis."""
    return forget_taxis(period_trips(inputs.trips, config), parse_forget_list(inputs.forget))


def geocoded_trips(inputs: Inputs, config: JobConfig = INTENDED) -> DataFrame:
    """Period trips without forgotten taxis, labelled at both ends (26 columns)."""
    return geocode_both(forgotten_removed(inputs, config), zone_lookup(inputs.zones, config))


def clean_from_geocoded(geocoded: DataFrame, config: JobConfig) -> DataFrame:
    """Fully labelled rows, within the distance limit when the config asks for it."""
    clean = require_labels(geocoded)
    if config.distance_filter_clean:
        clean = within_range(clean, "trip_distance", config.distance_low, config.distance_high)
    return clean


def prepare(inputs: Inputs, config: JobConfig = INTENDED) -> Prepared:
    """Both tables of a run under ``config``."""
    geocoded = geocoded_trips(inputs, config)
    return Prepared(geocoded=geocoded, clean=clean_from_geocoded(geocoded, config))


# Equivalent SQL (DuckDB dialect) for the prepared tables, over views named taxi_trips,
# taxi_zones and forget_requests. Report queries extend these common table
# expressions; tests compare every query with its SQL.

FORGET_IDS_CTE = """forget_ids AS (
    SELECT DISTINCT CAST(trim(taxi_id) AS BIGINT) AS taxi_id
    FROM forget_requests WHERE taxi_id IS NOT NULL
)"""

ZONE_KEYS_CTE = r"""zone_keys AS (
    SELECT TRY_CAST(regexp_extract(h3_index, '^\s*([0-9]{1,19})\s*$', 1) AS BIGINT) AS cell,
           zone, borough
    FROM taxi_zones
)"""

DEDUP_LOOKUP_CTE = """lookup AS (
    SELECT cell, zone, borough FROM zone_keys
    WHERE cell IS NOT NULL AND zone IS NOT NULL AND borough IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY zone, borough) = 1
)"""

LINES_LOOKUP_CTE = """lookup AS (
    SELECT cell, zone, borough FROM zone_keys WHERE cell IS NOT NULL
)"""


def decode_cell_sql(column: str) -> str:
    return (
        f"TRY_CAST('0x' || regexp_extract({column}, "
        r"'^\s*(?:0[xX])?([0-9a-fA-F]{1,16})\s*$', 1) AS BIGINT)"
    )


PERIOD_SQL = (
    "tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00' "
    "AND TIMESTAMP '2015-02-15 00:00:00'"
)


def geocoded_ctes(period: bool, dedup: bool) -> str:
    where = f"WHERE {PERIOD_SQL}" if period else ""
    return f"""{FORGET_IDS_CTE},
{ZONE_KEYS_CTE},
{DEDUP_LOOKUP_CTE if dedup else LINES_LOOKUP_CTE},
kept AS (
    SELECT t.*, {decode_cell_sql('t.pickup_h3_index')} AS _pc, {decode_cell_sql('t.dropoff_h3_index')} AS _dc
    FROM (SELECT * FROM taxi_trips {where}) t
    WHERE NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id)
),
geocoded AS (
    SELECT k.* EXCLUDE (_pc, _dc),
           p.zone AS pickup_zone, p.borough AS pickup_borough,
           d.zone AS dropoff_zone, d.borough AS dropoff_borough
    FROM kept k
    LEFT JOIN lookup p ON p.cell = k._pc
    LEFT JOIN lookup d ON d.cell = k._dc
)"""


INTENDED_CTES = (
    geocoded_ctes(period=True, dedup=True)
    + """,
clean AS (
    SELECT * FROM geocoded
    WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL
      AND dropoff_zone IS NOT NULL AND dropoff_borough IS NOT NULL
      AND trip_distance BETWEEN 0 AND 65 AND NOT isnan(trip_distance)
)"""
)

CODED_CTES = (
    geocoded_ctes(period=False, dedup=False)
    + """,
clean AS (
    SELECT * FROM geocoded
    WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL
      AND dropoff_zone IS NOT NULL AND dropoff_borough IS NOT NULL
)"""
)

GEOCODED_TRIPS_INTENDED_SQL = f"WITH {INTENDED_CTES} SELECT * FROM geocoded"
CLEAN_TRIPS_INTENDED_SQL = f"WITH {INTENDED_CTES} SELECT * FROM clean"
GEOCODED_TRIPS_CODED_SQL = f"WITH {CODED_CTES} SELECT * FROM geocoded"
CLEAN_TRIPS_CODED_SQL = f"WITH {CODED_CTES} SELECT * FROM clean"
