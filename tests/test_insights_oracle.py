"""Every insight, audit and prepared table against its equivalent SQL at two scales."""

from __future__ import annotations

import pytest

from faretrail.plans import insights as q
from faretrail.plans import prepare as p
from tests.oracle import assert_same_rows

CASES = [
    (q.geocoded_trips_intended, p.GEOCODED_TRIPS_INTENDED_SQL),
    (q.clean_trips_intended, p.CLEAN_TRIPS_INTENDED_SQL),
    (q.geocoded_trips_coded, p.GEOCODED_TRIPS_CODED_SQL),
    (q.clean_trips_coded, p.CLEAN_TRIPS_CODED_SQL),
    (q.zone_lookup_dedup, q.ZONE_LOOKUP_DEDUP_SQL),
    (q.forget_list_parsed, q.FORGET_LIST_PARSED_SQL),
    (q.cell_key_decode, q.CELL_KEY_DECODE_SQL),
    (q.time_extent, q.TIME_EXTENT_SQL),
    (q.distinct_taxis, q.DISTINCT_TAXIS_SQL),
    (q.forget_audit, q.FORGET_AUDIT_SQL),
    (q.completeness_audit, q.COMPLETENESS_AUDIT_SQL),
    (q.fare_by_distance, q.FARE_BY_DISTANCE_SQL),
    (q.fare_by_distance_bounded, q.FARE_BY_DISTANCE_BOUNDED_SQL),
    (q.pickups_by_zone, q.PICKUPS_BY_ZONE_SQL),
    (q.pickups_by_borough, q.PICKUPS_BY_BOROUGH_SQL),
    (q.pickup_zone_stats, q.PICKUP_ZONE_STATS_SQL),
    (q.pickup_borough_stats, q.PICKUP_BOROUGH_STATS_SQL),
    (q.dropoff_zone_stats, q.DROPOFF_ZONE_STATS_SQL),
    (q.dropoff_borough_stats, q.DROPOFF_BOROUGH_STATS_SQL),
    (q.route_counts, q.ROUTE_COUNTS_SQL),
    (q.route_ranks, q.ROUTE_RANKS_SQL),
    (q.top_destinations, q.TOP_DESTINATIONS_SQL),
    (q.hourly_trip_totals, q.HOURLY_TRIP_TOTALS_SQL),
    (q.hourly_trip_average, q.HOURLY_TRIP_AVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf001, duck001, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_medium(spark, sf01, duck01, query, sql):
    assert_same_rows(query(spark, sf01), duck01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)
