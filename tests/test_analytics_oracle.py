"""Quality, time, fare and taxi analytics against their equivalent SQL."""

from __future__ import annotations

import pytest

from faretrail.plans import analytics as a
from tests.oracle import assert_same_rows

CASES = [
    (a.trip_quality_audit, a.TRIP_QUALITY_AUDIT_SQL),
    (a.invalid_trip_quarantine, a.INVALID_TRIP_QUARANTINE_SQL),
    (a.dedupe_trips, a.DEDUPE_TRIPS_SQL),
    (a.repeated_trip_keys, a.REPEATED_TRIP_KEYS_SQL),
    (a.unmatched_cells, a.UNMATCHED_CELLS_SQL),
    (a.zone_lookup_issues, a.ZONE_LOOKUP_ISSUES_SQL),
    (a.label_coverage, a.LABEL_COVERAGE_SQL),
    (a.idle_zones, a.IDLE_ZONES_SQL),
    (a.zone_hour_pickups, a.ZONE_HOUR_PICKUPS_SQL),
    (a.borough_daily_pickups, a.BOROUGH_DAILY_PICKUPS_SQL),
    (a.weekday_hour_average, a.WEEKDAY_HOUR_AVERAGE_SQL),
    (a.hourly_average_by_borough, a.HOURLY_AVERAGE_BY_BOROUGH_SQL),
    (a.daily_trips_cumulative, a.DAILY_TRIPS_CUMULATIVE_SQL),
    (a.rolling_7day_zone_pickups, a.ROLLING_7DAY_ZONE_PICKUPS_SQL),
    (a.monthly_summary, a.MONTHLY_SUMMARY_SQL),
    (a.zone_rank_by_month, a.ZONE_RANK_BY_MONTH_SQL),
    (a.peak_hour_per_zone, a.PEAK_HOUR_PER_ZONE_SQL),
    (a.top_pickup_zones_per_borough, a.TOP_PICKUP_ZONES_PER_BOROUGH_SQL),
    (a.zone_share_of_borough, a.ZONE_SHARE_OF_BOROUGH_SQL),
    (a.same_zone_trip_share, a.SAME_ZONE_TRIP_SHARE_SQL),
    (a.trip_duration_by_zone, a.TRIP_DURATION_BY_ZONE_SQL),
    (a.borough_flow_matrix, a.BOROUGH_FLOW_MATRIX_SQL),
    (a.route_fare_stats, a.ROUTE_FARE_STATS_SQL),
    (a.fare_by_distance_by_borough, a.FARE_BY_DISTANCE_BY_BOROUGH_SQL),
    (a.median_fare_by_zone, a.MEDIAN_FARE_BY_ZONE_SQL),
    (a.fare_anomalies, a.FARE_ANOMALIES_SQL),
    (a.fare_distance_regression, a.FARE_DISTANCE_REGRESSION_SQL),
    (a.taxi_activity, a.TAXI_ACTIVITY_SQL),
    (a.top_taxis_by_revenue, a.TOP_TAXIS_BY_REVENUE_SQL),
    (a.forgotten_taxi_trip_counts, a.FORGOTTEN_TAXI_TRIP_COUNTS_SQL),
    (a.taxi_shifts, a.TAXI_SHIFTS_SQL),
    (a.tip_share_by_payment_type, a.TIP_SHARE_BY_PAYMENT_TYPE_SQL),
    (a.hourly_speed_by_borough, a.HOURLY_SPEED_BY_BOROUGH_SQL),
    (a.vendor_quality_audit, a.VENDOR_QUALITY_AUDIT_SQL),
    (a.busiest_cell_hourly_summary, a.BUSIEST_CELL_HOURLY_SUMMARY_SQL),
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
