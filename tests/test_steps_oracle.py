"""Single preparation steps and sink round trips against their equivalent SQL."""

from __future__ import annotations

import pytest

from faretrail.plans import steps as s
from tests.oracle import assert_same_rows

CASES = [
    (s.scan_trips_parquet, s.SCAN_TRIPS_PARQUET_SQL),
    (s.scan_zones_csv, s.SCAN_ZONES_CSV_SQL),
    (s.scan_forget_list_csv, s.SCAN_FORGET_LIST_CSV_SQL),
    (s.sink_csv_single_file, s.SINK_CSV_SINGLE_FILE_SQL),
    (s.sink_csv_overwrite, s.SINK_CSV_OVERWRITE_SQL),
    (s.filter_pickup_period, s.FILTER_PICKUP_PERIOD_SQL),
    (s.filter_distance_range, s.FILTER_DISTANCE_RANGE_SQL),
    (s.forget_anti_join, s.FORGET_ANTI_JOIN_SQL),
    (s.geocode_pickup, s.GEOCODE_PICKUP_SQL),
    (s.normalize_cell_keys, s.NORMALIZE_CELL_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf001, duck001, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd_rows(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)
