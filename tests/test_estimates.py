"""Queries without an exact SQL statement, checked against brute force or stated bounds."""

from __future__ import annotations

from collections import defaultdict, deque
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from faretrail.plans import advanced, analytics, streams
from faretrail.plans.prepare import CLEAN_TRIPS_INTENDED_SQL, GEOCODED_TRIPS_CODED_SQL, INTENDED_CTES
from tests.plans import plan_text


@pytest.fixture(scope="module")
def clean_rows(duck001):
    return duck001.execute(f"WITH {INTENDED_CTES} SELECT * FROM clean").fetchdf()


def test_distinct_taxi_estimates_within_five_percent(spark, sf001, duck001, clean_rows):
    got = {r.pickup_zone: r.estimated_taxis for r in advanced.approx_distinct_taxis_by_zone(spark, sf001).collect()}
    exact = clean_rows.groupby("pickup_zone")["taxi_id"].nunique()
    assert set(got) == set(exact.index)
    for zone, n in exact.items():
        assert abs(got[zone] - n) <= 0.05 * n
    by_day = {r.pickup_date: r.estimated_taxis for r in advanced.approx_distinct_taxis_by_day(spark, sf001).collect()}
    exact_day = dict(
        duck001.execute(
            f"""WITH {INTENDED_CTES} SELECT CAST(tpep_pickup_datetime AS DATE), count(DISTINCT taxi_id)
            FROM geocoded GROUP BY 1"""
        ).fetchall()
    )
    assert set(by_day) == set(exact_day)
    for day, n in exact_day.items():
        assert abs(by_day[day] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, sf001, clean_rows):
    got = {r.pickup_borough: r for r in advanced.approx_fare_quantiles_by_borough(spark, sf001).collect()}
    values = clean_rows[clean_rows.total_amount.notna()].groupby("pickup_borough")["total_amount"]
    for borough, series in values:
        v = np.sort(series.to_numpy())
        n = len(v)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.nonzero(v == got[borough][name])[0] + 1
            # Ranks are whole numbers, so a small group cannot get closer than one rank.
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(0.01 * n, 1)


def test_heavy_hitters_against_exact_counts(spark, sf01, duck01):
    exact = {
        (p, d): n
        for p, d, n in duck01.execute(
            f"SELECT pickup_zone, dropoff_zone, count(*) FROM ({CLEAN_TRIPS_INTENDED_SQL}) GROUP BY ALL"
        ).fetchall()
    }
    n = sum(exact.values())
    got = {
        (r.pickup_zone, r.dropoff_zone): r.estimated_trips
        for r in advanced.approx_route_heavy_hitters(spark, sf01).collect()
    }
    due = {pair for pair, count in exact.items() if count >= 0.002 * n}
    assert due and due <= set(got)
    assert all(exact[pair] >= 0.001 * n and abs(estimate - exact[pair]) <= 0.001 * n for pair, estimate in got.items())


def _physical(df) -> str:
    return plan_text(df).split("== Physical Plan ==")[1]


def test_heavy_hitters_need_no_python_worker(spark, sf001):
    plan = _physical(advanced.approx_route_heavy_hitters(spark, sf001))
    assert "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan


def test_idle_zones_read_the_trips_once(spark, sf001):
    assert _physical(analytics.idle_zones(spark, sf001)).count("taxi_trips.parquet") == 1


def test_a_sample_is_taken_before_the_joins(spark, sf001):
    plan = _physical(advanced.sampled_fare_by_distance(spark, sf001))
    # Plans print from the last step to the first.
    assert plan.rindex("Join") < plan.index("Sample")


def test_repeated_keys_compare_only_their_own_rows(spark, sf001):
    plan = _physical(analytics.repeated_trip_keys(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sample_estimates_cover_the_table(spark, sf001, duck001):
    total = duck001.execute(f"SELECT count(*) FROM ({GEOCODED_TRIPS_CODED_SQL})").fetchall()[0][0]
    rows = advanced.sampled_fare_by_distance(spark, sf001).collect()
    estimated = sum(r.estimated_trips for r in rows)
    sampled = sum(r.sampled_trips for r in rows)
    # A 10% Bernoulli sample: the count has standard deviation sqrt(n * 0.1 * 0.9).
    assert abs(sampled - 0.1 * total) <= 5 * (total * 0.09) ** 0.5
    assert estimated == pytest.approx(sampled / 0.1)


def _edges(duck):
    return duck.execute(
        f"WITH {INTENDED_CTES} SELECT pickup_zone, dropoff_zone, count(*) FROM clean GROUP BY 1, 2"
    ).fetchall()


def test_pagerank_against_power_iteration(spark, sf001, duck001):
    edges = _edges(duck001)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        out[index[a]] += w
    for a, b, w in edges:
        m[index[b], index[a]] += w / out[index[a]]
    sinks = (out == 0).astype(float)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        p = 0.15 / n + 0.85 * (m @ p + (sinks @ p) / n)
    got = {r.zone: r.pagerank for r in advanced.zone_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - p[index[v]]) <= 1e-6 * p[index[v]]


def test_components_against_union_find(spark, sf001, duck001):
    edges = _edges(duck001)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    both = defaultdict(int)
    for a, b, w in edges:
        find(a), find(b)
        if a != b:
            both[tuple(sorted((a, b)))] += w
    for (a, b), w in both.items():
        if w >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    want = {v: min(group) for group in members.values() for v in group}
    got = {r.zone: r.component for r in advanced.zone_connected_components(spark, sf001).collect()}
    assert got == want


def test_hops_against_breadth_first_search(spark, sf001, duck001):
    edges = _edges(duck001)
    pickups = defaultdict(int)
    nxt = defaultdict(set)
    for a, b, w in edges:
        pickups[a] += w
        nxt[a].add(b)
    source = min(pickups, key=lambda z: (-pickups[z], z))
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for u in nxt[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    got = {r.zone: r.hops for r in advanced.reachable_zones(spark, sf001).collect()}
    assert got == dist


def test_duration_model_beats_the_mean_on_held_out_trips(spark, sf01):
    r = advanced.trip_duration_model(spark, sf01).collect()[0]
    assert r.test_rows > 0 and r.train_rows > r.test_rows
    assert r.rmse < 0.8 * r.baseline_rmse


def test_kmeans_assigns_every_fixed_position(spark, sf001, duck001):
    rows = advanced.pickup_kmeans(spark, sf001).collect()
    fixed = duck001.execute(
        """SELECT count(*) FROM taxi_trips WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
           AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
           AND NOT (pickup_longitude = 0 AND pickup_latitude = 0)
           AND pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90"""
    ).fetchall()[0][0]
    assert len(rows) == 8
    assert sum(r.pickups for r in rows) == fixed


def test_forecast_covers_the_next_week(spark, sf001, clean_rows):
    rows = advanced.demand_forecast_by_zone_hour(spark, sf001).collect()
    zones = set(clean_rows.pickup_zone)
    assert {r.pickup_zone for r in rows} == zones
    assert len(rows) == 168 * len(zones)
    last = clean_rows.tpep_pickup_datetime.max().normalize().to_pydatetime()
    hours = sorted({r.forecast_hour for r in rows})
    assert hours[0] == last + timedelta(days=1) and len(hours) == 168
    assert all(r.expected_pickups >= 0 for r in rows)


def test_distance_limit_is_the_end_of_the_unbroken_run(spark, sf001, duck001):
    r = advanced.distance_limit_choice(spark, sf001).collect()[0]
    counts = dict(
        duck001.execute(
            f"""SELECT round(trip_distance, 0), count(*) FROM ({GEOCODED_TRIPS_CODED_SQL})
            WHERE trip_distance >= 0 AND NOT isnan(trip_distance) GROUP BY 1"""
        ).fetchall()
    )
    b = 0
    while counts.get(float(b + 1), 0) >= r.min_trips:
        b += 1
    assert r.upper_limit == b
    assert r.trips == sum(counts.values())


def test_late_trips_against_a_walk_in_file_order(spark, sf001):
    table = pq.read_table(f"{sf001}/taxi_trips.parquet", columns=["taxi_id", "tpep_pickup_datetime"]).to_pylist()
    mark = None
    want = []
    for row in table:
        p = row["tpep_pickup_datetime"]
        if p is not None and mark is not None and (mark - p) > timedelta(minutes=60):
            want.append((row["taxi_id"], p, (mark - p).total_seconds() / 60))
        if p is not None:
            mark = p if mark is None else max(mark, p)
    got = [
        (r.taxi_id, r.tpep_pickup_datetime, r.minutes_late)
        for r in streams.stream_late_trip_audit(spark, sf001).collect()
    ]

    def key(t):
        return (t[1], -1 if t[0] is None else t[0], t[2])

    assert sorted(got, key=key) == sorted(want, key=key)
