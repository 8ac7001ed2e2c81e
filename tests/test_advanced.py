"""Shifts, medians, sketches and graph algorithms against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from faretrail.operators import activity, approx, fares, graph
from tests.plans import plan_text
from tests.rows import CELL_A, CELL_B, CELL_C, trip, trips_df


def brute_force_shifts(rows, gap=timedelta(minutes=60)):
    """Shifts by walking each taxi's trips in pickup order."""
    by_taxi = defaultdict(list)
    for taxi, p, d in rows:
        if taxi is None or p is None or d is None or d < p:
            continue
        by_taxi[taxi].append((p, d))
    out = set()
    for taxi, trips in by_taxi.items():
        trips.sort()
        start, end, n = None, None, 0
        for p, d in trips:
            if start is None or p > end + gap:
                if start is not None:
                    out.add((taxi, start, end, n))
                start, end, n = p, d, 0
            end = max(end, d)
            n += 1
        out.add((taxi, start, end, n))
    return out


def test_taxi_shifts_match_a_sequential_walk(spark):
    rng = random.Random(5)
    base = datetime(2015, 1, 20, 0, 0)
    rows = []
    for taxi in (1, 2, 3, None):
        t = base
        for _ in range(60):
            # Gaps straddle the one-hour limit and chunk boundaries; some trips repeat,
            # overlap earlier ones, or have their dropoff before the pickup.
            t += timedelta(minutes=rng.choice([0, 5, 30, 59, 60, 61, 90, 200, 1500]))
            d = t + timedelta(minutes=rng.choice([0, 10, 45, 130, 400]))
            if rng.random() < 0.05:
                d = t - timedelta(minutes=5)
            rows.append((taxi, t, d))
            if rng.random() < 0.1:
                rows.append((taxi, t, d))
    rows.append((4, None, base))
    df = trips_df(spark, [trip(taxi_id=a, tpep_pickup_datetime=p, tpep_dropoff_datetime=d) for a, p, d in rows])
    for chunk in ("HOUR", "DAY"):
        got = {tuple(r) for r in activity.taxi_shifts(df, 60, chunk).select("taxi_id", "shift_start", "shift_end", "trips").collect()}
        assert got == brute_force_shifts(rows)


def test_exact_median_by_group(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 40))) for g in "abc" for _ in range(rng.randint(1, 30))]
    rows += [("a", None), ("a", float("nan")), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.values, r.median) for r in fares.median_by_group(df, "g", "x").collect()}
    for g in "abc":
        values = [x for k, x in rows if k == g and x is not None and x == x]
        assert got[g] == (len(values), float(np.median(values)))
    assert "d" not in got


def test_heavy_hitters_keep_frequent_pairs(spark):
    rng = random.Random(11)
    keys = [("hot", "a")] * 300 + [("warm", "b")] * 120 + [("mild", "c")] * 40
    keys += [(f"z{rng.randint(0, 900)}", f"z{rng.randint(0, 900)}") for _ in range(9540)]
    rng.shuffle(keys)
    df = spark.createDataFrame(keys, "pickup_zone string, dropoff_zone string").repartition(6)
    exact = Counter(keys)
    n = len(keys)
    got = {
        (r.pickup_zone, r.dropoff_zone): r.estimated_trips
        for r in approx.heavy_hitters(df, ["pickup_zone", "dropoff_zone"], 0.01, 0.001).collect()
    }
    for pair, count in exact.items():
        if count >= 0.01 * n:
            assert pair in got
        if count < 0.005 * n:
            assert pair not in got
    for pair, estimate in got.items():
        assert abs(estimate - exact[pair]) <= 0.005 * n


def test_approx_distinct_and_quantiles_are_within_bounds(spark):
    rng = random.Random(2)
    rows = [(g, rng.randint(1, 3000), float(rng.randint(0, 10_000)) / 100) for g in "xy" for _ in range(20_000)]
    rows += [("x", None, None)]
    df = spark.createDataFrame(rows, "g string, taxi_id int, total_amount double")
    est = {r.g: r.estimated_taxis for r in approx.approx_distinct(df, "g").collect()}
    for g in "xy":
        exact = len({t for k, t, _ in rows if k == g and t is not None})
        assert abs(est[g] - exact) <= 0.05 * exact
    q = {r.g: r for r in approx.approx_quantiles(df, "g", "total_amount").collect()}
    for g in "xy":
        values = sorted(v for k, _, v in rows if k == g and v is not None)
        n = len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[g][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def numpy_pagerank(nodes, weights, d=0.85):
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for (a, b), w in weights.items():
        out[a] += w
    for (a, b), w in weights.items():
        m[index[b], index[a]] += w / out[a]
    sinks = np.array([1.0 if out[v] == 0 else 0.0 for v in nodes])
    p = np.full(n, 1.0 / n)
    for _ in range(1000):
        p = (1 - d) / n + d * (m @ p + (sinks @ p) / n)
    return {v: p[index[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    weights = {("a", "b"): 3, ("b", "c"): 1, ("c", "a"): 2, ("a", "a"): 1, ("b", "d"): 4, ("c", "e"): 1}
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src string, dst string, weight long")
    got = {r.node: r.pagerank for r in graph.pagerank(edges).collect()}
    want = numpy_pagerank(sorted(got), weights)
    assert got.keys() == want.keys()
    for v in want:
        assert abs(got[v] - want[v]) <= 1e-6 * want[v]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_and_hops(spark):
    links = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")], "a string, b string"
    )
    got = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}
    edges = spark.createDataFrame(
        [("s", "x", 1), ("x", "y", 1), ("y", "s", 1), ("s", "s", 5), ("z", "s", 1)],
        "src string, dst string, weight long",
    )
    hops = {r.node: r.hops for r in graph.hop_distances(edges, "s").collect()}
    assert hops == {"s": 0, "x": 1, "y": 2}


@pytest.mark.parametrize("chunk", ["HOUR"])
def test_shift_plan_has_no_single_partition_window(spark, chunk):
    df = trips_df(spark, [trip()])
    plan = activity.taxi_shifts(df, 60, chunk)
    text = plan_text(plan)
    assert "SinglePartition" not in text
    assert plan.count() == 1


def test_revenue_ranking_keeps_ties(spark):
    rows = [trip(taxi_id=i, total_amount=float(v)) for i, v in enumerate([50, 40, 40, 30, 20, 20, 20, 10, 9, 8, 7, 6])]
    rows.append(trip(taxi_id=99, total_amount=None))
    got = activity.top_taxis_by_revenue(trips_df(spark, rows), 5).orderBy("rank", "taxi_id").collect()
    assert [r["rank"] for r in got] == [1, 2, 2, 4, 5, 5, 5]
    assert 99 not in [r.taxi_id for r in got]


def test_duration_uses_wall_clock(spark):
    from faretrail.operators.temporal import trip_duration_by_zone

    df = spark.createDataFrame(
        [("A", datetime(2015, 1, 20, 8, 0), datetime(2015, 1, 20, 8, 30)),
         ("A", datetime(2015, 1, 20, 9, 0), datetime(2015, 1, 20, 9, 15)),
         ("A", datetime(2015, 1, 20, 9, 0), datetime(2015, 1, 20, 8, 15))],
        "pickup_zone string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    r = trip_duration_by_zone(df).collect()[0]
    assert (r.trips, r.average_duration_minutes, r.max_duration_minutes) == (2, 22.5, 30.0)


def test_busiest_cell_summary_ties_insiders_and_reversed_times(spark):
    from faretrail.operators.temporal import busiest_cell_by_hour

    def at(hour, minute):
        return datetime(2015, 1, 20, hour, minute)

    rows = [
        trip(pickup_h3_index=CELL_A, dropoff_h3_index=CELL_B, tpep_pickup_datetime=at(8, 0),
             tpep_dropoff_datetime=at(8, 10), total_amount=10.0),
        trip(pickup_h3_index=CELL_A, dropoff_h3_index=CELL_C, tpep_pickup_datetime=at(8, 30),
             tpep_dropoff_datetime=at(8, 50), total_amount=20.0),
        # Upper case decodes to the same cell, so B ties A on two pickups.
        trip(pickup_h3_index=CELL_B.upper(), dropoff_h3_index=CELL_A, tpep_pickup_datetime=at(8, 5),
             tpep_dropoff_datetime=at(8, 25), total_amount=30.0),
        trip(pickup_h3_index=CELL_B, dropoff_h3_index=CELL_B, tpep_pickup_datetime=at(9, 0),
             tpep_dropoff_datetime=at(9, 20), total_amount=40.0),
        trip(pickup_h3_index="not a cell", dropoff_h3_index=CELL_A, tpep_pickup_datetime=at(9, 10),
             tpep_dropoff_datetime=at(9, 40), total_amount=50.0),
        # Dropoff recorded before pickup: counted, but left out of the mean duration.
        trip(pickup_h3_index=CELL_C, dropoff_h3_index=CELL_A, tpep_pickup_datetime=at(10, 30),
             tpep_dropoff_datetime=at(10, 20), total_amount=15.0),
    ]
    got = busiest_cell_by_hour(trips_df(spark, rows)).orderBy("hour_of_day").collect()
    # A and B tie on pickups; the lower cell number, A, is the busiest.
    a = int(CELL_A, 16)
    assert [tuple(r) for r in got] == [
        (a, 8, 3, 2, 1, 20.0, 50 / 3),
        (a, 9, 1, 0, 1, 50.0, 30.0),
        (a, 10, 1, 0, 1, 15.0, None),
    ]
