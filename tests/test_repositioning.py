"""Repositioning advice against the same recursion written out over dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from faretrail.operators.repositioning import repositioning_advice
from faretrail.schemas import PICKUP
from tests.rows import trip, trips_df

LABELS = "pickup_zone string, pickup_borough string, dropoff_zone string, dropoff_borough string"


def made_up_trips(n=400):
    rng = random.Random(4)
    rows = set()
    for i in range(n):
        start = datetime(2015, 1, 20) + timedelta(minutes=rng.randrange(3000))
        a, b = rng.choice(["ash", "elm", "fir", None]), rng.choice(["ash", "elm", "fir", "oak"])
        minutes = rng.choice([-5, 4, 11, 25, 500])
        rows.add((start, start + timedelta(minutes=minutes), a, b, rng.choice([5.0, 40.0, float("nan"), None]), i % 5, i))
    return sorted(rows, key=lambda r: r[-1])


def plain(rows, shift):
    """Earnings with ``left`` hours to go, from the definition."""
    waits, by_taxi = defaultdict(list), defaultdict(list)
    for r in rows:
        if r[1] >= r[0]:
            by_taxi[r[5]].append(r)
    for own in by_taxi.values():
        own.sort(key=lambda r: (r[0], r[1], r[6]))
        for one, two in zip(own, own[1:]):
            gap = (two[0] - one[1]).total_seconds() / 60
            if 0 <= gap <= 60 and one[3] == two[2]:
                waits[one[3]].append(gap)
    overall = sum(map(sum, waits.values())) / sum(map(len, waits.values()))
    good = [r for r in rows if r[2] and r[3] and 0 <= (r[1] - r[0]).total_seconds() / 60 <= 180]
    zones = {z for r in good for z in r[2:4]}
    hourly, routes = defaultdict(list), defaultdict(list)
    for r in good:
        minutes = (r[1] - r[0]).total_seconds() / 60
        hourly[r[2], r[0].hour].append((minutes, r[4] if r[4] and r[4] == r[4] else 0))
        routes[r[2], r[3]].append(minutes)
    rate = defaultdict(float)
    for (zone, hour), seen in hourly.items():
        wait = sum(waits[zone]) / len(waits[zone]) if waits.get(zone) else overall
        rate[zone, hour] = sum(c for _, c in seen) / (sum(m for m, _ in seen) + len(seen) * wait + 60)
    share = {}
    for a in zones:
        counts = {b: len(routes.get((a, b), [])) + (a == b) for b in zones}
        share |= {(a, b): n / sum(counts.values()) for b, n in counts.items()}
    worth, out = defaultdict(float), {}
    for left in range(1, shift + 1):
        new = {}
        for a in zones:
            drives = {b: sum(m) / len(m) for (x, b), m in routes.items() if x == a and b != a} | {a: 0.0}
            for h in range(24):
                earned = {
                    b: rate[b, h] * (60 - d) + sum(share[b, c] * worth[c, (h + 1) % 24] for c in zones)
                    for b, d in drives.items()
                    if d < 60
                }
                best = max(earned.values())
                new[a, h] = best
                out[a, h, left] = (best, best - earned[a], {b for b, e in earned.items() if e > best - 1e-5})
        worth = new
    return out


def test_advice_matches_the_recursion(spark):
    rows = made_up_trips()
    trips = trips_df(
        spark,
        [trip(tpep_pickup_datetime=r[0], tpep_dropoff_datetime=r[1], total_amount=r[4], taxi_id=r[5], vendor_id=r[6]) for r in rows],
    )
    labels = spark.createDataFrame([(r[6], r[2], "", r[3], "") for r in rows], f"vendor_id int, {LABELS}")
    want = plain(rows, 3)
    got = repositioning_advice(trips.join(labels, "vendor_id"), shift_hours=3).collect()
    assert len(got) == len(want)
    for r in got:
        best, gain, zones = want[r.zone, r.hour_of_day, r.hours_left]
        assert r.expected_earnings == pytest.approx(best, abs=1e-4) and r.gain == pytest.approx(gain, abs=1e-4)
        assert r.go_to in zones


def test_no_trips_give_no_advice(spark):
    none = spark.createDataFrame([], f"{trips_df(spark, [])._jdf.schema().toDDL()}, {LABELS}")
    assert repositioning_advice(none.where(f"{PICKUP} IS NOT NULL"), shift_hours=1).collect() == []
