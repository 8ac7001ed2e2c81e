"""Travel times against shortest paths found node by node, and hot spots of made-up pickups."""

from __future__ import annotations

import datetime
import statistics

import pytest

from faretrail.operators import travel

NOON = datetime.datetime(2015, 1, 20, 12)
TRIPS = "pickup_zone string, dropoff_zone string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def shortest(durations: dict[tuple[str, str], list[float]]) -> dict[tuple[str, str], tuple[int, float]]:
    """Trips and minutes per pair of zones: medians, and else the shortest chain of them."""
    routes = {pair: statistics.median(values) for pair, values in durations.items()}
    best = {pair: minutes for pair, minutes in routes.items() if pair[0] != pair[1]}
    zones = sorted({zone for pair in routes for zone in pair})
    for via in zones:
        into = [(a, best[a, via]) for a in zones if (a, via) in best]
        out = [(b, best[via, b]) for b in zones if (via, b) in best]
        for a, first in into:
            for b, second in out:
                if a != b and first + second < best.get((a, b), float("inf")):
                    best[a, b] = first + second
    found = {pair: (0, minutes) for pair, minutes in best.items()}
    return found | {pair: (len(durations[pair]), minutes) for pair, minutes in routes.items()}


def result(df):
    rows = df.collect()
    found = {(r.from_zone, r.to_zone): (r.trips, r.minutes) for r in rows}
    assert len(found) == len(rows)
    return found


def test_chains_fill_pairs_without_trips(spark):
    trips = [("A", "B", 5), ("A", "B", 8), ("B", "C", 1), ("C", "D", 2), ("D", "E", 0), ("A", "C", 30), ("C", "C", 4)]
    rows = [(a, b, NOON, NOON + datetime.timedelta(minutes=m)) for a, b, m in trips]
    rows += [("E", "A", NOON, None), ("E", "A", NOON, NOON - datetime.timedelta(minutes=1)), ("X", "Y", NOON, NOON)]
    found = result(travel.travel_times(spark.createDataFrame(rows, TRIPS)))
    assert found == {
        ("A", "B"): (2, 6.5),
        ("B", "C"): (1, 1.0),
        ("C", "D"): (1, 2.0),
        ("D", "E"): (1, 0.0),
        ("A", "C"): (1, 30.0),  # The detour takes 7.5 minutes, but the route has trips.
        ("C", "C"): (1, 4.0),
        ("X", "Y"): (1, 0.0),
        ("A", "D"): (0, 9.5),
        ("A", "E"): (0, 9.5),
        ("B", "D"): (0, 3.0),
        ("B", "E"): (0, 3.0),
        ("C", "E"): (0, 2.0),
    }
    assert result(travel.travel_times(spark.createDataFrame([], TRIPS))) == {}


def test_hot_spot_scores(spark):
    places = [(-73.995, 40.705), (-73.995, 40.705), (None, 40.7), (float("nan"), 40.7), (-73.995, 50.0)]
    trips = spark.createDataFrame(
        [(NOON, *place) for place in places] + [(None, -73.995, 40.705)],
        "tpep_pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double",
    )
    box = ((-7401, -7398), (4069, 4071), ("2015-01-20", "2015-01-21"))
    rows = travel.hot_spots(trips, *box).collect()
    assert len(rows) == 4 * 3 * 2 and sum(r.pickups for r in rows) == 2
    at = {(r.cell_x, r.cell_y, r.pickup_date.day): r for r in rows}
    assert at[-7400, 4070, 20].pickups == 2
    # 18 of 24 cells surround the busy one, itself included.
    mean, deviation = 2 / 24, (4 / 24 - (2 / 24) ** 2) ** 0.5
    assert at[-7400, 4070, 20].score == pytest.approx((2 - 18 * mean) / (deviation * ((24 * 18 - 18**2) / 23) ** 0.5))
    assert at[-7398, 4070, 20].score < 0
    assert {r.score for r in travel.hot_spots(trips.limit(0), *box).collect()} == {None}
