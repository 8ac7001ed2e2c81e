"""The trip store: any order of arrival gives the same content, and forgotten trips leave the files."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest

from faretrail.plans import store as stores
from faretrail.sources import tables
from tests.oracle import assert_same_rows
from tests.rows import forget_df, trip, trips_df


def test_matches_sql(spark, sf01, duck01):
    assert_same_rows(stores.trip_store_load(spark, sf01), duck01, stores.TRIP_STORE_LOAD_SQL)


def test_matches_sql_odd_rows(spark, odd, duck_odd):
    assert_same_rows(stores.trip_store_load(spark, odd), duck_odd, stores.TRIP_STORE_LOAD_SQL)


def at(day, hour):
    return datetime(2015, 1, day, hour)


def ride(taxi, day, hour, **more):
    start = at(day, hour)
    return trip(taxi_id=taxi, tpep_pickup_datetime=start, tpep_dropoff_datetime=start + timedelta(minutes=9), **more)


NAN = float("nan")
BATCHES = [
    [ride(1, 1, 5), ride(1, 1, 5), ride(2, 1, 6), ride(None, 2, 7), ride(3, 2, 8, total_amount=NAN)],
    [ride(2, 1, 6), ride(1, 2, 9), ride(3, 2, 8, total_amount=NAN), ride(1, 1, 5, trip_distance=-1.0)],
    [ride(1, 1, 5, trip_distance=-1.0), trip(tpep_pickup_datetime=None), ride(4, 3, 1)],
]


def content(store):
    return [Counter(map(str, t.read().collect())) for t in (store.trips, store.quarantine)]


def stored_taxis(spark, path):
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return {r.taxi_id for part in ("trips", "quarantine") for r in files.parquet(f"{path}/{part}").collect()}


@pytest.mark.parametrize("order", ["012f", "f210", "0f1f2", "001122f0"])
def test_order_and_repeats_of_batches_change_nothing(spark, tmp_path, order):
    path = str(tmp_path / "store")
    store = stores.TripStore(spark, path)
    for step in order:
        if step == "f":
            store.forget(forget_df(spark, ["0002", None, " 4 "]))
        else:
            store.add_trips(trips_df(spark, BATCHES[int(step)]))
    rows = [r for batch in BATCHES for r in batch if r[-1] not in (2, 4)]
    kept = {str(r) for r in rows}
    valid, invalid = content(store)
    assert set(valid.values()) == set(invalid.values()) == {1}
    assert len(valid) + len(invalid) == len(kept) and len(valid) == 4
    assert sorted(r.reason for r in store.quarantine.read().collect()) == ["distance_invalid", "pickup_null"]
    assert stored_taxis(spark, path) == {1, 3, None}
    before = store.trips.folders()
    store.add_trips(trips_df(spark, BATCHES[0]))
    store.forget(forget_df(spark, ["2"]))
    assert content(store) == [valid, invalid] and store.trips.folders().keys() == before.keys()


def test_forgetting_rewrites_only_the_dates_it_must(spark, tmp_path):
    store = stores.TripStore(spark, str(tmp_path / "store"))
    store.add_trips(trips_df(spark, [ride(1, 1, 1), ride(2, 1, 2), ride(1, 2, 3)]))
    before = store.trips.folders()
    store.forget(forget_df(spark, ["2"]))
    after = store.trips.folders()
    assert after["2015-01-02"] == before["2015-01-02"] and after["2015-01-01"] != before["2015-01-01"]


def test_a_malformed_request_changes_nothing(spark, tmp_path):
    store = stores.TripStore(spark, str(tmp_path / "store"))
    store.add_trips(trips_df(spark, [ride(1, 1, 1)]))
    before = content(store)
    with pytest.raises(Exception, match="malformed"):
        store.forget(forget_df(spark, ["1", "one"]))
    assert content(store) == before and store.forgotten().isEmpty()


def test_files_of_an_earlier_program_are_named_not_removed(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    stores.TripStore(spark, path).add_trips(trips_df(spark, [ride(1, 1, 1), ride(2, 1, 2)]))
    monkeypatch.setattr(tables, "_written", set())
    later = stores.TripStore(spark, path)
    with pytest.raises(RuntimeError, match="may hold forgotten trips") as error:
        later.forget(forget_df(spark, ["2"]))
    assert [r.taxi_id for r in later.trips.read().collect()] == [1]
    [left] = later.trips.unused()
    assert left in str(error.value) and os.path.isdir(left)


def test_an_empty_store(spark, tmp_path):
    store = stores.TripStore(spark, str(tmp_path / "store"))
    store.add_trips(trips_df(spark, []))
    store.forget(forget_df(spark, []))
    assert stores.daily_summary(store.trips.read()).collect() == []
