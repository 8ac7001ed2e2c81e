"""Work is spread by the number of rows, not by zones, clusters or files."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from faretrail.llm import components as links
from faretrail.operators import learning, quality
from faretrail.plans.store import TripStore
from faretrail.sources.dated import DatedTable
from faretrail.streaming import jobs
from tests.plans import plan_text
from tests.rows import trip, trips_df

START = datetime(2015, 1, 20)


@pytest.fixture
def no_small_tables(spark):
    """As with large inputs, Spark can't tell that one side of a join is small."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(key)
    spark.conf.set(key, -1)
    yield
    spark.conf.set(key, usual)


def test_hot_spots_move_no_trips_to_their_cluster(spark, no_small_tables):
    rows = [trip(pickup_longitude=-74.0 + i % 2, pickup_latitude=40.0 + i % 2 + i / 1e4) for i in range(40)]
    spots = learning.pickup_hot_spots(trips_df(spark, rows), k=2)
    assert "SortMergeJoin" not in plan_text(spots)
    assert [r.pickups for r in spots.collect()] == [20, 20]


def test_duration_model_moves_no_trips_to_their_zone(spark, no_small_tables):
    rows = [
        (START, START + timedelta(minutes=5 + i % 7), float(i % 7), f"zone {i % 2}", "zone 3") for i in range(60)
    ]
    columns = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
    trips = spark.createDataFrame(rows, columns + "pickup_zone string, dropoff_zone string")
    model = learning.trip_duration_model(trips, trees=2, depth=2)
    assert "SortMergeJoin" not in plan_text(model)
    found = model.first()
    assert found.train_rows + found.test_rows == 60


def test_whole_rows_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 50, raising=False)
    nan = float("nan")
    rows = [trip(taxi_id=i, total_amount=nan, tip_amount=None) for i in range(1000)]
    trips = trips_df(spark, rows + rows[:100])
    distinct = quality.duplicate_free(trips)
    sizes = distinct.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == 1000 and max(sizes) <= 150
    assert quality.repeated_rows(trips).first().failing_rows == 100


def test_late_trips_do_not_depend_on_pieces(spark, tmp_path, monkeypatch):
    hours = [(7 * i) % 24 for i in range(50)]
    rows = [trip(taxi_id=i, tpep_pickup_datetime=START + timedelta(hours=h)) for i, h in enumerate(hours)]
    trips_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/in")
    monkeypatch.setattr(jobs, "LATE_PIECE_ROWS", 4)
    late = jobs.stream_late_trips(spark, f"{tmp_path}/in", f"{tmp_path}/work", f"{tmp_path}/checkpoint")
    want = [(i, 60.0 * (max(hours[:i]) - h)) for i, h in enumerate(hours) if i and max(hours[:i]) - h > 1]
    assert sorted((r.taxi_id, r.minutes_late) for r in late.collect()) == want


def test_store_shuffles_arriving_trips_once(spark, tmp_path, monkeypatch):
    written = []

    def write(table, rows, usual=DatedTable._write):
        written.append(plan_text(rows).partition("== Physical Plan ==")[2].count("Exchange"))
        return usual(table, rows)

    monkeypatch.setattr(DatedTable, "_write", write)
    store = TripStore(spark, f"{tmp_path}/store")
    rows = [
        trip(taxi_id=i, tpep_pickup_datetime=START, tpep_dropoff_datetime=START + timedelta(minutes=5))
        for i in range(30)
    ]
    store.add_trips(trips_df(spark, rows[:20] * 2))
    store.add_trips(trips_df(spark, rows[10:]))
    assert written == [1, 1]
    assert Counter(r.taxi_id for r in store.trips.read().collect()) == Counter(range(30))


def test_links_of_a_group_become_one_per_node(spark, monkeypatch):
    counts = []

    def stored(df, purpose, usual=links.stored):
        found = usual(df, purpose)
        counts.append(found.count())
        return found

    monkeypatch.setattr(links, "stored", stored)
    pairs = spark.createDataFrame([(i, j) for i in range(60) for j in range(i)], "a bigint, b bigint")
    assert {(r.node, r.component) for r in links.components(pairs).collect()} == {(i, 0) for i in range(60)}
    assert max(counts[1:]) < 60


def test_python_gets_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["n"])

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    seen = links.stored(spark.range(0, 7000, 1, 1).mapInArrow(sizes, "n bigint"), "sizes").collect()
    assert sum(r.n for r in seen) == 7000 and max(r.n for r in seen) <= 2000
    assert spark.conf.get(key) == usual
