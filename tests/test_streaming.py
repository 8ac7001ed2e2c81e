"""Streaming jobs: a stop and restart loses and repeats nothing; stored tables swap atomically."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from faretrail.config import INTENDED
from faretrail.operators.activity import taxi_shifts
from faretrail.plans.maintenance import forget_in_place
from faretrail.plans.prepare import forgotten_removed, geocoded_trips, prepare
from faretrail.sources.readers import Inputs, read_forget_list, read_trips, read_zones
from faretrail.sources.tables import SnapshotTable
from faretrail.streaming import jobs
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def split_files(spark, sf001):
    """The small trip table written as four Parquet files, plus its lookup and list."""
    root = tempfile.mkdtemp(prefix="faretrail-stream-")
    trips = read_trips(spark, f"{sf001}/taxi_trips.parquet")
    trips.repartition(4).write.parquet(f"{root}/parts")
    files = sorted(glob.glob(f"{root}/parts/part-*.parquet"))
    zones = read_zones(spark, f"{sf001}/taxi_zones.parquet")
    forget = read_forget_list(spark, f"{sf001}/forget_requests.parquet")
    yield root, files, trips, zones, forget
    shutil.rmtree(root, ignore_errors=True)


def _feed(root: str, files: list[str], name: str) -> str:
    folder = os.path.join(root, name)
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)
    return folder


def _run_twice(root, files, name, run):
    """Feed half the files, run, feed the rest, run again on the same checkpoint."""
    watched = _feed(root, files[:2], f"{name}-in")
    work = os.path.join(root, f"{name}-work")
    run(watched, work)
    _feed(root, files[2:], f"{name}-in")
    return run(watched, work)


def test_geocode_stream_restarts_without_loss(spark, split_files):
    root, files, trips, zones, forget = split_files

    def run(watched, work):
        jobs.stream_geocode(spark, watched, zones, forget, f"{work}/sink", f"{work}/cp")
        return spark.read.parquet(f"{work}/sink")

    got = _run_twice(root, files, "geocode", run)
    want = geocoded_trips(Inputs(trips, zones, forget), INTENDED)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_forget_and_dedupe_streams(spark, split_files):
    root, files, trips, zones, forget = split_files

    def run_forget(watched, work):
        jobs.stream_forget(spark, watched, forget, f"{work}/sink", f"{work}/cp")
        return spark.read.parquet(f"{work}/sink")

    def run_dedupe(watched, work):
        jobs.stream_dedupe(spark, watched, f"{work}/sink", f"{work}/cp")
        return spark.read.parquet(f"{work}/sink")

    no_period = INTENDED.__class__(**{**INTENDED.__dict__, "apply_period": False})
    want_forget = forgotten_removed(Inputs(trips, zones, forget), no_period)
    assert rows_of_spark(_run_twice(root, files, "forget", run_forget)) == rows_of_spark(want_forget)
    assert rows_of_spark(_run_twice(root, files, "dedupe", run_dedupe)) == rows_of_spark(trips.distinct())


def test_running_count_streams(spark, split_files):
    root, files, trips, zones, forget = split_files
    no_period = INTENDED.__class__(**{**INTENDED.__dict__, "apply_period": False})
    labelled = geocoded_trips(Inputs(trips, zones, forget), no_period)

    def run_routes(watched, work):
        return jobs.stream_route_counts(spark, watched, zones, forget, f"{work}/t", f"{work}/cp").read()

    def run_hourly(watched, work):
        return jobs.stream_hourly_zone_pickups(spark, watched, zones, forget, f"{work}/t", f"{work}/cp").read()

    routes = (
        labelled.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    hourly = (
        labelled.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("pickup_zone").isNotNull())
        .groupBy(F.date_trunc("HOUR", "tpep_pickup_datetime").alias("window_start"), "pickup_zone")
        .agg(F.count(F.lit(1)).alias("pickups"))
    )
    got_routes = _run_twice(root, files, "routes", run_routes)
    assert rows_of_spark(got_routes.select(*routes.columns)) == rows_of_spark(routes)
    got_hourly = _run_twice(root, files, "hourly", run_hourly)
    assert rows_of_spark(got_hourly.select(*hourly.columns)) == rows_of_spark(hourly)


def test_last_positions_do_not_depend_on_arrival(spark, split_files):
    root, files, trips, zones, forget = split_files
    no_period = INTENDED.__class__(**{**INTENDED.__dict__, "apply_period": False})
    best = {}
    for r in geocoded_trips(Inputs(trips, zones, forget), no_period).collect():
        p, d = r.tpep_pickup_datetime, r.tpep_dropoff_datetime
        if r.taxi_id is not None and p and d and d >= p:
            end = (r.dropoff_zone is None, r.dropoff_zone or "", r.dropoff_borough or "")
            old = best.get(r.taxi_id)
            if old is None or (p, d) > old[:2] or ((p, d) == old[:2] and end < old[2]):
                best[r.taxi_id] = (p, d, end)
    want = {t: (p, d, zone or None, borough or None) for t, (p, d, (_, zone, borough)) in best.items()}

    def run(watched, work):
        return jobs.stream_last_positions(spark, watched, zones, forget, f"{work}/board", f"{work}/cp", 1).read()

    for name, order in (("board", files), ("board-reversed", files[::-1])):
        rows = _run_twice(root, order, name, run).collect()
        assert len(rows) == len(want) and {r.taxi_id: tuple(r)[1:] for r in rows} == want


def test_shift_stream_matches_batch_shifts(spark, split_files):
    root, files, trips, zones, forget = split_files

    def run(watched, work):
        return jobs.stream_taxi_shifts(spark, watched, forget, f"{work}/w", f"{work}/cp").read()

    got = _run_twice(root, files, "shifts", run)
    want = taxi_shifts(forgotten_removed(Inputs(trips, zones, forget), INTENDED))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_incremental_totals_count_each_file_once(spark, split_files):
    root, files, trips, zones, forget = split_files

    def run(watched, work):
        return jobs.incremental_zone_pickups(
            spark, watched, zones, forget, f"{work}/t", f"{work}/cp", f"{work}/files"
        )

    table = _run_twice(root, files, "incremental", run)
    want = prepare(Inputs(trips, zones, forget), INTENDED).clean.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    assert rows_of_spark(table.read()) == rows_of_spark(want)
    read = spark.read.parquet(f"{table.path.rpartition('/')[0]}/files")
    assert read.count() == read.select("file").distinct().count() == len(files)
    assert read.agg(F.sum("rows")).first()[0] == trips.count()


def test_late_trip_audit_reports_trips_behind_the_mark(spark):
    from datetime import datetime

    from tests.rows import trip, trips_df

    root = tempfile.mkdtemp(prefix="faretrail-late-")
    times = [datetime(2015, 1, 20, h, 0) for h in (8, 9, 12, 10, 13, 11)]
    trips_df(spark, [trip(tpep_pickup_datetime=t, taxi_id=i) for i, t in enumerate(times)]).coalesce(1).write.parquet(
        f"{root}/in"
    )
    late = jobs.stream_late_trips(spark, f"{root}/in", f"{root}/w", f"{root}/cp", late_minutes=60)
    got = sorted((r.taxi_id, r.minutes_late) for r in late.collect())
    assert got == [(3, 120.0), (5, 120.0)]
    shutil.rmtree(root, ignore_errors=True)


def test_late_trips_are_the_same_in_one_batch_or_many(spark):
    from datetime import datetime

    from tests.rows import trip, trips_df

    root = tempfile.mkdtemp(prefix="faretrail-late-")
    os.makedirs(f"{root}/in")
    # Files of different sizes: Spark deals out the largest first, whatever its age.
    days = [(21, 2), (20, 400), (22, 1), (20, 50)]
    for k, (day, n) in enumerate(days):
        rows = [trip(tpep_pickup_datetime=datetime(2015, 1, day, 8), taxi_id=1000 * k + i) for i in range(n)]
        trips_df(spark, rows).coalesce(1).write.parquet(f"{root}/parts/{k}")
        (part,) = glob.glob(f"{root}/parts/{k}/part-*.parquet")
        shutil.copy(part, f"{root}/in/{k}.parquet")
        os.utime(f"{root}/in/{k}.parquet", (1_600_000_000 + k, 1_600_000_000 + k))
    found = [
        sorted(r.taxi_id for r in jobs.stream_late_trips(
            spark, f"{root}/in", f"{root}/w{n}", f"{root}/cp{n}", max_files_per_trigger=n
        ).collect())
        for n in (1, None)
    ]
    assert found[0] == found[1] == [*range(1000, 1400), *range(3000, 3050)]
    shutil.rmtree(root, ignore_errors=True)


def test_snapshot_table_versions_and_forgetting(spark):
    root = tempfile.mkdtemp(prefix="faretrail-table-")
    table = SnapshotTable(spark, f"{root}/trips")
    assert not table.exists()
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "taxi_id int")
    assert table.commit(rows, {"operation": "load"}) == 0
    forget = spark.createDataFrame([("02",)], "taxi_id string")
    first = forget_in_place(spark, table.path, forget).collect()[0]
    assert (first.rows_before, first.rows_after, first.rows_removed) == (4, 2, 2)
    again = forget_in_place(spark, table.path, forget).collect()[0]
    assert again.rows_removed == 0
    # With nothing to remove no new version is written.
    assert table.version() == 1
    bad = spark.createDataFrame([("2x",)], "taxi_id string")
    with pytest.raises(Exception):
        forget_in_place(spark, table.path, bad)
    assert table.version() == 1 and table.read().count() == 2
    shutil.rmtree(root, ignore_errors=True)


def test_shift_stream_handles_late_trips_one_file_at_a_time(spark):
    import random
    from datetime import datetime, timedelta

    from tests.rows import trip, trips_df

    rng = random.Random(8)
    base = datetime(2015, 1, 20, 0, 0)
    rows = []
    for taxi in (1, 2, 3):
        t = base
        for _ in range(80):
            t += timedelta(minutes=rng.choice([5, 40, 61, 75, 180, 600]))
            rows.append((taxi, t, t + timedelta(minutes=rng.choice([5, 20, 70]))))
    rows.sort(key=lambda r: r[1])
    # Arrival order: mostly by pickup, but every seventh trip arrives two files late,
    # which can bridge two shifts that were already closed.
    files = [[] for _ in range(8)]
    for i, r in enumerate(rows):
        slot = min(7, i * 8 // len(rows) + (2 if i % 7 == 0 else 0))
        files[slot].append(r)
    root = tempfile.mkdtemp(prefix="faretrail-shifts-")
    for k, part in enumerate(files):
        df = trips_df(spark, [trip(taxi_id=a, tpep_pickup_datetime=p, tpep_dropoff_datetime=d) for a, p, d in part])
        df.coalesce(1).write.parquet(f"{root}/parts/{k}")
        os.makedirs(f"{root}/in", exist_ok=True)
        for f in glob.glob(f"{root}/parts/{k}/part-*.parquet"):
            shutil.copy(f, f"{root}/in/{k:02d}.parquet")
    forget = spark.createDataFrame([], "taxi_id string")
    table = jobs.stream_taxi_shifts(spark, f"{root}/in", forget, f"{root}/w", f"{root}/cp", max_files_per_trigger=1)
    assert table.version() == 7
    everything = trips_df(spark, [trip(taxi_id=a, tpep_pickup_datetime=p, tpep_dropoff_datetime=d) for a, p, d in rows])
    want = taxi_shifts(everything)
    assert rows_of_spark(table.read().select(*want.columns)) == rows_of_spark(want)
    shutil.rmtree(root, ignore_errors=True)
