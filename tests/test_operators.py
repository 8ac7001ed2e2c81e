"""Hand-made edge cases for the parsers, filters, joins and reports."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from faretrail.config import CODED, INTENDED
from faretrail.functions.cells import decode_hex_cell, parse_decimal_cell
from faretrail.functions.stats import exact_mean, rounded_exact_mean
from faretrail.operators import audits, reports
from faretrail.operators.cleaning import (
    forget_taxis,
    parse_forget_list,
    require_labels,
    within_period,
    within_range,
)
from faretrail.operators.geocoding import dedup_lookup, geocode_both, lookup_lines
from faretrail.plans.prepare import prepare
from faretrail.sources.readers import Inputs
from tests.plans import plan_text
from tests.rows import (
    CELL_A,
    CELL_B,
    cell_decimal,
    forget_df,
    standard_zones,
    trip,
    trips_df,
    zones_df,
)


def test_hex_cell_decoding(spark):
    cases = {
        "8b2a100d2a01fff": 626740323063701503,
        "8B2A100D2A01FFF": 626740323063701503,
        " 8b2a100d2a01fff ": 626740323063701503,
        "0x1f": 31,
        "0X1F": 31,
        "zz": None,
        "12zz": None,
        "": None,
        "-1f": None,
        "1_f": None,
        "7fffffffffffffff": 2**63 - 1,
        "8000000000000000": None,
        "1ffffffffffffffff": None,
        "nan": None,
        "f" * 200: None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.c for r in df.select("t", decode_hex_cell("t").alias("c")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_decimal_key_parsing(spark):
    cases = {
        "626740323054727167": 626740323054727167,
        " 0626740323054727167 ": 626740323054727167,
        "00626740323054727167": None,
        "00042": 42,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "6.2674032E17": None,
        "n/a": None,
        "-1": None,
        "": None,
        "h3_index": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.c for r in df.select("t", parse_decimal_cell("t").alias("c")).collect()}
    assert got == cases


def test_period_bounds(spark):
    times = [
        datetime(2015, 1, 14, 23, 59, 59),
        datetime(2015, 1, 15, 0, 0, 0),
        datetime(2015, 2, 15, 0, 0, 0),
        datetime(2015, 2, 15, 0, 0, 1),
        None,
    ]
    df = trips_df(spark, [trip(tpep_pickup_datetime=t) for t in times])
    kept = sorted(r[0] for r in within_period(df).select("tpep_pickup_datetime").collect())
    assert kept == [times[1], times[2]]
    whole = within_period(df, whole_end_day=True).select("tpep_pickup_datetime").collect()
    assert sorted(r[0] for r in whole) == [times[1], times[2], times[3]]


def test_distance_range(spark):
    values = [-0.3, 0.0, 65.0, 65.3, None, float("nan")]
    df = trips_df(spark, [trip(trip_distance=v) for v in values])
    kept = sorted(r[0] for r in within_range(df).select("trip_distance").collect())
    assert kept == [0.0, 65.0]


def test_require_labels_drops_any_missing(spark):
    df = spark.createDataFrame(
        [(None, "a", "b", "c"), ("a", None, "b", "c"), ("a", "b", None, "c"), ("a", "b", "c", None), ("a", "b", "c", "d")],
        "pickup_zone string, pickup_borough string, dropoff_zone string, dropoff_borough string",
    )
    assert require_labels(df).count() == 1


def test_forget_matches_numerically_and_keeps_null(spark):
    trips = trips_df(spark, [trip(taxi_id=7), trip(taxi_id=7), trip(taxi_id=8), trip(taxi_id=None)])
    ids = parse_forget_list(forget_df(spark, ["007", " 7 ", None, "+7"]))
    assert [r.taxi_id for r in ids.collect()] == [7]
    kept = sorted((r.taxi_id is None, r.taxi_id) for r in forget_taxis(trips, ids).collect())
    assert kept == [(False, 8), (True, None)]
    audit = audits.forget_audit(trips, ids).collect()[0].asDict()
    assert audit == {"ids_before": 3, "ids_after": 2, "ids_removed": 1, "rows_removed": 2}


def test_forget_with_empty_list_keeps_everything(spark):
    trips = trips_df(spark, [trip(taxi_id=1), trip(taxi_id=None)])
    empty = spark.createDataFrame([], "taxi_id string")
    assert forget_taxis(trips, parse_forget_list(empty)).count() == 2


def test_malformed_forget_entry_fails(spark):
    trips = trips_df(spark, [trip(taxi_id=1)])
    with pytest.raises(Exception, match="malformed forget-list entry"):
        forget_taxis(trips, parse_forget_list(forget_df(spark, ["12", "x"]))).collect()


def test_invalid_cells_never_match_numeric_lookalikes(spark):
    trips = trips_df(spark, [trip(pickup_h3_index="zz", dropoff_h3_index="12zz")])
    zones = zones_df(spark, [("0", "Zero", "Z", "1"), ("18", "Eighteen", "E", "2")])
    row = geocode_both(trips, lookup_lines(zones)).collect()[0]
    assert (row.pickup_zone, row.dropoff_zone) == (None, None)


def test_repeated_lookup_key_multiplies_only_when_coded(spark):
    trips = trips_df(spark, [trip(pickup_h3_index=CELL_A, dropoff_h3_index=CELL_B)])
    zones = zones_df(
        spark,
        [
            (cell_decimal(CELL_A), "Birch", "North", "1"),
            (" 0" + cell_decimal(CELL_A), "Alder", "North", "1"),
            (cell_decimal(CELL_B), "Cedar", "South", "2"),
        ],
    )
    assert geocode_both(trips, lookup_lines(zones)).count() == 2
    deduped = geocode_both(trips, dedup_lookup(zones)).collect()
    assert [(r.pickup_zone, r.dropoff_zone) for r in deduped] == [("Alder", "Cedar")]


def test_undecodable_cells_match_no_lookup_line(spark, tmp_path):
    trips_df(
        spark,
        [
            trip(pickup_h3_index="not a cell", dropoff_h3_index=None),
            trip(pickup_h3_index="", dropoff_h3_index="12zz"),
            trip(pickup_h3_index=CELL_A, dropoff_h3_index=CELL_B),
        ],
    ).write.parquet(str(tmp_path / "trips"))
    trips = spark.read.parquet(str(tmp_path / "trips"))
    lookup = spark.createDataFrame(
        [(-1, "Nowhere", "Void"), (int(cell_decimal(CELL_A)), "Alder", "North"),
         (int(cell_decimal(CELL_B)), "Birch", "North")],
        "cell bigint, zone string, borough string",
    )
    rows = geocode_both(trips, lookup).select("pickup_zone", "dropoff_zone").collect()
    assert sorted(rows, key=lambda r: str(r.pickup_zone)) == [
        ("Alder", "Birch"), (None, None), (None, None)
    ]
    # Each trip cell is decoded once: the never-NULL join key leaves Catalyst no
    # not-null filter to infer and push into the scan as a second decoding.
    plan = plan_text(require_labels(geocode_both(trips, lookup)).groupBy("pickup_zone").count())
    physical = plan.split("== Physical Plan ==")[1]
    assert physical.count("conv(pickup_h3_index") == 1
    assert physical.count("conv(dropoff_h3_index") == 1


def test_geocoded_columns_are_trip_columns_then_labels(spark):
    inputs = Inputs(trips_df(spark, [trip()]), standard_zones(spark), forget_df(spark, []))
    geocoded = prepare(inputs, CODED).geocoded
    assert geocoded.columns[-4:] == ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
    assert len(geocoded.columns) == 26


def test_distance_buckets_and_null_fares(spark):
    df = trips_df(
        spark,
        [
            trip(trip_distance=0.49),
            trip(trip_distance=0.5, fare_amount=10.0),
            trip(trip_distance=0.5, fare_amount=None),
            trip(trip_distance=2.5),
            trip(trip_distance=-0.5),
            trip(trip_distance=-0.3),
            trip(trip_distance=None),
        ],
    )
    got = {r.trip_distance: (r.average_total_fare, r.number_of_trips) for r in reports.fare_by_distance(df).collect()}
    assert got[1.0] == (10.0, 2)
    assert got[0.0][1] == 2 and str(list(got)[0]) != "-0.0"
    assert set(got) == {0.0, 1.0, 3.0, -1.0, None}
    assert all(str(k) != "-0.0" for k in got)


def test_rounded_means_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 1.01), ("b", -1.0), ("b", -1.01), ("c", 2.67), ("c", 2.68), ("d", None), ("e", float("nan"))],
        "g string, x double",
    )
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_exact_mean("x", 2).alias("m")).collect()}
    assert got["a"] == 1.01
    assert got["b"] == -1.01
    assert got["c"] == 2.68
    assert got["d"] is None
    assert got["e"] != got["e"]
    plain = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("x").alias("m")).collect()}
    assert plain["a"] == 1.005 and plain["d"] is None


def test_area_stats_group_by_the_chosen_end(spark):
    df = spark.createDataFrame(
        [("A", "B", 1.0, 10.0), ("A", "B", 1.0, 10.0), ("B", "A", 1.0, 10.0)],
        "pickup_zone string, dropoff_zone string, trip_distance double, fare_amount double",
    )
    by_pickup = {r.zone: r.number_of_dropoffs for r in reports.area_stats(df, "zone", "pickup").collect()}
    by_dropoff = {r.zone: r.number_of_dropoffs for r in reports.area_stats(df, "zone", "dropoff").collect()}
    assert by_pickup == {"A": 2, "B": 1}
    assert by_dropoff == {"A": 1, "B": 2}


def _routes(spark, counts):
    rows = []
    for i, n in enumerate(counts):
        rows += [("P", f"D{i}")] * n
    return spark.createDataFrame(rows, "pickup_zone string, dropoff_zone string")


def test_top_destinations_keeps_ties(spark):
    got = reports.top_destinations(_routes(spark, [9, 8, 7, 6, 5, 5, 4]), 5).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5, 5]
    tied = reports.top_destinations(_routes(spark, [9, 9, 9, 9, 9, 8]), 5).collect()
    assert sorted(r["rank"] for r in tied) == [1, 1, 1, 1, 1]


def test_hourly_totals_and_daily_means(spark):
    times = [datetime(2015, 1, 20, 8, m) for m in (1, 2, 3)] + [datetime(2015, 1, 22, 8, 5)]
    df = trips_df(spark, [trip(tpep_pickup_datetime=t) for t in times])
    total = reports.hourly_trips(df, per_day=False).collect()[0]
    mean = reports.hourly_trips(df, per_day=True).collect()[0]
    assert (total.hour_of_day, total.average_trips) == (8, 4.0)
    assert (mean.hour_of_day, mean.average_trips) == (8, 2.0)


def test_presets_differ_on_period_and_distance(spark):
    rows = [
        trip(tpep_pickup_datetime=datetime(2015, 1, 5, 9, 0)),
        trip(tpep_pickup_datetime=datetime(2015, 1, 20, 9, 0), trip_distance=1000.0),
    ]
    inputs = Inputs(trips_df(spark, rows), standard_zones(spark), forget_df(spark, []))
    assert prepare(inputs, CODED).clean.count() == 2
    assert prepare(inputs, INTENDED).clean.count() == 0


def test_distinct_count_counts_null_once(spark):
    df = trips_df(spark, [trip(taxi_id=1), trip(taxi_id=None), trip(taxi_id=None), trip(taxi_id=2)])
    assert audits.distinct_count(df).collect()[0].taxi_ids == 3


def test_preview_is_a_total_order(spark):
    rows = [trip(tpep_pickup_datetime=datetime(2015, 1, 20, 9, 0), vendor_id=v) for v in (2, None, 1)]
    got = [r.vendor_id for r in audits.preview(trips_df(spark, rows), 2).collect()]
    assert got == [None, 1]


def test_completeness_audit(spark):
    df = spark.createDataFrame(
        [("a", "b", "c", "d"), ("a", None, "c", "d")],
        "pickup_zone string, pickup_borough string, dropoff_zone string, dropoff_borough string",
    )
    assert completeness(df) == (2, 1, 1)


def completeness(df):
    r = audits.completeness_audit(df).collect()[0]
    return r.rows_before, r.rows_after, r.rows_dropped


def test_plans_stay_in_the_jvm(spark, sf001):
    from faretrail.sources.readers import load_folder

    clean = prepare(load_folder(spark, sf001), INTENDED).clean
    plan = plan_text(clean)
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan


def test_period_filter_reaches_the_scan(spark, sf001):
    from faretrail.sources.readers import read_trips

    df = within_period(read_trips(spark, f"{sf001}/taxi_trips.parquet")).select(F.col("taxi_id"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,taxi_id:int>" in plan


def test_top_destinations_uses_a_group_limit(spark):
    df = _routes(spark, [3, 2, 1])
    plan = plan_text(reports.top_destinations(df, 5))
    assert "WindowGroupLimit" in plan
