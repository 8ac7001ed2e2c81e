"""Results that rounding, caps or one odd value would change."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from faretrail.config import CODED, INTENDED
from faretrail.functions.stats import exact_mean, exact_sum, rounded_exact_mean
from faretrail.operators.cleaning import parse_forget_list
from faretrail.operators.fares import fare_distance_regression
from faretrail.operators.learning import trip_duration_model, weekly_demand_forecast
from faretrail.operators.quality import split_quarantine
from faretrail.plans.job import run_reports
from faretrail.schemas import TRIP_COLUMNS
from faretrail.sources.readers import InputPaths
from faretrail.sources.reports import read_report, write_report
from tests.oracle import rows_of_duck
from tests.rows import trip, trips_df


@pytest.mark.parametrize(
    ("values", "total", "mean", "rounded"),
    [
        ([0.125, 0.125], 0.25, 0.125, 0.13),
        ([0.001, 0.001, 0.004], 0.006, 0.002, 0.0),
        ([1e15, 0.25], 1e15 + 0.25, (1e15 + 0.25) / 2, 500000000000000.13),
        ([float("inf"), 1.0], float("inf"), float("inf"), float("inf")),
        ([None], None, None, None),
    ],
)
def test_values_are_not_rounded_before_they_are_summed(spark, values, total, mean, rounded):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(exact_sum("x"), exact_mean("x"), rounded_exact_mean("x", 2)).first()
    assert tuple(got) == (total, mean, rounded)


def test_an_infinite_charge_takes_no_part_in_the_regression(spark):
    rows = [("A", 1.0, 5.0), ("A", 2.0, 7.0), ("A", 3.0, float("inf"))]
    df = spark.createDataFrame(rows, "pickup_borough string, trip_distance double, total_amount double")
    got = fare_distance_regression(df).first()
    assert (got.n, round(got.slope, 9), round(got.intercept, 9)) == (2, 2.0, 3.0)


def test_duration_model_takes_long_trips_and_any_number_of_zones(spark):
    start = datetime(2015, 1, 20, 8)
    rows = [
        (f"z{i % 600}", f"z{i * 7 % 600}", float(i % 9), start, start + timedelta(minutes=300 if i == 5 else 10 + i % 9))
        for i in range(1200)
    ]
    df = spark.createDataFrame(
        rows,
        "pickup_zone string, dropoff_zone string, trip_distance double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    got = trip_duration_model(df, trees=3, depth=3).first()
    assert got.train_rows + got.test_rows == 1200


def test_forecast_counts_whole_days_and_starts_where_the_period_ends(spark):
    sundays = [datetime(2015, 1, d, 0, 0) for d in (18, 25)] + [datetime(2015, 2, d, 0, 0) for d in (1, 8)]
    closing = datetime(2015, 2, 15)
    df = spark.createDataFrame([("A", t) for t in [*sundays, closing]], "pickup_zone string, tpep_pickup_datetime timestamp_ntz")
    got = {r.forecast_hour: r.expected_pickups for r in weekly_demand_forecast(df).collect()}
    assert min(got) == closing and len(got) == 7 * 24
    assert got[closing] == 1.0 and sum(got.values()) == 1.0


def test_a_malformed_forget_list_fails_without_trips(spark):
    with pytest.raises(Exception, match="malformed"):
        parse_forget_list(spark.createDataFrame([("x",)], "taxi_id string"))


def test_reports_keep_line_breaks_and_control_characters(spark, tmp_path):
    names = ["two\nlines", "\u0001", "", None, " padded ", 'a "quoted" one, here']
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "zone string, n int")
    write_report(df, str(tmp_path / "r"), order_by=["n"])
    assert [r.zone for r in read_report(spark, str(tmp_path / "r"), df.schema).orderBy("n").collect()] == names


@pytest.mark.parametrize("n", [0, 3])
def test_quarantine_writes_two_tables_with_their_own_columns(spark, tmp_path, n):
    trips = trips_df(spark, [trip(taxi_id=i) for i in range(n)])
    valid, quarantined = (spark.read.parquet(p) for p in split_quarantine(trips, str(tmp_path / "q")))
    assert valid.columns == list(TRIP_COLUMNS)
    assert quarantined.columns == [*TRIP_COLUMNS, "reason"]
    assert valid.count() + quarantined.count() == n


@pytest.mark.parametrize("config", [CODED, INTENDED])
def test_batch_job_writes_every_report_once(spark, sf001, duck001, tmp_path, config):
    from faretrail.plans import insights

    written = run_reports(spark, InputPaths.in_folder(sf001), str(tmp_path), config).collect()
    assert len(written) == 10
    area = ("pickup_zone_stats", "pickup_borough_stats") if config is CODED else ("dropoff_zone_stats", "dropoff_borough_stats")
    same = {"zone": area[0], "borough": area[1]}
    for row in written:
        (part,) = (p for p in (tmp_path / row.report).iterdir() if p.name.startswith("part-"))
        assert part.read_text().count("\n") >= row.rows + 1
    reports = {r.report: r for r in written}
    compared = 0
    for level, query in same.items():
        want = rows_of_duck(duck001, getattr(insights, f"{query.upper()}_SQL"))
        for name, row in reports.items():
            got = spark.read.option("header", True).csv(row.path)
            if got.columns == [level, "number_of_dropoffs", "average_total_fare", "average_trip_distance"]:
                compared += 1
                assert sorted(int(r[1]) for r in got.collect()) == sorted(r[1] for r in want)
    assert compared == 2
