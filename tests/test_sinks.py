"""CSV report sink and readers: one ordered file, header, overwrite, awkward names."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from faretrail.sources.readers import read_forget_list, read_zones
from faretrail.sources.reports import read_report, write_report


def test_single_ordered_file_replaces_earlier_output(spark):
    root = tempfile.mkdtemp(prefix="faretrail-sink-")
    path = f"{root}/report"
    first = spark.createDataFrame([("old", 1)], "zone string, number_of_pickups long")
    write_report(first, path)
    names = ["Queen's Park / East", "Hill, Upper", "Zócalo", 'Say "hi"', " Padded "]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "zone string, number_of_pickups long")
    write_report(df.repartition(3), path, order_by=[F.desc("number_of_pickups")])
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        assert f.readline().strip() == "zone,number_of_pickups"
    back = read_report(spark, path, df.schema).collect()
    assert [r.zone for r in back] == list(reversed(names))
    shutil.rmtree(root, ignore_errors=True)


def test_empty_report_keeps_its_header(spark):
    root = tempfile.mkdtemp(prefix="faretrail-sink-")
    empty = spark.createDataFrame([], "hour_of_day int, average_trips double")
    write_report(empty, f"{root}/empty")
    parts = glob.glob(f"{root}/empty/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        assert f.read().strip() == "hour_of_day,average_trips"
    shutil.rmtree(root, ignore_errors=True)


def test_text_lookups_read_by_header_name(spark):
    root = tempfile.mkdtemp(prefix="faretrail-csv-")
    # Made-up lookup lines, with the columns in a different order than usual.
    with open(f"{root}/zones.csv", "w", encoding="utf-8") as f:
        f.write("zone,h3_index,location_id,borough\n")
        f.write('"Hill, Upper",626740323054727167,7,North\n')
    with open(f"{root}/forget.csv", "w", encoding="utf-8") as f:
        f.write("taxi_id\n0056\n")
    zones = read_zones(spark, f"{root}/zones.csv").collect()
    assert zones[0].asDict() == {
        "h3_index": "626740323054727167",
        "zone": "Hill, Upper",
        "borough": "North",
        "location_id": "7",
    }
    assert read_forget_list(spark, f"{root}/forget.csv").collect()[0].taxi_id == "0056"
    shutil.rmtree(root, ignore_errors=True)


def test_trips_stored_with_instant_timestamps_are_accepted(spark):
    from datetime import datetime

    from faretrail.operators.cleaning import within_period
    from faretrail.sources.readers import read_trips
    from tests.plans import plan_text
    from tests.rows import trip, trips_df

    root = tempfile.mkdtemp(prefix="faretrail-ltz-")
    rows = [trip(tpep_pickup_datetime=datetime(2015, 1, d, 12, 0)) for d in (10, 20, 30)]
    df = trips_df(spark, rows)
    instant = df.withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp"))
    instant = instant.withColumn("taxi_id", F.col("taxi_id").cast("long"))
    instant.write.parquet(f"{root}/trips")
    back = read_trips(spark, f"{root}/trips")
    assert dict(back.dtypes)["tpep_pickup_datetime"] == "timestamp"
    assert dict(back.dtypes)["taxi_id"] == "int"
    kept = within_period(back)
    assert kept.count() == 2
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan_text(kept)
    shutil.rmtree(root, ignore_errors=True)
