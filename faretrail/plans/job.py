"""The batch job: load, prepare, audit and write the eight insight reports.

One heavy pass reads the trips, applies the period and forget steps, labels both
ends and writes a narrow labelled table (only the columns the reports read) to the
output folder. Every report and audit then scans that table, so the joins run once
for all reports, and a lost executor recomputes from the written table rather than
from the raw trips.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import CODED, INTENDED, JobConfig
from faretrail.operators import audits, reports
from faretrail.operators.cleaning import parse_forget_list
from faretrail.plans.prepare import clean_from_geocoded, geocoded_trips
from faretrail.schemas import LABEL_COLUMNS, PICKUP
from faretrail.session import fresh_folder, stored
from faretrail.sources.readers import InputPaths, load_inputs
from faretrail.sources.reports import write_report


def report_frames(geocoded: DataFrame, clean: DataFrame, config: JobConfig) -> dict:
    """The eight reports in their fixed order, by name, each with its sort columns."""
    fare = config.fare_column
    role = config.area_role
    return {
        "fare_by_distance": (reports.fare_by_distance(geocoded, fare), ["trip_distance"]),
        "fare_by_distance_bounded": (
            reports.fare_by_distance_bounded(geocoded, fare, config.distance_low, config.distance_high),
            ["trip_distance"],
        ),
        "pickups_by_zone": (
            reports.pickup_counts(clean, "zone"),
            [F.desc("number_of_pickups"), "zone"],
        ),
        "pickups_by_borough": (
            reports.pickup_counts(clean, "borough"),
            [F.desc("number_of_pickups"), "borough"],
        ),
        f"{role}_zone_stats": (reports.area_stats(clean, "zone", role, fare), ["zone"]),
        f"{role}_borough_stats": (reports.area_stats(clean, "borough", role, fare), ["borough"]),
        "top_destinations": (
            reports.top_destinations(clean, config.top_k),
            ["pickup_zone", "rank", "dropoff_zone"],
        ),
        "hourly_trips": (
            reports.hourly_trips(clean, per_day=config.hourly_per_day),
            ["hour_of_day"],
        ),
    }


def report_columns(geocoded: DataFrame, config: JobConfig) -> DataFrame:
    """The columns that the reports read."""
    return geocoded.select(*sorted({PICKUP, "trip_distance", config.fare_column}), *LABEL_COLUMNS)


def run_reports(
    spark: SparkSession,
    paths: InputPaths,
    out_dir: str,
    config: JobConfig = INTENDED,
    report_threads: int | None = None,
) -> DataFrame:
    """Run the whole job; returns one row per written output: name, path, rows.

    ``report_threads`` caps how many outputs are submitted at once; by default all of
    them are, which measured about 10% faster than four at a time.
    """
    out_dir = out_dir.rstrip("/")
    inputs = load_inputs(spark, paths)
    geocoded = geocoded_trips(inputs, config)
    labelled = stored(report_columns(geocoded, config), "labelled-trips")
    clean = clean_from_geocoded(labelled, config)

    outputs = report_frames(labelled, clean, config)
    outputs["forget_audit"] = (
        audits.forget_audit(inputs.trips, parse_forget_list(inputs.forget)),
        None,
    )
    outputs["completeness_audit"] = (audits.completeness_audit(labelled), None)

    def write(item):
        name, (frame, order_by) = item
        path = f"{out_dir}/{name}"
        write_report(frame, path, order_by=order_by)
        return name, path, spark.read.option("header", True).csv(path).count()

    # The reports are independent small jobs over the same stored table; submitting
    # them together lets the scheduler fill idle cores with tasks of other reports.
    with ThreadPoolExecutor(max_workers=report_threads or len(outputs)) as pool:
        written = list(pool.map(write, outputs.items()))
    return spark.createDataFrame(written, "report string, path string, rows long")


def insights_job_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job as specified, writing to a fresh folder of the work area."""
    return run_reports(spark, InputPaths.in_folder(data_dir), fresh_folder(spark, "insights"), INTENDED)


def insights_job_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with the legacy report semantics, writing to a fresh folder."""
    return run_reports(spark, InputPaths.in_folder(data_dir), fresh_folder(spark, "insights"), CODED)
