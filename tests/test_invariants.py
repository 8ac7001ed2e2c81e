"""Invariants between reports: counts add up to the tables they summarise."""

from __future__ import annotations

from pyspark.sql import functions as F

from faretrail.plans import insights


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_report_counts_add_up(spark, sf001):
    geocoded = insights.geocoded_coded_df(spark, sf001).count()
    clean = insights.clean_coded_df(spark, sf001).count()
    assert _total(insights.fare_by_distance(spark, sf001), "number_of_trips") == geocoded
    assert _total(insights.fare_by_distance_bounded(spark, sf001), "number_of_trips") <= geocoded
    assert _total(insights.pickups_by_zone(spark, sf001), "number_of_pickups") == clean
    assert _total(insights.pickups_by_borough(spark, sf001), "number_of_pickups") == clean
    assert _total(insights.pickup_zone_stats(spark, sf001), "number_of_dropoffs") == clean
    assert _total(insights.route_counts(spark, sf001), "number_of_dropoffs") == clean
    assert _total(insights.hourly_trip_totals(spark, sf001), "average_trips") == clean
    audit = insights.completeness_audit(spark, sf001).first()
    assert (audit.rows_before, audit.rows_after) == (geocoded, clean)


def test_intended_reports_add_up(spark, sf001):
    clean = insights.clean_intended_df(spark, sf001).count()
    assert _total(insights.dropoff_zone_stats(spark, sf001), "number_of_dropoffs") == clean
    assert _total(insights.dropoff_borough_stats(spark, sf001), "number_of_dropoffs") == clean
    top = insights.top_destinations(spark, sf001)
    assert top.where(F.col("rank") > 5).count() == 0
