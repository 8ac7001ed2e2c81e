"""Runnable approximate, graph and learning queries over a data folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.config import CODED
from faretrail.operators import approx, graph, learning
from faretrail.plans.analytics import period_trips_kept
from faretrail.plans.insights import clean_intended_df, folder_inputs, folder_trips, geocoded_coded_df
from faretrail.plans.prepare import geocoded_trips
from faretrail.schemas import PICKUP
from faretrail.session import shared_root


def approx_distinct_taxis_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct taxis per pickup zone (HyperLogLog++, 1% standard error)."""
    return approx.approx_distinct(clean_intended_df(spark, data_dir), "pickup_zone")


def approx_distinct_taxis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active taxis per pickup date of the study period."""
    return approx.approx_distinct(
        period_trips_kept(spark, data_dir), F.to_date(F.col(PICKUP)).alias("pickup_date")
    )


def approx_fare_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the charge per pickup borough."""
    return approx.approx_quantiles(clean_intended_df(spark, data_dir), "pickup_borough", "total_amount")


def approx_route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs holding at least 0.2% of clean trips, from mergeable summaries.

    Pairs with less than 0.1% never appear, and estimates are at most 0.1% of all trips too high.
    """
    return approx.heavy_hitters(
        clean_intended_df(spark, data_dir), ["pickup_zone", "dropoff_zone"], support=0.002, error=0.001
    )


def sampled_fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 1 estimated from a 10% Bernoulli sample of the trips, taken before any join."""
    inputs = folder_inputs(spark, data_dir)
    sample = replace(inputs, trips=inputs.trips.sample(fraction=0.1, seed=17))
    return approx.fare_by_distance_of_sample(geocoded_trips(sample, CODED), 0.1)


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones in the trip graph weighted by trips."""
    edges = graph.trip_edges(clean_intended_df(spark, data_dir))
    return graph.pagerank(edges).select(F.col("node").alias("zone"), "pagerank")


def zone_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of zones linked by at least five trips in either direction."""
    edges = graph.trip_edges(clean_intended_df(spark, data_dir))
    pair = F.array_sort(F.array("src", "dst"))
    undirected = edges.groupBy(pair[0].alias("a"), pair[1].alias("b")).agg(
        F.sum("weight").alias("trips")
    )
    links = undirected.where((F.col("a") == F.col("b")) | (F.col("trips") >= 5)).select("a", "b")
    # Zones without any qualifying link still form their own component.
    loners = graph.graph_nodes(edges).select(F.col("node").alias("a"), F.col("node").alias("b"))
    found = graph.connected_components(links.union(loners))
    return found.select(F.col("node").alias("zone"), "component")


def reachable_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest trip hops from the busiest pickup zone to every reachable zone."""
    shared_root(spark)
    edges = graph.trip_edges(clean_intended_df(spark, data_dir)).checkpoint()
    busiest = (
        edges.groupBy("src")
        .agg(F.sum("weight").alias("pickups"))
        .orderBy(F.desc("pickups"), F.asc("src"))
        .first()
    )
    if busiest is None:
        return edges.sparkSession.createDataFrame([], "zone string, hops int")
    found = graph.hop_distances(edges, busiest["src"])
    return found.select(F.col("node").alias("zone"), F.col("hops").cast("int").alias("hops"))


def pickup_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight k-means hot spots of pickup positions over all trips."""
    return learning.pickup_hot_spots(folder_trips(spark, data_dir), k=8)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest trip duration model with held-out accuracy."""
    return learning.trip_duration_model(clean_intended_df(spark, data_dir))


def demand_forecast_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-average pickups per zone and hour for the week after the data."""
    return learning.weekly_demand_forecast(clean_intended_df(spark, data_dir))


def distance_limit_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance limit for the bounded fare report, from the distance distribution."""
    return learning.distance_limit(geocoded_coded_df(spark, data_dir))
