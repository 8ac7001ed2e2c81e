"""Zone graphs built from trips: PageRank, connected areas and hop distances.

Trips are first collapsed to one weighted edge per directed zone pair, so every
iteration works on a table of at most zones^2 rows no matter how many trips there
are. Iterations are ordinary joins and aggregates; each new state is checkpointed
to the session's shared checkpoint folder, which keeps the plan (and the lineage a
lost executor would replay) one step long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.session import shared_root


def trip_edges(df: DataFrame, src: str = "pickup_zone", dst: str = "dropoff_zone") -> DataFrame:
    """Directed edges (src, dst, weight = trips), self-loops included."""
    return df.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """PageRank of the weighted directed graph: columns node, pagerank (sum 1).

    p(v) = (1-d)/N + d * (sum_a p(a) w(a,v)/W(a) + sum over sinks a of p(a)/N).
    Iterates until no score moves by more than ``tolerance`` times itself; the
    remaining error is then below tolerance * d / (1 - d) relative. Every turn shrinks the
    error by the damping factor at least, so it always gets there.
    """
    shared_root(edges.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = (
        graph_nodes(edges)
        .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_source")), "node", "left")
        .select("node", F.coalesce(F.col("_source"), F.lit(False)).alias("_source"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    transitions = (
        edges.join(out_weight, on="src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
        .checkpoint()
    )
    ranks = nodes.withColumn("pagerank", F.lit(1.0 / n))
    sink_mass = ranks.where(~F.col("_source")).count() / n
    while True:
        contributions = (
            transitions.join(ranks.select(F.col("node").alias("src"), "pagerank"), on="src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("pagerank") * F.col("_p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * max(sink_mass, 0.0) / n
        updated = (
            ranks.join(contributions, on="node", how="left")
            .select(
                "node",
                "_source",
                F.col("pagerank").alias("_old"),
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias(
                    "pagerank"
                ),
            )
            .checkpoint()
        )
        moved, sink_mass = updated.agg(
            F.max(F.abs(F.col("pagerank") - F.col("_old")) / F.col("pagerank")),
            F.coalesce(F.sum(F.when(~F.col("_source"), F.col("pagerank"))), F.lit(0.0)),
        ).first()
        ranks = updated.select("node", "_source", "pagerank")
        if moved is None or moved <= tolerance:
            break
    return ranks.select("node", "pagerank")


def connected_components(links: DataFrame) -> DataFrame:
    """Connected sets of an undirected graph: columns node, component.

    ``links`` has columns a, b (one undirected link per row) and may include nodes
    linked to themselves to make them part of the graph. The component is the least
    node name in the set, found by repeatedly taking the least label among a node
    and its neighbours until no label changes.
    """
    shared_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where(F.col("a") != F.col("b")).distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), on="b").groupBy(
            F.col("a").alias("node")
        ).agg(F.min("component").alias("_offer"))
        updated = (
            labels.join(offered, on="node", how="left")
            .select(
                "node",
                F.col("component").alias("_old"),
                F.least(F.col("component"), F.coalesce(F.col("_offer"), F.col("component"))).alias(
                    "component"
                ),
            )
            .checkpoint()
        )
        changed = updated.where(F.col("component") != F.col("_old")).count()
        labels = updated.select("node", "component")
        if changed == 0:
            return labels


def hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Breadth-first hop counts from ``source`` along directed edges: node, hops."""
    shared_root(edges.sparkSession)
    step = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], "node string, hops int").checkpoint()
    frontier = reached
    hops = 0
    while True:
        hops += 1
        candidates = (
            frontier.select(F.col("node").alias("src"))
            .join(step, on="src")
            .select(F.col("dst").alias("node"))
            .distinct()
        )
        new = candidates.join(reached, on="node", how="left_anti").select(
            "node", F.lit(hops).alias("hops")
        ).checkpoint()
        if new.count() == 0:
            return reached
        reached = reached.union(new).checkpoint()
        frontier = new
