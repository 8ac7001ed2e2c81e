"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.session import fresh_folder


#: Rows, at most, that Python gets at once while a table is stored. Texts are long, and the JVM
#: and Python each hold several copies of what passes between them.
BATCH_ROWS = 2000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    Cuts the lineage: a lost executor costs no recomputation of what led to ``df``.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_folder(spark, purpose)
    usual = spark.conf.get(_BATCH_SETTING)
    if not 0 < int(usual) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name``, with underscores behind it if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def components(links: DataFrame) -> DataFrame:
    """The group of every linked node: columns ``node`` and ``component``, its smallest node.

    ``links`` has two columns of node ids; direction, repeats, self-links and rows with a
    null do not matter. Each round hooks all neighbours of a node to the smallest node next
    to it, first the larger neighbours, then the smaller ones, until every node hangs
    directly on the smallest of its group. Links that have become equal are made one at once, so
    a group soon has about as many links as nodes. Rounds grow with the logarithm of the longest
    chain, links that form stars already need none, and a node with very many links is only
    ever aggregated, never gathered.
    """
    one, other = links.columns
    edges = stored(
        links.where(F.col(one) != F.col(other)).select(
            F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
        ),
        "links",
    )
    while _unsettled(edges):
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(
            edges.select("low", "high")
        )
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("high"),
            F.col("m").alias("low"),
        )
        edges = stored(small.where("high != low").distinct(), "links")
    return (
        edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        .union(edges.select("low", "low"))
        .distinct()
    )


def _unsettled(edges: DataFrame) -> bool:
    """Whether any node hangs on several others, or on one that hangs on another itself."""
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("up")).union(
        edges.select("low", F.lit(None).cast("bigint"))
    )
    nodes = ends.groupBy("node").agg(
        F.min("up").alias("least"), F.max("up").alias("most"), F.bool_or(F.col("up").isNull()).alias("holds")
    )
    return nodes.where("least != most OR (least IS NOT NULL AND holds)").count() > 0
