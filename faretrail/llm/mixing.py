"""Mixing sources to target weights by entropy balancing.

Among all ways to take documents so that each source gives its target number of words, at most
three times each, the one closest to the documents as they are (in relative entropy) takes a
document at the rate exp(multiplier * size), or 3 if that is more. Newton steps on the convex
dual find the multiplier of each source; Spark adds up what a step needs. The rates then become
whole copies of documents.
"""

from __future__ import annotations

from math import ceil, floor, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Steps at most, and how close a source's words come to its target before rounding.
NEWTON_STEPS = 60
TOLERANCE = 1e-6
#: Documents of one source and size whose copies one task hands out.
STRATUM_ROWS = 10_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its size, weight and target, from columns ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share all words by
    weight. No target exceeds MOST_COPIES times its source; what is cut off goes to the others
    by weight. Sources sorted by how soon they are full, the first that isn't full at the
    share left for it and those behind it sets the share for all.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    most = F.col("source_size") * MOST_COPIES
    by_room = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    before, behind = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    shares = sources.withColumn("share", left / F.sum("weight").over(behind)).withColumn(
        "order", F.row_number().over(by_room)
    )
    fits = F.when(F.col("share") * F.col("weight") <= most, F.struct("order", "share"))
    return shares.select(
        "source",
        F.col("order").alias("source_no"),
        "source_size",
        F.least(most.cast("double"), F.min(fits).over(everything)["share"] * F.col("weight")).alias("target"),
    )


def balanced(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """The multiplier of each source: columns source_no and ``tilt``.

    ``strata`` has source_no, size (1 or more) and the number ``n`` of such documents;
    ``targets`` has source_no and target. A step adds up size * rate, the words taken, and
    size * size * rate, their slope, over a source's documents. All sources take it together.
    Each keeps the bounds that its steps have shown; a step beyond them goes to their middle.
    """
    size, tilt = F.col("size").cast("double"), F.col("tilt")
    rate = F.exp(tilt * size)
    free = rate < MOST_COPIES
    found = stored(
        # With a tilt of log(3) every document is taken three times, with -50 hardly any.
        targets.select("source_no", "target", F.lit(0.0).alias("tilt"), F.lit(-50.0).alias("low"), F.lit(log(MOST_COPIES)).alias("high")),
        "tilts",
    )
    for _ in range(NEWTON_STEPS):
        sums = (
            strata.join(found.select("source_no", "tilt"), "source_no")
            .groupBy("source_no")
            .agg(
                F.sum(F.col("n") * size * F.least(rate, F.lit(float(MOST_COPIES)))).alias("words"),
                F.sum(F.when(free, F.col("n") * size * size * rate).otherwise(0.0)).alias("slope"),
            )
        )
        over = F.col("words") - F.col("target")
        met = F.abs(over) <= TOLERANCE * F.col("target")
        bounds = found.join(sums, "source_no").select(
            "source_no",
            "target",
            "tilt",
            F.when(over < 0, tilt).otherwise(F.col("low")).alias("low"),
            F.when(over > 0, tilt).otherwise(F.col("high")).alias("high"),
            met.alias("met"),
            (tilt - F.when(F.col("slope") > 0, over / F.col("slope"))).alias("next"),
        )
        inside = (F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
        step = F.when(F.col("met"), tilt).when(inside, F.col("next")).otherwise((F.col("low") + F.col("high")) / 2)
        found = stored(bounds.select("source_no", "target", step.alias("tilt"), "low", "high", "met"), "tilts")
        if found.where("NOT met").isEmpty():
            break
    return found.select("source_no", "tilt")


def _share_out(strata: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each stratum of a source, largest documents first.

    What rounding adds or leaves over is made up for by the smaller documents that follow, so
    the source misses its target by about half its smallest document.
    """
    strata = strata.sort_values(["size", "part"], ascending=[False, True], ignore_index=True)
    left = float(strata["target"].iloc[0]) if len(strata) else 0.0
    rest, owed, copies = int((strata["size"] * strata["n"]).sum()), 0.0, []
    for size, n, rate in strata[["size", "n", "rate"]].itertuples(index=False):
        rest -= size * n
        owed += size * n * rate
        most, least = floor(left / size), ceil((left - MOST_COPIES * rest) / size)
        if least <= most:
            k = min(max(round(owed / size), least), most)
        else:
            k = most if left - most * size - MOST_COPIES * rest < least * size - left else least
        k = min(max(k, 0), MOST_COPIES * n)
        copies.append(k)
        owed -= k * size
        left -= k * size
    return strata.assign(copies=copies)[["source", "size", "part", "n", "copies"]]


def mix(docs: DataFrame) -> DataFrame:
    """How often each document enters the mix.

    Takes doc_id, text and source; other columns are ignored. Size is the number of words, 0
    for a null or empty text. Returns doc_id, source, size, source_size, target (of its
    source) and copies, from 0 to 3. Documents without words get no copies. The choice among
    equal documents follows a hash of their id, so a second run gives the same. Rows that
    repeat a doc_id count as documents of their own.
    """
    sizes = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
        "sizes",
    )
    targets = stored(source_targets(sizes), "targets")
    same = ["source", "size"]
    turn = F.xxhash64("doc_id")
    counts = sizes.where("size > 0").groupBy(*same).agg(F.ceil(F.count("*") / STRATUM_ROWS).alias("parts"))

    def matched(one: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        renamed = other.withColumnsRenamed({k: f"{k}_" for k in keys})
        on = [one[k].eqNullSafe(renamed[f"{k}_"]) for k in keys]
        return one.join(renamed, on, how).drop(*(f"{k}_" for k in keys))

    placed = matched(sizes.where("size > 0"), counts, same).withColumn("part", F.pmod(turn, "parts")).drop("parts")
    strata = stored(
        matched(placed.groupBy(*same, "part").agg(F.count("*").alias("n")), targets.drop("source_size"), ["source"]),
        "strata",
    )
    tilts = balanced(strata.select("source_no", "size", "n"), targets.where("source_size > 0"))
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(MOST_COPIES)))
    source_kind = docs.schema["source"].dataType.simpleString()
    shared = (
        strata.join(tilts, "source_no")
        .withColumn("rate", rate)
        .groupBy("source")
        .applyInPandas(_share_out, f"source {source_kind}, size bigint, part bigint, n bigint, copies bigint")
    )
    order = Window.partitionBy(*same, "part").orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id")
    ranked = placed.withColumn("place", F.row_number().over(order))
    extra = F.when(F.col("place") <= F.col("copies") % F.col("n"), 1).otherwise(0)
    taken = matched(ranked, shared, [*same, "part"]).select(
        "doc_id", *same, (F.floor(F.col("copies") / F.col("n")) + extra).cast("int").alias("copies")
    )
    empty = sizes.where("size = 0").select("doc_id", *same, F.lit(0).alias("copies"))
    return matched(taken.union(empty), targets, ["source"]).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words taken of it."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
