"""Near-duplicate embeddings: int8 tile products with error bounds, exact recomputation.

Vectors of one label are dealt into tiles of bounded size, and every pair of tiles is one
unit of work. Within it, vectors quantised to int8 are multiplied as whole matrices. Each
vector's own quantisation error bounds how far a product can be off, so only pairs that may
reach the threshold are computed again in double precision, and no pair is missed. A unit of
work returns counts and a spanning forest of its links, at most a few rows per vector, never
the links themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.components import components, stored
from faretrail.llm.vectors import matrix, unit, usable

THRESHOLD = 0.98
TILE_ROWS = 4096
BLOCK_ROWS = 512
#: Pairs computed again at once, to bound memory where nearly all of a tile is alike.
PAIRS_AT_ONCE = 1 << 16


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 values, the scale of each row, and the length of its error."""
    scale = np.abs(rows).max(axis=1) / 127
    small = np.rint(rows / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(rows - small * scale[:, None], axis=1)
    return small, scale, error


def possible_pairs(one: tuple, other: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose true product can reach the threshold.

    With u = a + e and v = b + f, where a and b are the quantised vectors, u.v differs from
    a.b by e.v + a.f at most, so by |e| + |a||f|, and |a| is at most 1 + |e|. Products of
    int8 values are exact in single precision up to 1,040 columns and rounded beyond, which
    the small constant covers.
    """
    (a, scale_a, error_a), (b, scale_b, error_b) = one, other
    product = a.astype(np.float32) @ b.astype(np.float32).T
    bound = threshold - 1e-5 - error_a[:, None] - (1 + error_a[:, None]) * error_b[None, :]
    return np.nonzero(product * (scale_a[:, None] * scale_b[None, :]) >= bound)


def _tile_pair(threshold: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
        tile, same = group["tile"].to_numpy(), group["low"].iloc[0] == group["high"].iloc[0]
        rows = unit(matrix(group["embedding"]))
        small = quantise(rows)
        left = np.arange(len(ids)) if same else np.flatnonzero(tile == group["low"].iloc[0])
        right = left if same else np.flatnonzero(tile == group["high"].iloc[0])
        links = np.zeros(len(ids), dtype=np.int64)
        root = np.arange(len(ids))

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for at in range(0, len(left), BLOCK_ROWS):
            block = left[at : at + BLOCK_ROWS]
            i, j = possible_pairs(
                tuple(x[block] for x in small), tuple(x[right] for x in small), threshold
            )
            i, j = block[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            for k in range(0, len(i), PAIRS_AT_ONCE):
                a, b = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
                near = np.einsum("ij,ij->i", rows[a], rows[b]) >= threshold
                a, b = a[near], b[near]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                while (root != root[root]).any():
                    root = root[root]
                for x, y in np.unique(np.stack([root[a], root[b]]), axis=1).T:
                    x, y = top(x), top(y)
                    root[max(x, y)] = min(x, y)
        found = np.flatnonzero(links)
        return pd.DataFrame(
            {"vec_id": ids[found], "n_links": links[found], "near": [ids[top(x)] for x in found]}
        )

    return compare


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``, and group them.

    Takes vec_id, embedding and label; other columns are ignored. Vectors that are null,
    empty, zero or hold null or non-finite parts, and rows without a label, are linked with
    nothing. Vectors of different lengths can't be compared and don't link.

    Returns per row: vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable by links, itself included) and kept (whether that is its own). Rows
    that repeat a vec_id count as vectors of their own. Rows with a null vec_id are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding").where(
        "vec_id IS NOT NULL"
    )
    sound = rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
    # Equal vectors are compared once, with their number.
    classes = stored(
        sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("lead_id"), F.count("*").alias("copies")),
        "vectors",
    )
    kind = [F.col("label"), F.size("embedding").alias("width")]
    sizes = classes.groupBy(*kind).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tiled = (
        classes.select("*", F.size("embedding").alias("width"))
        .join(sizes, ["label", "width"])
        .withColumn("tile", F.pmod(F.xxhash64("lead_id"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "label",
            "width",
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
            "tile",
            F.col("lead_id").alias("vec_id"),
            "copies",
            "embedding",
        )
    )
    found = stored(
        tiled.groupBy("label", "width", "low", "high").applyInPandas(
            _tile_pair(threshold), "vec_id bigint, n_links bigint, near bigint"
        ),
        "links",
    )
    groups = components(found.select("vec_id", "near"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    merged = (
        classes.join(counts, classes.lead_id == counts.vec_id, "left")
        .join(groups, classes.lead_id == groups.node, "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "lead_id").alias("component_id"),
        )
    )
    linked = sound.join(merged, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("embedding")) | F.col("label").isNull()).select(
        "vec_id", F.lit(0).cast("bigint"), "vec_id"
    )
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies of the same label and its group."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
