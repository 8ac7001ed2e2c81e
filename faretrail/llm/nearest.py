"""Approximate nearest neighbours by an adaptive dimension scan over inverted lists.

Every vector is scaled to length one, rotated at random and put on the list of its nearest
centre. A query visits its nearest lists. On a list, distances grow block of columns by
block of columns; because the rotation spreads a vector's length evenly over the columns,
the part seen so far tells how large the whole distance will be, and a candidate is dropped
as soon as a hypothesis test says that it won't be among the nearest. What remains is
scored by the cosine of the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.llm.components import stored
from faretrail.llm.vectors import matrix, unit, usable

LISTS = 32
#: Lists visited by a query. Embeddings without clusters need most of them for a high recall.
PROBES = 26
#: Rows, at most, from which the centres are learnt; every row is indexed.
TRAINING_ROWS = 20_000
#: Rows of a list that one task scans; longer lists are cut.
LIST_CHUNK = 8192
#: Queries that one task answers for a list; more are cut into blocks.
QUERY_BLOCK = 2048
COLUMN_BLOCK = 16
#: Confidence of the test, in standard deviations of a partial distance.
CONFIDENCE = 2.1
SCAN_ROWS = 1024


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of ``width`` columns."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def learn_centres(rows: np.ndarray, lists: int, turns: int = 10) -> np.ndarray:
    """Centres of unit vectors by k-means on the sphere."""
    centres = rows[np.linspace(0, len(rows) - 1, min(lists, len(rows))).astype(int)]
    for _ in range(turns):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def scan(rows: np.ndarray, query: np.ndarray, k: int, own: int = -1) -> np.ndarray:
    """Indices of the rows that may be among the ``k`` nearest to ``query``, all rotated.

    Every row tied with the k-th nearest stays. ``own`` is the index of the query's own row,
    which takes no part.
    """
    width = rows.shape[1]
    limit, kept, distances = np.inf, [], np.empty(0)
    for at in range(0, len(rows), SCAN_ROWS):
        alive = np.arange(at, min(at + SCAN_ROWS, len(rows)))
        alive = alive[alive != own]
        part = np.zeros(len(alive))
        for low in range(0, width, COLUMN_BLOCK):
            high = min(low + COLUMN_BLOCK, width)
            gap = rows[alive, low:high] - query[low:high]
            part += np.einsum("ij,ij->i", gap, gap)
            slack = (1 + CONFIDENCE / np.sqrt(high)) ** 2 if high < width else 1
            stay = part <= limit * high / width * slack + 1e-9
            alive, part = alive[stay], part[stay]
        kept.append(alive)
        distances = np.concatenate([distances, part])
        if len(distances) >= k:
            limit = np.partition(distances, k - 1)[k - 1]
    found = np.concatenate(kept) if kept else np.empty(0, dtype=int)
    return found[distances <= limit + 1e-9]


def _scan_list(k: int):
    def nearest(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("vec_id", ignore_index=True)
            ids, rows = candidates["vec_id"].to_numpy(), unit(matrix(candidates["embedding"]))
            asked, wanted = queries["vec_id"].to_numpy(), unit(matrix(queries["embedding"]))
            turn = rotation(rows.shape[1])
            turned, turned_queries = rows @ turn, wanted @ turn
            place = np.searchsorted(ids, asked)
            for n, query in enumerate(asked):
                own = place[n] if place[n] < len(ids) and ids[place[n]] == query else -1
                found = scan(turned, turned_queries[n], k, own)
                score = np.einsum("ij,j->i", rows[found], wanted[n])
                best = np.lexsort((ids[found], -score))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[found][best].tolist()
                out["score"] += score[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return nearest


def _lists(centres: np.ndarray, probes: int):
    """A column of the ``probes`` nearest lists of each vector, nearest first."""

    @F.pandas_udf("array<int>")
    def lists(vectors: pd.Series) -> pd.Series:
        order = np.argsort(-(unit(matrix(vectors)) @ centres.T), axis=1, kind="stable")[:, :probes]
        return pd.Series(list(order.astype(np.int32)))

    return lists


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, lists: int = LISTS, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds, by cosine.

    Takes vec_id (one row each) and embedding; other columns are ignored. Vectors that are
    null, empty, zero or hold null or non-finite parts take no part, neither do those whose
    length differs from most. Returns query_id, rank (from 1, ties to the smaller vec_id),
    vec_id and score, the cosine of the original vectors. A query for which the lists visited
    hold fewer than ``k`` others is answered from all lists, so it has fewer rows only if
    there are no more vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asked")
    )
    widths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("embedding") == widths["width"])
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(TRAINING_ROWS).toPandas()
    centres = learn_centres(unit(matrix(sample["embedding"])), lists)

    index = rows.select("vec_id", "embedding", _lists(centres, 1)("embedding")[0].alias("list"))
    index = stored(index, "lists")
    chunks = index.groupBy("list").agg(F.ceil(F.count("*") / LIST_CHUNK).cast("int").alias("chunks"))
    queries = rows.where("asked").select("vec_id", "embedding")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int")
    candidates = (
        index.join(F.broadcast(chunks), "list")
        .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("list", "chunk", "block", "vec_id", "embedding")
    )

    def answer(asked: DataFrame, visited: int) -> DataFrame:
        sent = (
            asked.select("vec_id", "embedding", F.explode(_lists(centres, visited)("embedding")).alias("list"))
            .join(F.broadcast(chunks), "list")
            .select(
                "list",
                F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                block.alias("block"),
                "vec_id",
                "embedding",
            )
        )
        found = (
            sent.groupBy("list", "chunk", "block")
            .cogroup(candidates.groupBy("list", "chunk", "block"))
            .applyInPandas(_scan_list(k), "query_id bigint, vec_id bigint, score double")
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )

    first = stored(answer(queries, probes), "nearest")
    full = first.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = stored(queries.join(full, "vec_id", "leftanti"), "short")
    if short.isEmpty():
        return first
    again = answer(short, len(centres))
    return first.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "leftanti").unionByName(again)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every embedding whose id is divisible by 50."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
