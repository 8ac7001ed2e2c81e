"""Clusters of whole-number vectors around centroids, with dictionaries of subvectors.

1. Vectors are cut into blocks of neighbouring dimensions. Each task writes the distinct
   subvectors of every block once, in a dictionary, and per vector only their numbers. This
   loses nothing and is done once for all rounds.
2. In a round, the distances of a dictionary's subvectors to the centroids are computed once.
   A vector's distance to a centroid is the sum of its subvectors' distances, by number.
3. New centroids come from how often each cluster uses each subvector, so neither do sums
   over clusters touch single vectors. Only these sums leave a task.

All arithmetic is in whole numbers: results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.components import stored

#: Neighbouring dimensions of one block.
BLOCK_DIMS = 2
#: Largest component: squared distances over 2**12 dimensions still fit into 64 bits.
LARGEST = 2**24


def whole_vector(vector: Column, dims: int, scale: int) -> Column:
    """Each component x as floor(scale * x), or null.

    Null for a vector that is null, hasn't ``dims`` components, or holds one that is null or
    not finite. A component beyond LARGEST fails the job, as distances could overflow.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    large = F.exists(vector, lambda x: F.abs(x.cast("double") * scale) >= LARGEST)
    checked = F.when(large, F.raise_error(F.lit(f"a vector has components of {LARGEST // scale} or more")))
    return F.when((F.size(vector) == dims) & ~bad, F.coalesce(checked.cast("array<bigint>"), scaled))


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch: its ids, the dictionary of each block, and the vectors' numbers in them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0)
        rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int32)
        codes, entries, sizes = [], [], []
        for low in range(0, rows.shape[1], BLOCK_DIMS):
            found, own = np.unique(rows[:, low : low + BLOCK_DIMS], axis=0, return_inverse=True)
            codes.append(own.reshape(-1).astype(np.int32))
            entries.append(found.tobytes())
            sizes.append(len(found))
        parts = [np.array(codes).tobytes(), b"".join(entries), np.array(sizes, dtype=np.int32).tobytes()]
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(ids)], ids), *(pa.array([part], pa.binary()) for part in parts)],
            names=["ids", "codes", "entries", "sizes"],
        )


class _Chunk:
    """A chunk of encoded vectors, and their nearest centroids."""

    def __init__(self, ids: pa.ListScalar, codes: bytes, entries: bytes, sizes: bytes, dims: int):
        self.ids, self.widths = ids.values, [min(BLOCK_DIMS, dims - d) for d in range(0, dims, BLOCK_DIMS)]
        self.codes = np.frombuffer(codes, dtype=np.int32).reshape(len(self.widths), -1)
        flat, self.blocks, at = np.frombuffer(entries, dtype=np.int32).astype(np.int64), [], 0
        for size, width in zip(np.frombuffer(sizes, dtype=np.int32), self.widths):
            self.blocks.append(flat[at : at + size * width].reshape(size, width))
            at += size * width

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and its distance."""
        total, low = np.zeros((self.codes.shape[1], len(centroids)), dtype=np.int64), 0
        for block, codes, width in zip(self.blocks, self.codes, self.widths):
            apart = block[:, None] - centroids[None, :, low : low + width]
            total += (apart * apart).sum(axis=2)[codes]
            low += width
        best = total.argmin(axis=1)
        return best, total[np.arange(len(best)), best]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Per cluster the sum of its vectors, from how often it uses each subvector."""
        parts = []
        for block, codes in zip(self.blocks, self.codes):
            used = np.bincount(cluster * len(block) + codes, minlength=clusters * len(block))
            parts.append(used.reshape(clusters, -1) @ block)
        return np.concatenate(parts, axis=1)


def _chunks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[_Chunk]:
    for batch in batches:
        for ids, *parts in zip(*batch.columns):
            yield _Chunk(ids, *(part.as_py() for part in parts), dims)


def _round(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each non-empty cluster's mean."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, centroids.shape[1]):
            cluster, _ = chunk.nearest(centroids)
            n = np.bincount(cluster, minlength=len(centroids))
            sums = np.column_stack([n, chunk.sums(cluster, len(centroids))])[n > 0]
            places = np.arange(sums.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.flatnonzero(n).astype(np.int32), len(places))),
                    pa.array(np.tile(places, len(sums))),
                    pa.array(sums.reshape(-1)),
                ],
                names=["cluster", "place", "total"],
            )

    totals = chunks.mapInArrow(added, "cluster int, place int, total bigint").groupBy("cluster", "place")
    moved = centroids.copy()
    # One row for each centroid and dimension.
    rows = {(r.cluster, r.place): r.total for r in totals.agg(F.sum("total").alias("total")).collect()}
    for (cluster, place), total in rows.items():
        if place:
            moved[cluster, place - 1] = total // rows[cluster, 0]
    return moved


def cluster_vectors(
    vectors: DataFrame, dims: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64
) -> DataFrame:
    """Group vectors around ``clusters`` centroids in a fixed number of rounds.

    Takes vec_id and ``embedding``; other columns are ignored. Components count as
    floor(scale * x). Vectors that are null, don't have ``dims`` components, or hold a null
    or non-finite one are left out. The first centroids are the vectors with the smallest
    SHA-256 of "1:<vec_id>", all vectors if there are fewer; rows that repeat an id are each
    clustered, and ordered by their components. A vector without an id is clustered too but
    can't be a first centroid; if all lack one, nothing is returned. Distances are squared Euclidean ones; of equally near centroids
    the first wins. A centroid without vectors stays where it is.

    Returns per vector left: vec_id, cluster, distance, cluster_inertia and inertia (distances
    added up over its cluster and over all), and centroid_sha256 (of its final centroid's
    components, joined by commas).
    """
    kept = vectors.select("vec_id", whole_vector(F.col("embedding"), dims, scale).alias("whole")).where(
        "whole IS NOT NULL"
    )
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(order, "whole").limit(clusters).collect()
    kind = kept.schema["vec_id"].dataType.simpleString()
    centroids = np.array([row.whole for row in first], dtype=np.int64).reshape(-1, dims)
    if not first:
        return kept.sparkSession.createDataFrame(
            [],
            f"vec_id {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
        )
    chunks = stored(
        kept.mapInArrow(_encoded, f"ids array<{kind}>, codes binary, entries binary, sizes binary"), "subvectors"
    )
    for _ in range(rounds):
        centroids = _round(chunks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, dims):
            cluster, distance = chunk.nearest(centroids)
            yield pa.RecordBatch.from_arrays(
                [chunk.ids, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    found = stored(chunks.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance bigint"), "clusters")
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row for each centroid.
    facts = found.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster, out of 16 found in three rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
