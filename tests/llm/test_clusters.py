"""Clusters of vectors against a plain version, and odd rows."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from faretrail.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(rows, dims, k, rounds, scale):
    """The clustering by its definition, over all vectors and centroids at once."""
    kept = [
        (i, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    points = np.array([v for _, v in kept])
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for turn in range(rounds + 1):
        apart = ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        distance = apart[np.arange(len(own)), own]
        for c in range(len(centroids)):
            if turn < rounds and (own == c).any():
                centroids[c] = [int(x) // int((own == c).sum()) for x in points[own == c].sum(axis=0)]
    digests = [sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    return sorted(
        (i, int(c), int(d), int(distance[own == c].sum()), int(distance.sum()), digests[c])
        for (i, _), c, d in zip(kept, own, distance)
    )


@pytest.mark.parametrize("dims,parts", [(8, 1), (5, 7)])
def test_clusters_match_a_plain_version(spark, dims, parts):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=dims)], "") for i in range(300)]
    rows += [(1000 + i, rows[0][1], "") for i in range(50)] + [rows[1], (5, rows[9][1], "")]
    n = float("nan")
    odd = [None, [], [0.5] * (dims - 1), [0.5] * (dims + 1), [None] + [0.5] * (dims - 1), [n] * dims, [-math.inf] * dims]
    rows += [(2000 + i, v, "") for i, v in enumerate(odd)] + [(3000, [0.0] * dims, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = sorted(tuple(r) for r in clusters.cluster_vectors(df, dims, clusters=6, rounds=3, scale=16).collect())
    assert got == plain(rows, dims, 6, 3, 16)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (None, [9.0, 2.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.vec_id or 0), r.cluster, r.distance) for r in clusters.cluster_vectors(df, 2, scale=1, rounds=0).collect())
    # Equal centroids: the first one takes both.
    assert got == [(0, 0, 64), (1, 0, 0), (2, 0, 0)]
    assert clusters.cluster_vectors(df.limit(0), 2).collect() == []
    assert clusters.cluster_vectors(df, 3).columns == clusters.cluster_vectors(df, 2).columns


def test_components_too_large_for_exact_distances_fail(spark):
    with pytest.raises(Exception, match="components of"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA), 2).collect()
