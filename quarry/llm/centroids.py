"""Cluster vectors around centroids, sparing most distances by Ptolemy's inequality.

For any four points, ``d(v,c) * d(p,q) >= |d(v,p) * d(c,q) - d(v,q) * d(c,p)|``.  With
the distances from every vector to a few fixed pivots stored once, each pair of
pivots so bounds how near a vector can be to a centroid, wherever the centroids
have moved.  Only centroids whose bound, rounded down, does not exceed the
nearest distance found so far are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.integer_vectors import integer_vectors, matrix
from quarry.llm.shared import materialize

PIVOTS = 8
# Bounds lose this share of the products they come from, far more than double precision can be wrong by.
_SLACK = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows, exact for int64."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """A column of distances for every point, rounded to double."""
    return np.sqrt(np.stack([squared(x, p) for p in points], axis=1).astype(float))


def choose_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Points far from each other: the first, then always the one farthest from all before."""
    chosen, nearest = [0], squared(points, points[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1]]))
    return points[chosen]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """How near each vector can be at least to each centroid."""
    reach, between = distances(centroids, pivots), distances(pivots, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        a, b = np.outer(to_pivots[:, p], reach[:, q]), np.outer(to_pivots[:, q], reach[:, p])
        np.maximum(bounds, (np.abs(a - b) - _SLACK * (a + b)) / between[p, q], out=bounds)
    return bounds


def nearest_centroids(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, ties to the smaller, and the exact squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    label = bounds.argmin(axis=1)
    best = squared(x, centroids[label])
    least = bounds * bounds * (1 - _SLACK)
    for c, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((least[:, c] <= best) & (label != c))
        found = squared(x[open_rows], centroid)
        nearer = (found < best[open_rows]) | ((found == best[open_rows]) & (c < label[open_rows]))
        rows = open_rows[nearer]
        label[rows], best[rows] = c, found[nearer]
    return label, best


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """Each task's vector count and column sums for every centroid it found nearest."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            x = matrix(batch.column("_x"))
            label, _ = nearest_centroids(x, matrix(batch.column("_pivots")), centroids, pivots)
            count += np.bincount(label, minlength=len(centroids))
            np.add.at(total, label, x)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(used, pa.int32()), "n": pa.array(count[used], pa.int64()), "total": pa.array(list(total[used]), pa.list_(pa.int64()))}
        )

    return add


def cluster(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", width: int = 64,
    clusters: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256,
) -> DataFrame:
    """``vectors`` with their ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Entries become ``floor(scale * entry)``; distances are exact, for entries
    below 2**27 after scaling.  Centroids start as the vectors whose
    ``seed:vec_id`` has the smallest SHA-256 and move ``rounds`` times to the floor of their vectors' mean;
    one that no vector is nearest to stays.  ``inertia`` adds up distances.

    Only vectors with exactly ``width`` entries, none null or non-finite, take
    part.  Repeated rows all count and all stay; equal centroids leave every
    vector to the first.  With fewer vectors than ``clusters`` each starts one,
    and an empty table gives an empty result.  The driver holds the centroids
    and one sum for each, never the vectors.
    """
    spark = vectors.sparkSession
    added = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    kept = [c for c in vectors.columns if c not in added]
    rows = integer_vectors(vectors.where(F.size(vector) == width), vector, scale, "_x")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(vec_id).cast("string"), F.lit(""))), 256)
    first = rows.select(place.alias("_place"), "_x").orderBy("_place", "_x").limit(clusters).collect()
    centroids = np.array([r["_x"] for r in first], np.int64).reshape(-1, width)
    pivots = choose_pivots(centroids) if len(centroids) else centroids

    @F.pandas_udf("array<double>")
    def to_pivots(x: pd.Series) -> pd.Series:
        return pd.Series(list(distances(np.stack(x.to_numpy()), pivots)) if len(x) else [], dtype=object)

    stored = materialize(rows.select(*kept, "_x", to_pivots("_x").alias("_pivots")), "pivot-distances")
    for _ in range(rounds if len(centroids) else 0):
        sums = stored.select("_x", "_pivots").mapInArrow(_sums(centroids, pivots), "cluster int, n bigint, total array<bigint>")
        entries = sums.select("cluster", "n", F.posexplode("total").alias("entry", "value"))
        centroids = centroids.copy()
        for c, entry, n, value in entries.groupBy("cluster", "entry").agg(F.sum("n"), F.sum("value")).collect():
            centroids[c, entry] = value // n

    @F.pandas_udf("cluster int, distance bigint")
    def assign(x: pd.Series, near: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"cluster": [], "distance": []})
        label, best = nearest_centroids(np.stack(x.to_numpy()), np.stack(near.to_numpy()), centroids, pivots)
        return pd.DataFrame({"cluster": label, "distance": best})

    found = materialize(stored.select(*kept, assign("_x", "_pivots").alias("_found")).select(*kept, "_found.*"), "clusters")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, own, sum(inertia.values()), digest[c]) for c, own in inertia.items()]
    # One row for each centroid.
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(*kept, *added)
