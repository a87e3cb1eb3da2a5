"""Whiten embeddings: uncorrelated components of equal variance, from exact sums.

Entries are scaled to whole numbers.  For a block of rows, every dimension is
shifted to start at zero and cut into bit planes, one bit of every row packed
into machine words.  The product sum of two dimensions is then the number of
bits that two planes share, weighted by the planes' places: an AND and a
popcount for 64 rows at a time, and no rounding.  Blocks add up as whole
numbers in Spark; the covariance is centred as whole numbers too and rounded only
for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.integer_vectors import integer_vectors, matrices

_BLOCK = 8192


def shared_bits(x: np.ndarray) -> np.ndarray:
    """Exact ``x.T @ x`` for rows of non-negative whole numbers (uint64), from bit planes."""
    widths = [max(1, int(top).bit_length()) for top in x.max(axis=0)]
    starts = np.cumsum([0, *widths[:-1]])
    place = np.concatenate([np.arange(w, dtype=np.uint64) for w in widths])
    owner = np.repeat(np.arange(x.shape[1]), widths)
    bits = np.zeros((len(place), -(-len(x) // 64) * 64), np.uint8)
    bits[:, : len(x)] = x.T[owner] >> place[:, None] & np.uint64(1)
    planes = np.packbits(bits, axis=1).view(np.uint64)
    both = np.zeros((len(place), len(place)), np.int64)
    for p in range(len(place)):
        both[p, p:] = np.bitwise_count(planes[p] & planes[p:]).sum(axis=1, dtype=np.int64)
    both += np.triu(both, 1).T
    # Python's whole numbers where a weighted sum could leave 63 bits.
    kind = np.int64 if 2 * max(widths) + len(x).bit_length() < 63 else object
    weight = np.array([1 << int(p) for p in place], kind)
    half = np.add.reduceat(both.astype(kind) * weight[:, None], starts, axis=0)
    return np.add.reduceat(half * weight, starts, axis=1).astype(object)


def product_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and ``x.T @ x`` of rows of int64, as Python's whole numbers."""
    least = x.min(axis=0)
    shifted = x.view(np.uint64) - least.view(np.uint64)
    least = least.astype(object)
    above = shifted.astype(object).sum(axis=0) if shifted.max() >> np.uint64(40) else shifted.sum(axis=0).astype(object)
    cross = np.outer(least, above)
    return above + len(x) * least, shared_bits(shifted) + cross + cross.T + len(x) * np.outer(least, least)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sums: ``width, i, j, value``; i is -1 for column sums, and j also for the row count."""
    totals: dict[int, tuple] = {}
    for batch in batches:
        for x in matrices(batch.column("x")):
            for at in range(0, len(x), _BLOCK):
                block = x[at : at + _BLOCK]
                rows, sums, products = totals.get(x.shape[1], (0, 0, 0))
                own_sums, own_products = product_sums(block)
                totals[x.shape[1]] = rows + len(block), sums + own_sums, products + own_products
    for width, (rows, sums, products) in totals.items():
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_pydict(
            {
                "width": pa.array(np.full(1 + width + len(i), width), pa.int32()),
                "i": pa.array(np.concatenate([np.full(1 + width, -1), i]), pa.int32()),
                "j": pa.array(np.concatenate([np.arange(-1, width), j]), pa.int32()),
                "value": pa.array([Decimal(int(v)) for v in (rows, *sums, *products[i, j])], pa.decimal128(38, 0)),
            }
        )


@dataclass(frozen=True)
class Whitening:
    """What one width of vectors was fitted to: ``axes`` has a column for each component, largest variance first."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance from the mean, times rows squared, and the centred rows."""
        reach = max(map(abs, self.sums), default=0) + self.rows * int(max(-int(x.min()), int(x.max()), 0))
        kind = np.int64 if reach * reach * x.shape[1] < 1 << 63 else object
        centred = self.rows * x.astype(kind) - self.sums.astype(kind)
        return (centred * centred).sum(axis=1), centred.astype(float) / self.rows


def _solve(rows: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    centred = rows * products - np.outer(sums, sums)
    covariance = (centred / (rows * rows)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    # Directions without any variance cannot be scaled to one.
    order = order[variances[order] > 1e-12 * max(np.trace(covariance), 0.0)]
    variances, axes = variances[order], axes[:, order]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), range(len(order))] < 0, -1.0, 1.0) if len(order) else axes
    scaled = axes / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0.0)
    return Whitening(rows, sums, axes, variances, float(np.trace(covariance)), float(error))


def fit(vectors: DataFrame, components: int = 4) -> dict[int, Whitening]:
    """Fit to column ``x`` (whole numbers), each different vector counted once.

    Vectors of different widths are fitted apart; the result names the width.
    An empty table gives an empty result.
    """
    sums = vectors.select("x").distinct().mapInArrow(_scatter, "width int, i int, j int, value decimal(38,0)")
    models, found = {}, {}
    for width, i, j, value in sums.groupBy("width", "i", "j").agg(F.sum("value")).collect():
        found.setdefault(width, {})[i, j] = int(value)
    for width, values in found.items():
        sums = np.array([values[-1, j] for j in range(width)], object)
        products = np.array([[values[min(i, j), max(i, j)] for j in range(width)] for i in range(width)], object)
        models[width] = _solve(values[-1, -1], sums, products, components)
    return models


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """``vectors`` with one row for each of the strongest components, whitened.

    Entries become ``floor(scale * entry)``.  Added columns: ``component`` from
    1 by falling variance, ``n`` fitted vectors, ``deviation`` (squared distance
    from the mean times n squared, exact; null beyond a bigint), ``whitened``,
    ``explained`` share of the variance and ``identity_error``, the largest
    difference between the whitened covariance and the identity.  They replace
    columns of those names.

    Vectors that are null, empty or hold null or non-finite entries are left
    out; repeated rows all stay but are fitted once.  Components without variance
    have no rows, so a table of equal vectors gives none.
    """
    rows = integer_vectors(vectors, vector, scale, "_x")
    models = fit(rows.select(F.col("_x").alias("x")), components)

    @F.pandas_udf("n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double")
    def project(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(index=column.index, columns=["n", "deviation", "whitened", "explained", "identity_error"], dtype=object)
        widths = column.map(len)
        for width, part in column.groupby(widths):
            model = models[width]
            deviation, centred = model.deviations(np.stack(part.to_numpy()))
            values = centred @ model.axes / np.sqrt(model.variances)
            shares = (model.variances / model.total_variance) if len(model.variances) else model.variances
            at = part.index
            out.loc[at, "n"] = model.rows
            out.loc[at, "deviation"] = [int(v) if v < 1 << 63 else None for v in deviation]
            out.loc[at, "whitened"] = pd.Series(list(values), at)
            out.loc[at, "explained"] = pd.Series([shares] * len(at), at)
            out.loc[at, "identity_error"] = model.identity_error
        return out

    added = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    kept = [c for c in vectors.columns if c not in added]
    found = rows.select(*kept, project("_x").alias("_found"))
    return found.select(*kept, "_found.*").select(
        *kept, "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("_place", "_value")
    ).select(*kept, (F.col("_place") + 1).alias("component"), "n", "deviation", "_value.whitened", "_value.explained", "identity_error")
