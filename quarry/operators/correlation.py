"""Pearson correlation of every two series of two blocks, over the times that both have."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Times taken together, to bound memory.
_TIMES = 1024


def _dense(places: list[np.ndarray], centred: list[np.ndarray], low: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the times from ``low`` on each series has, and its values there, else 0."""
    known, values = np.zeros((len(places), _TIMES)), np.zeros((len(places), _TIMES))
    for i, (at, own) in enumerate(zip(places, centred)):
        start, end = np.searchsorted(at, (low, low + _TIMES))
        known[i, at[start:end] - low] = 1
        values[i, at[start:end] - low] = own[start:end]
    return known, values


def _one_pair(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float | None:
    """Correlation of two series (times, values) worked out from their common values; None if either does not vary."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][i], b[1][j]
    if any((v == v[0]).all() or np.isnan(v).all() for v in (x, y)):
        return None
    with np.errstate(all="ignore"):
        x, y = x - x.mean(), y - y.mean()
        spread = np.sqrt((x * x).mean()) * np.sqrt((y * y).mean())
        return float(np.clip((x * y).mean() / spread, -1, 1)) if spread else None


def correlate_blocks(key: tuple, table: pa.Table) -> pa.Table:
    """``station_a, station_b, hours, correlation`` for each series of one block with each of the other.

    ``table`` has ``station_name, times`` (ascending), ``values`` and ``own``,
    their block; ``key`` names the two blocks.
    """
    key, rows = [block.as_py() for block in key], table.to_pandas()
    times = np.unique(np.concatenate(list(rows["times"])))
    names, series, places, centred, finite = [], [], [], [], []
    for block in key:
        side = rows[rows["own"] == block]
        names.append(side["station_name"].to_numpy(object))
        series.append(list(zip(side["times"], side["values"])))
        places.append([np.searchsorted(times, t) for t in side["times"]])
        # A value that is no number would spoil its neighbours' sums.
        finite.append(np.array([np.isfinite(v).all() for v in side["values"]], bool))
        centred.append([v - v.mean() if ok else np.zeros(len(v)) for v, ok in zip(side["values"], finite[-1])])

    n, a, b, aa, bb, ab = np.zeros((6, len(names[0]), len(names[1])))
    for low in range(0, len(times), _TIMES):
        (known_a, x), (known_b, y) = (_dense(p, c, low) for p, c in zip(places, centred))
        n += known_a @ known_b.T
        a += x @ known_b.T
        b += known_a @ y.T
        aa += (x * x) @ known_b.T
        bb += known_a @ (y * y).T
        ab += x @ y.T

    met = n > 0
    if key[0] == key[1]:
        met &= names[0][:, None] < names[1][None, :]
    i, j = np.nonzero(met)
    n, a, b, aa, bb, ab = (total[i, j] for total in (n, a, b, aa, bb, ab))
    spread_a, spread_b = n * aa - a * a, n * bb - b * b
    # Where rounding could hide whether values vary, the values themselves decide.
    doubtful = (spread_a <= 1e-6 * n * aa) | (spread_b <= 1e-6 * n * bb) | ~finite[0][i] | ~finite[1][j]
    with np.errstate(all="ignore"):
        r = np.clip((n * ab - a * b) / (np.sqrt(spread_a) * np.sqrt(spread_b)), -1, 1)
    steady = np.zeros(len(r), bool)
    for at in np.nonzero(doubtful)[0]:
        exact = _one_pair(series[0][i[at]], series[1][j[at]])
        steady[at], r[at] = exact is None, exact or 0
    one, two = names[0][i], names[1][j]
    swapped = (one > two).astype(bool)
    return pa.table({
        "station_a": pa.array(np.where(swapped, two, one), pa.string()), "station_b": pa.array(np.where(swapped, one, two), pa.string()),
        "hours": n.astype(np.int64), "correlation": pa.array(r, pa.float64(), mask=steady),
    })
