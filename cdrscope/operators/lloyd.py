"""Deterministic weighted k-means on the points of many groups at once, in NumPy.

This module imports nothing from the package, so it can be shipped by value
to Python workers. The rules, which the distributed version in
:mod:`cdrscope.operators.kmeans` follows too:

* Points are distinct and sorted ascending (lexicographically); each has a
  weight, the number of rows it stands for.
* If k is at least the number of points the cost is 0.
* Centres start at the first point and grow, farthest-first, by the point
  farthest from its nearest centre (the earliest point on ties).
* Then rounds: move each non-empty cluster's centre to its weighted mean
  (an empty cluster keeps its centre) and reassign every point to its
  nearest centre (the earliest centre on ties), until no assignment changes
  or the round limit is reached.
* The cost is the weighted sum of squared distances to the nearest centre.

Most groups are small, so the steps of a round are taken for the points of
all groups together; a group leaves the rounds once its assignment stays.

Squared distances add the per-axis terms in axis order, as the Spark
version does, so both give the same assignments.
"""

from __future__ import annotations

import hashlib

import numpy as np

ONE_GROUP = slice(None)


def whole_groups(frames, key: str, rows: int):
    """Frames of whole groups, of ``rows`` rows or somewhat more, from frames in which groups lie together."""
    import pandas as pd

    held, wanted = [], rows
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) < wanted:
            continue
        joined = pd.concat(held, ignore_index=True)
        last = int(group_starts(joined[key])[-1])
        if last:
            yield joined[:last]
        held = [joined[last:]]
        wanted = max(rows, 2 * len(held[0]))
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def group_starts(keys) -> np.ndarray:
    """Where each run of equal keys starts."""
    import pandas as pd

    codes = pd.factorize(keys, use_na_sentinel=False)[0]
    return np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])


def nearest_centres(points: np.ndarray, owner, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per point, the nearest centre of its group (the earliest on ties) and the squared distance to it.

    ``points`` is (axes, points), ``centres`` (k, axes, groups); ``owner`` is
    the group of each point, or ``ONE_GROUP``.
    """
    nearest, least = np.zeros(points.shape[1], dtype=np.intp), None
    for i, centre in enumerate(centres):
        distance = np.zeros(points.shape[1])
        for axis, value in zip(points, centre):
            diff = axis - value[owner]
            diff *= diff
            distance += diff
        if least is None:
            least = distance
        else:
            closer = distance < least
            np.copyto(least, distance, where=closer)
            np.copyto(nearest, i, where=closer)
    return nearest, least


def farthest_first(points: np.ndarray, owner: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """(count, groups): the points that are each group's farthest-first seeds, from its first point on."""
    seeds = [starts]
    distance = None
    while len(seeds) < count:
        added = nearest_centres(points, owner, points[None, :, seeds[-1]])[1]
        distance = added if distance is None else np.minimum(distance, added)
        farthest = np.flatnonzero(~(distance < np.maximum.reduceat(distance, starts)[owner]))
        seeds.append(farthest[np.searchsorted(farthest, starts)])
    return np.array(seeds)


def fit(points: np.ndarray, weights: np.ndarray, sizes: np.ndarray, centres: np.ndarray,
        max_rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Cost per group and final centres after Lloyd rounds from ``centres`` (k, axes, groups)."""
    k, axes, groups = centres.shape
    costs, final = np.zeros(groups), centres.copy()
    # The groups still in the rounds; their points and sizes are kept alongside.
    live, owner = np.arange(groups), np.repeat(np.arange(groups), sizes)
    nearest, distance = nearest_centres(points, owner, centres)
    for round_no in range(max_rounds + 1):
        if round_no:
            cluster = nearest * len(live) + owner
            total = np.bincount(cluster, weights, k * len(live)).reshape(k, -1)
            filled = total > 0
            for j in range(axes):
                sums = np.bincount(cluster, points[j] * weights, k * len(live)).reshape(k, -1)
                np.divide(sums, total, out=centres[:, j], where=filled)
            before = nearest
            nearest, distance = nearest_centres(points, owner, centres)
            moving = np.bincount(owner, nearest != before, len(live)) > 0
        else:
            moving = np.ones(len(live), dtype=bool)
        if round_no == max_rounds:
            moving[:] = False
        if moving.all():
            continue
        done = ~moving
        costs[live[done]] = [part.sum() for part in np.split((weights * distance)[done[owner]],
                                                             np.cumsum(sizes[done])[:-1])]
        final[:, :, live[done]] = centres[:, :, done]
        if not moving.any():
            break
        stay = moving[owner]
        points, weights, nearest = points[:, stay], weights[stay], nearest[stay]
        live, sizes, centres = live[moving], sizes[moving], centres[:, :, moving]
        owner = np.repeat(np.arange(len(live)), sizes)
    return costs, final


def group_fits(pdf, key: str, features: list[str], weight: str, ks: list[int], max_rounds: int):
    """(key, k, cost, centres) of the groups in ``pdf``, whose rows lie together; no centres if all points are."""
    import pandas as pd

    starts = group_starts(pdf[key])
    sizes = np.diff(np.append(starts, len(pdf)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    points = pdf[features].to_numpy(dtype=float).T
    order = np.lexsort((*points[::-1], owner))
    points, weights = np.ascontiguousarray(points[:, order]), pdf[weight].to_numpy(dtype=float)[order]
    seeds = farthest_first(points, owner, starts, max(ks))
    keys, fits = pdf[key].iloc[starts], []
    for k in ks:
        costs, centres = np.zeros(len(starts)), np.full(len(starts), None, dtype=object)
        some = sizes > k
        if some.any():
            inside = some[owner]
            first = np.ascontiguousarray(points[:, seeds[:k, some]].transpose(1, 0, 2))
            costs[some], found = fit(points[:, inside], weights[inside], sizes[some], first, max_rounds)
            for group, centre in zip(np.flatnonzero(some), found.transpose(2, 0, 1).tolist()):
                centres[group] = centre
        fits.append(pd.DataFrame({key: keys.array, "k": k, "cost": costs, "centres": centres}))
    return pd.concat(fits, ignore_index=True)


def _numbers(points) -> np.ndarray:
    """The points of one chunk, a list of structs, as (fields, points)."""
    return np.array([field.to_numpy(zero_copy_only=False) for field in points.values.flatten()], dtype=float)


def farthest_points(batches, key: str):
    """Per chunk, the point farthest from its nearest seed (the smallest on ties) and that distance.

    Without seeds it is the smallest point.
    """
    import pyarrow as pa

    for batch in batches:
        found, far = [], []
        for chunk, seeds in zip(batch.column("_points"), batch.column("_seeds").to_pylist()):
            points = _numbers(chunk)[:-1]
            distance = np.zeros(points.shape[1])
            if seeds:
                distance = nearest_centres(points, ONE_GROUP, np.array(seeds)[:, :, None])[1]
            far.append(distance.max())
            tied = np.flatnonzero(~(distance < far[-1]))
            for axis in points:
                tied = tied[~(axis[tied] > axis[tied].min())]
            found.append(points[:, tied[0]].tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column(key), pa.array(found, pa.list_(pa.float64())), pa.array(far, pa.float64())],
            [key, "_next", "_far"])


def cluster_sums(batches, key: str):
    """Per chunk, fit and non-empty cluster: weighted sums, weight, cost, and a digest of the chunk's assignment."""
    import pyarrow as pa

    for batch in batches:
        rows, source = [], []
        for number, (chunk, part, fits) in enumerate(zip(
                batch.column("_points"), batch.column("_chunk").to_pylist(), batch.column("_fits").to_pylist())):
            *points, weights = _numbers(chunk)
            points = np.array(points)
            for one in fits:
                nearest, distance = nearest_centres(points, ONE_GROUP, np.array(one["_c"])[:, :, None])
                total, cost, *sums = (np.bincount(nearest, values, len(one["_c"])) for values in (
                    weights, weights * distance, *(axis * weights for axis in points)))
                digest = hashlib.blake2b(nearest.tobytes(), digest_size=8, salt=part.to_bytes(8, "little")).digest()
                digest = int.from_bytes(digest, "little", signed=True)
                for i in np.flatnonzero(total):
                    rows.append((one["k"], i, [float(s[i]) for s in sums], total[i], cost[i], digest))
                    source.append(number)
                    digest = 0
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.float64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(key).take(pa.array(source, pa.int64())), *map(pa.array, columns, types)],
            [key, "k", "_i", "_s", "_ws", "_cc", "_h"])
