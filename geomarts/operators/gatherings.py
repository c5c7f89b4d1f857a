"""Places where many different users post from, found by density.

A point is busy when enough different users posted within a radius of it, and
busy points within that radius of each other, or linked by a chain of such
steps, are one place.  Points are dealt into tiles, and each task compares the
points in its tiles, so pairs of points are never shuffled.  Nor are crowds
compared pair by pair:

* Space is cut into cubes so small that all points in one are within the radius
  of each other.  A cube with enough users is busy as a whole.
* Where a whole neighbourhood has too few users, nothing is busy, however many
  points a single account left there.
* Only the points left, in thinly used cubes, are compared with points of other
  users around them.
* Busy points of one cube belong together, so places are components of cubes.
  Cubes are linked within their tile first; only cubes that one point of each
  does not link, and no chain of others, are compared point by point.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, unit_vector
from geomarts.operators.encounters import PAIRS, block_keys, close
from geomarts.operators.graph import connected_components, undirected_edges
from geomarts.operators.tiles import CROWD, WIDTH, tiled
from geomarts.plans.workspace import materialize

#: Points that are compared first: where it is lively, these few often show that a point is busy.
TRIES = 32

#: Steps to half of the cubes that may hold points within the radius; the other half see this one.
_STEPS = [step for step in itertools.product(range(-2, 3), repeat=3) if step > (0, 0, 0)]


def cube(lat: str, lon: str, side_km: float) -> Column:
    """The cube of side ``side_km`` that holds a point of the sphere."""
    return F.struct(*[F.floor(u * (EARTH_RADIUS_KM / side_km)).alias(a) for a, u in zip("xyz", unit_vector(lat, lon), strict=True)])


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """A number for each row, from 0, the same for equal rows only."""
    order = np.lexsort(columns)
    new = np.zeros(len(order), bool)
    for c in columns:
        new[1:] |= c[order[1:]] != c[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _pairs(n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``i, j`` for every ``j`` below ``n[i]``, about ``PAIRS`` at a time, never parting those of one ``i``."""
    ends, done = np.cumsum(n), 0
    while done < len(n):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS, "right")))
        each = n[done:upto]
        yield np.repeat(np.arange(done, upto), each), np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        done = upto


def _busy_points(points: pa.Table, radius_km: float, side_km: float, min_users: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """``lat, lon, user`` of asking points: no user if a point is busy, else those near it, if other parts may add to them."""
    part, asks, answers = (points[c].to_numpy() for c in ("part", "asks", "answers"))
    known, user = np.unique(points["user_id"].to_numpy(), return_inverse=True)
    degrees = points["lat"].to_numpy(), points["lon"].to_numpy()
    lat, lon = map(np.radians, degrees)
    space = np.stack((np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)), 1) * EARTH_RADIUS_KM
    cubes = _numbered(part, *np.floor(space / side_km).T)
    users = np.bincount(np.unique(cubes[answers] * len(known) + user[answers]) // len(known), minlength=len(cubes))
    crowded = users[cubes] >= min_users
    busy = np.flatnonzero(asks & crowded)
    yield degrees[0][busy], degrees[1][busy], None
    thin, answers = np.flatnonzero(asks & ~crowded), np.flatnonzero(answers)
    if not len(thin):
        return
    # All that is within the radius of a point lies in one block of two cubes a side, each twice the radius wide.
    asked, block = np.unique(block_keys(part[thin], np.floor(space[thin] / (2 * radius_km) - 0.5)), return_inverse=True)
    found = []
    for step in itertools.product((0, 1), repeat=3):
        key = block_keys(part[answers], np.floor(space[answers] / (2 * radius_km)) - np.array(step))
        at = np.minimum(np.searchsorted(asked, key), len(asked) - 1)
        hit = asked[at] == key
        found.append((at[hit] * len(known) + user[answers[hit]], answers[hit]))
    place, other = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(place)
    place, other = place[order], other[order]
    lively = np.bincount(np.unique(place) // len(known), minlength=len(asked)) >= min_users
    whole = points["answers"].to_numpy()[thin]  # parts of crowded tiles have points that only ask
    keep = lively[block] | ~whole
    thin, block, whole = thin[keep], block[keep], whole[keep]
    alone = thin[~whole]
    yield degrees[0][alone], degrees[1][alone], known[user[alone]]
    own = block * len(known) + user[thin]
    first, own, after, end = (np.searchsorted(place, *x) for x in ((block * len(known),), (own,), (own, "right"), ((block + 1) * len(known),)))

    def met(asking: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Who is near each of ``asking`` among the first ``n`` points of others, and how many these are."""
        for i, j in _pairs(n):
            i = asking[i]
            j += first[i]
            j += np.where(j >= own[i], (after - own)[i], 0)
            near = close(lat, lon, thin[i], other[j], radius_km)
            i, u = i[near], user[other[j[near]]]
            if len(i):
                new = np.append(True, (i[1:] != i[:-1]) | (u[1:] != u[:-1]))
                i, u = i[new], u[new]
                yield i, u, np.bincount(i - i[0])[i - i[0]]

    n, busy = end - first - (after - own), np.zeros(len(thin), bool)
    many = np.flatnonzero(n > TRIES)
    for i, _, others in met(many, np.full(len(many), TRIES)):
        busy[i[others + 1 >= min_users]] = True
    left = np.flatnonzero(~busy)
    for i, u, others in met(left, n[left]):
        enough = others + 1 >= min_users
        busy[i[enough]] = True
        some = ~whole[i] & ~enough
        yield degrees[0][thin[i[some]]], degrees[1][thin[i[some]]], known[u[some]]
    yield degrees[0][thin[busy]], degrees[1][thin[busy]], None


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each of ``n`` nodes' component, with links ``a, b``."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def _linked_cubes(points: pa.Table, radius_km: float) -> tuple[np.ndarray, np.ndarray]:
    """Cubes, and another cube that points within the radius, or chains of such steps, link each to."""
    part, xyz = points["part"].to_numpy(), np.stack([points[c].to_numpy() for c in "xyz"], 1)
    lat, lon = (np.radians(points[c].to_numpy()) for c in ("lat", "lon"))
    node = _numbered(part, *xyz.T)
    order, n = np.argsort(node), np.bincount(node)
    first = np.cumsum(n) - n
    one = order[first]  # a point of each cube
    key = block_keys(part[one], xyz[one])
    by_key = np.argsort(key)
    found = []
    for step in _STEPS:
        wanted = block_keys(part[one], xyz[one] + np.array(step))
        at = by_key[np.minimum(np.searchsorted(key, wanted, sorter=by_key), len(key) - 1)]
        hit = np.flatnonzero(key[at] == wanted)
        found.append((hit, at[hit]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    near = close(lat, lon, one[a], one[b], radius_km)
    label = _components(len(n), a[near], b[near])
    unsure = np.flatnonzero(~near & (label[a] != label[b]) & (n[a] * n[b] > 1))
    pair = np.repeat(unsure, n[a[unsure]])
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(n[a[unsure]]) - n[a[unsure]], n[a[unsure]])
    for i, j in _pairs(n[b[pair]]):
        linked = close(lat, lon, order[first[a[pair[i]]] + nth[i]], order[first[b[pair[i]]] + j], radius_km)
        near[pair[i[linked]]] = True
    label = _components(len(n), a[near], b[near])
    moved = np.flatnonzero(label != np.arange(len(n)))
    return xyz[one[moved]], xyz[one[label[moved]]]


def _tiles(points: DataFrame, radius_km: float, crowd: int) -> GroupedData:
    """Stored ``points`` in tiles of space alone: all are in the middle of one period."""
    return tiled(points, radius_km, F.lit(WIDTH // 2), 1, crowd).groupBy("bucket")


def gathering_places(points: DataFrame, radius_km: float = 0.1, min_users: int = 5, crowd: int = CROWD) -> DataFrame:
    """Places where users gather: ``lat, lon, users, messages``.

    ``points`` has a row ``user_id, lat, lon`` for every message.  A point is
    busy when points of ``min_users`` different users, its own included, lie
    within ``radius_km`` (inclusive).  A place is a set of busy points linked by
    steps of at most ``radius_km``; ``lat, lon`` is the least of them, ``users``
    counts their users and ``messages`` their rows, repeats included.  Tiles with
    more than ``crowd`` points are spread over several tasks.
    """
    side = radius_km / 3**0.5 * 0.999  # the diagonal, as an arc, stays within the radius

    def find_busy(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lat, lon, user in _busy_points(pa.Table.from_batches(batches), radius_km, side, min_users):
            users = pa.nulls(len(lat), pa.int64()) if user is None else pa.array(user, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(lat), pa.array(lon), users], ["lat", "lon", "user_id"])

    def link(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = _linked_cubes(pa.Table.from_batches(batches), radius_km)
        yield pa.RecordBatch.from_arrays([pa.array(x) for end in ends for x in end.T], ["ax", "ay", "az", "bx", "by", "bz"])

    known = points.where(F.col("user_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    known = materialize(known.groupBy("user_id", "lat", "lon").agg(F.count(F.lit(1)).alias("messages")), "gathering_points")
    found = _tiles(known.select("user_id", "lat", "lon"), radius_km, crowd).applyInArrow(find_busy, "lat double, lon double, user_id bigint")
    found = materialize(found, "busy_points")
    several = found.where(F.col("user_id").isNotNull()).distinct().groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("users"))
    busy = found.where(F.col("user_id").isNull()).select("lat", "lon").unionByName(several.where(F.col("users") >= min_users).select("lat", "lon"))
    busy = materialize(busy.distinct().select("lat", "lon", F.inline(F.array(cube("lat", "lon", side)))), "busy_places")
    links = _tiles(busy, radius_km, crowd).applyInArrow(link, "ax bigint, ay bigint, az bigint, bx bigint, by bigint, bz bigint")
    src, dst = (F.struct(*[F.col(end + a).alias(a) for a in "xyz"]).alias(name) for end, name in (("a", "src"), ("b", "dst")))
    labels = connected_components(undirected_edges(materialize(links.select(src, dst), "cube_links")))
    places = busy.select("lat", "lon", F.struct("x", "y", "z").alias("cube")).join(labels.toDF("cube", "place"), "cube", "left")
    places = places.select("lat", "lon", F.coalesce("place", "cube").alias("place"))
    by_user = known.join(places, ["lat", "lon"]).groupBy("place", "user_id").agg(F.min(F.struct("lat", "lon")).alias("at"), F.sum("messages").alias("messages"))
    found = by_user.groupBy("place").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("users"), F.sum("messages").alias("messages"))
    return found.select("at.lat", "at.lon", "users", "messages")
