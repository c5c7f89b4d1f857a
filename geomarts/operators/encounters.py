"""Users who were close to each other at the same time.

Points are dealt into tiles of space and time, and each task finds the meetings
in its tiles, so pairs of points are never shuffled.  Within a task, space and
time are cut together: blocks of cubes on the globe, times blocks of two
periods.  Every point asks in the one block that holds all that can be near it,
and is found in the sixteen blocks that contain it, across midnight, full hours
and the 180th meridian.  Points of one user are never compared with each other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM
from geomarts.functions.time import micros
from geomarts.operators.tiles import CROWD, tiled
from geomarts.plans.workspace import materialize

_MINUTE = 60_000_000
_DAY = 24 * 60 * _MINUTE
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_SCHEMA = "user_left bigint, user_right bigint, first timestamp_ntz, last timestamp_ntz"

#: Pairs of points compared at once.
PAIRS = 1 << 20


def block_keys(part: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """One number for a part and a block; equal ones by chance only add pairs that are then found to be apart."""
    return part.view(np.uint64) + (blocks.astype(np.int64).view(np.uint64) * _MIX[: blocks.shape[1]]).sum(axis=1, dtype=np.uint64)


def close(lat: np.ndarray, lon: np.ndarray, a: np.ndarray, b: np.ndarray, radius_km: float) -> np.ndarray:
    """Whether points ``a`` and ``b`` (in radians) are within the radius, by haversine."""
    h = np.sin((lat[b] - lat[a]) / 2) ** 2 + np.cos(lat[a]) * np.cos(lat[b]) * np.sin((lon[b] - lon[a]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1))) <= radius_km


def _meetings(points: pa.Table, radius_km: float, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``user_left, user_right, first, last`` for each pair and day, some pairs of points at a time."""
    part, users, us = (points[c].to_numpy() for c in ("part", "user_id", "us"))
    asks, answers = (np.flatnonzero(points[c].to_numpy()) for c in ("asks", "answers"))
    lat, lon = np.radians(points["lat"].to_numpy()), np.radians(points["lon"].to_numpy())
    known, user = np.unique(users, return_inverse=True)
    space = np.stack((np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)), 1) * (EARTH_RADIUS_KM / (2 * radius_km))
    # A period is twice the allowed time; all that is near lies in one period and the next.
    asked = np.column_stack((np.floor(space - 0.5), (us - width) // (2 * width)))[asks]
    asked, block = np.unique(block_keys(part[asks], asked), return_inverse=True)
    if not len(asked):
        return
    own = np.column_stack((np.floor(space), us // (2 * width)))[answers]
    found = []
    for step in itertools.product((0, 1), repeat=4):
        key = block_keys(part[answers], own - np.array(step))
        at = np.minimum(np.searchsorted(asked, key), len(asked) - 1)
        hit = asked[at] == key
        found.append((at[hit] * len(known) + user[answers[hit]], answers[hit]))
    place, other = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(place)
    place, other = place[order], other[order]
    first = np.searchsorted(place, block * len(known) + user[asks], "right")  # those of later users only
    n = np.searchsorted(place, (block + 1) * len(known)) - first
    asks, first, n = asks[n > 0], first[n > 0], n[n > 0]
    ends, done = np.cumsum(n), 0
    while done < len(asks):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS, "right")))
        each = n[done:upto]
        a = np.repeat(asks[done:upto], each)
        b = other[np.arange(len(a)) + np.repeat(first[done:upto] - np.cumsum(each) + each, each)]
        done = upto
        near = np.abs(us[a] - us[b]) <= width
        a, b = a[near], b[near]
        near = close(lat, lon, a, b, radius_km)
        a, b = a[near], b[near]
        time = np.maximum(us[a], us[b])
        order = np.lexsort((time, user[b], user[a]))
        a, b, time = user[a[order]], user[b[order]], time[order]
        day = time // _DAY
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (day[1:] != day[:-1]))[: len(a)]
        last = np.append(new[1:], True)[: len(a)]
        yield known[a[new]], known[b[new]], time[new], time[last]


def user_encounters(points: DataFrame, radius_km: float = 1.0, minutes: int = 60, crowd: int = CROWD) -> DataFrame:
    """Pairs of users who met: ``user_left < user_right, days, first_met, last_met``.

    ``points`` has ``user_id, lat, lon, datetime`` (``timestamp_ntz``, UTC);
    rows with a null are left out.  Two points of different users are an
    encounter when they are at most ``radius_km`` and ``minutes`` apart, both
    inclusive; its time is the later one.  ``days`` counts the calendar days of
    these times.  Repeated rows change nothing.  Tiles with more than ``crowd``
    points are spread over several tasks.
    """
    points = points.select("user_id", "lat", "lon", micros("datetime").alias("us")).dropna().distinct()
    width = minutes * _MINUTE

    def meet(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, first, last in _meetings(pa.Table.from_batches(batches), radius_km, width):
            times = [pa.array(t).cast(pa.timestamp("us")) for t in (first, last)]
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), *times], ["user_left", "user_right", "first", "last"])

    parts = tiled(materialize(points, "places_and_times"), radius_km, F.col("us"), width, crowd)
    by_day = parts.groupBy("bucket").applyInArrow(meet, _SCHEMA)
    by_day = by_day.groupBy("user_left", "user_right", F.to_date("first").alias("day")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return by_day.groupBy("user_left", "user_right").agg(
        F.count(F.lit(1)).alias("days"), F.min("first").alias("first_met"), F.max("last").alias("last_met")
    )
