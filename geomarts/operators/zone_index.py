"""Nearest zone by a spatial index, for zone tables of any size.

The globe is cut into cubes, and those where many centres could be nearest into
smaller ones.  A cube drops every centre that is farther from all of its points
than the centre closest to its middle; few are left.  Events find their cube by an equi-join with this small
table and compare its few centres, whatever the number of zones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, unit_vector
from geomarts.sources.zones import Zone

#: Centres that a cube may keep before it is cut, and how often cubes are cut.
FEW = 8
DEEPEST = 14

#: Cubes in an index that is sent to all tasks; a larger one is joined by shuffling.
BROADCAST_CUBES = 200_000

_FIRST = 2
_UNLOCATED = -1
_INDEX = "cube long, zones array<struct<zone_id: int, city: string, tz: string, zone_lat: double, zone_lon: double>>"


def _key(level, x, y, z):
    """One number for a cube; works on numbers and on columns."""
    return (((level * (1 << DEEPEST) + x) * (1 << DEEPEST)) + y) * (1 << DEEPEST) + z


def index_cubes(centres: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cubes ``(key, places of the centres that can be nearest)`` for unit vectors ``centres``."""
    grid = range(1 << _FIRST)
    todo = [(_FIRST, x, y, z, np.arange(len(centres))) for x in grid for y in grid for z in grid]
    while todo:
        level, x, y, z, near = todo.pop()
        side = 2 / (1 << level)
        middle = np.array([x, y, z]) * side + side / 2 - 1
        if abs(np.linalg.norm(middle) - 1) > side * 0.87:
            continue  # holds no point of the globe
        # The nearest centre to a unit vector has the largest dot product with it.  Inside the cube the
        # difference between two of these products strays from that in the middle by the second term at most.
        ahead = centres[near][np.argmax(centres[near] @ middle)] - centres[near]
        near = near[ahead @ middle <= np.abs(ahead).sum(axis=1) * side / 2 + 1e-13]
        if len(near) <= FEW or level == DEEPEST:
            yield _key(level, x, y, z), near
        else:
            todo += [(level + 1, 2 * x + i, 2 * y + j, 2 * z + k, near) for i in (0, 1) for j in (0, 1) for k in (0, 1)]


def _cubes_of(lat: str, lon: str, levels: Sequence[int]) -> Column:
    """The point's cube at each level; one of them is in the index."""
    position = F.col(lat) + F.col(lon)
    located = position.isNotNull() & ~F.isnan(position)
    keys = []
    for level in levels:
        n = 1 << level
        x, y, z = (F.greatest(F.lit(0), F.least(F.lit(n - 1), F.floor((u + 1) * (n / 2)))) for u in unit_vector(lat, lon))
        keys.append(_key(F.lit(level).cast("long"), x, y, z))
    return F.when(located, F.array(*keys)).otherwise(F.array(F.lit(_UNLOCATED).cast("long")))


def look_up_zones(df: DataFrame, zones: Sequence[Zone], lat: str, lon: str, columns: Sequence[str], distance: str | None) -> DataFrame:
    """``df`` with fields of each row's nearest zone; NULL for rows without a position."""
    zones = list({(z.lat, z.lon): z for z in sorted(zones, key=lambda z: -z.zone_id)}.values())  # of equal centres the lowest id
    points = np.radians([[z.lat, z.lon] for z in zones])
    centres = np.column_stack([np.cos(points[:, 0]) * np.cos(points[:, 1]), np.cos(points[:, 0]) * np.sin(points[:, 1]), np.sin(points[:, 0])])
    fields = [(z.zone_id, z.city, z.tz, z.lat, z.lon) for z in zones]
    rows = [(key, [fields[i] for i in near.tolist()]) for key, near in index_cubes(centres)]
    levels = sorted({key >> 3 * DEEPEST for key, _ in rows})
    index = df.sparkSession.createDataFrame([*rows, (_UNLOCATED, [])], _INDEX)
    index = F.broadcast(index) if len(rows) <= BROADCAST_CUBES else index
    found = df.withColumn("_cube", F.explode(_cubes_of(lat, lon, levels))).join(index.toDF("_cube", "_zones"), "_cube")

    def measured(z: Column) -> Column:
        return F.struct(haversine_km(F.col(lat), F.col(lon), z["zone_lat"], z["zone_lon"]).alias("km"), z["zone_id"].alias("zone_id"), z.alias("zone"))

    found = found.withColumn("_best", F.array_min(F.transform("_zones", measured)))
    out = [F.col("_best.zone")[c].alias(c) for c in columns] + ([F.col("_best.km").alias(distance)] if distance else [])
    return found.select(*[F.col(f"`{c}`") for c in df.columns], *out)
