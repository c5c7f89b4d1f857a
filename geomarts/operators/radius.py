"""Radius join: all pairs of points at most ``radius_km`` apart.

Spark cannot turn a distance test into a join key, and a cross join is
quadratic in the number of points.  Each point is mapped to 3-D coordinates
on the 6371 km sphere and floored into cubes of side ``radius_km``.  One side
is replicated into the 27 cubes around its own, the two sides are equi-joined
on the cube, and the exact haversine test is applied to the candidates.  A
chord is never longer than its arc, so no pair within the radius is missed,
and the poles and the antimeridian need no special case.  The work is
proportional to the points plus the candidate pairs in neighbouring cubes;
a crowded cube (a shared venue) is spread over several tasks by
``grid_join``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from geomarts.operators.skew import grid_join


def _cells(points: DataFrame, radius_km: float, id_col: str, lat: str, lon: str, carry: Sequence[str]) -> DataFrame:
    ux, uy, uz = unit_vector(lat, lon)
    scale = EARTH_RADIUS_KM / radius_km
    return points.select(
        F.col(id_col).alias("_id"),
        F.col(lat).alias("_lat"),
        F.col(lon).alias("_lon"),
        F.floor(ux * scale).alias("_cx"),
        F.floor(uy * scale).alias("_cy"),
        F.floor(uz * scale).alias("_cz"),
        *[F.col(c).alias(f"{c}_left") for c in carry],
    )


def pairs_within_radius(
    points: DataFrame,
    radius_km: float = 1.0,
    id_col: str = "user_id",
    lat: str = "lat",
    lon: str = "lon",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Ordered pairs of different ids whose points lie within ``radius_km``
    (inclusive).  Both directions are returned.

    Columns: ``user_left, user_right, distance_km``, and ``<c>_left`` and
    ``<c>_right`` for every column ``c`` of ``points`` in ``carry``, so that
    pairs can be tested where they meet.  ``points`` holds one located point
    per id.
    """
    cells = _cells(points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()), radius_km, id_col, lat, lon, carry)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    right = (
        cells.withColumn("_ox", F.explode(offsets))
        .withColumn("_oy", F.explode(offsets))
        .withColumn("_oz", F.explode(offsets))
        .select(
            F.col("_id").alias("_rid"),
            F.col("_lat").alias("_rlat"),
            F.col("_lon").alias("_rlon"),
            (F.col("_cx") + F.col("_ox")).alias("_cx"),
            (F.col("_cy") + F.col("_oy")).alias("_cy"),
            (F.col("_cz") + F.col("_oz")).alias("_cz"),
            *[F.col(f"{c}_left").alias(f"{c}_right") for c in carry],
        )
    )
    cand = grid_join(cells, right, ["_cx", "_cy", "_cz"], ["_id"], ["_rid"]).where(F.col("_id") != F.col("_rid"))
    dist = haversine_km("_lat", "_lon", "_rlat", "_rlon")
    carried = [f"{c}_{side}" for c in carry for side in ("left", "right")]
    return (
        cand.select(F.col("_id").alias("user_left"), F.col("_rid").alias("user_right"), dist.alias("distance_km"), *carried)
        .where(F.col("distance_km") <= F.lit(radius_km))
    )


def nearby_counts(points: DataFrame, pairs: DataFrame, id_col: str = "user_id") -> DataFrame:
    """``user_id, neighbours``: for every located point, how many other ids
    lie within the radius (0 when none)."""
    counts = pairs.groupBy(F.col("user_left").alias(id_col)).agg(F.count(F.lit(1)).alias("neighbours"))
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(id_col)
    return located.join(counts, id_col, "left").select(
        id_col, F.coalesce(F.col("neighbours"), F.lit(0)).cast("bigint").alias("neighbours")
    )
