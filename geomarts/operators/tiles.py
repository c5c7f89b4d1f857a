"""Points on the globe dealt into tiles, so that what is near each other meets in one task.

Tiles are much wider than the distance asked for.  A point lies in one tile and
is copied only into those whose border it is near, so shuffles follow the
number of points, however many of them are close together.  The points of a
crowded tile are dealt over a grid of tasks in which any two still meet once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, unit_vector
from geomarts.plans.workspace import materialize

#: Width of a tile, as a multiple of the distance.
WIDTH = 16

#: Points that ask, and that are asked for, in one part of a crowded tile, about.
CROWD = 100_000


def _reached(at: Column, reach: float) -> Column:
    """The tiles, along one axis, within ``reach`` of a place."""
    return F.sequence(F.floor((at - reach) / (WIDTH * reach)), F.floor((at + reach) / (WIDTH * reach)))


def tiled(points: DataFrame, radius_km: float, period: Column, width: int, crowd: int = CROWD) -> DataFrame:
    """``points`` (stored; with ``lat, lon``) by ``part``, for tasks that take whole a ``bucket``.

    Of two points at most ``radius_km`` and, by ``period``, ``width`` apart, the
    first ``asks`` in one part in which the other one ``answers``.
    """
    reach = radius_km * (1 + 1e-9)
    axes = [*[(u * EARTH_RADIUS_KM, reach) for u in unit_vector("lat", "lon")], (period, width)]
    home = F.xxhash64(*[F.floor(at / (WIDTH * r)) for at, r in axes])
    rows = points.select("*", home.alias("home"), *[_reached(at, r).alias(f"a{i}") for i, (at, r) in enumerate(axes)])
    for i in range(len(axes)):
        rows = rows.withColumn(f"a{i}", F.explode(f"a{i}"))
    rows = rows.withColumn("tile", F.xxhash64(*[f"a{i}" for i in range(len(axes))])).select(*points.columns, "tile", (F.col("home") == F.col("tile")).alias("in"))
    sizes = materialize(rows.groupBy("tile").agg(F.count(F.lit(1)).alias("n")), "tile_sizes")
    buckets = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // (2 * crowd)
    crowded = sizes.where(F.col("n") > crowd).select("tile", F.ceil(F.col("n") / crowd).cast("int").alias("g"))
    rows = rows.join(F.broadcast(crowded), "tile", "left")  # few: each has many points
    mine, all_ = F.pmod(F.xxhash64(*points.columns), F.col("g")).cast("int"), F.sequence(F.lit(0), F.col("g") - 1)

    def place(i: Column, j: Column, asks: Column, answers: bool) -> Column:
        return F.struct(F.xxhash64("tile", i, j).alias("part"), asks.alias("asks"), F.lit(answers).alias("answers"))

    asking = F.transform(F.when(F.col("in"), all_).otherwise(F.array().cast("array<int>")), lambda j: place(mine, j, F.lit(True), False))
    answering = F.transform(all_, lambda i: place(i, mine, F.lit(False), True))
    places = F.when(F.col("g").isNull(), F.array(place(F.lit(0), F.lit(0), F.col("in"), True))).otherwise(F.concat(asking, answering))
    rows = rows.select(*points.columns, F.inline(places))
    return rows.withColumn("bucket", F.pmod("part", F.lit(buckets)).cast("int")).repartition(buckets, "bucket")
