"""Equi-joins whose hot keys are spread over a grid of tasks.

When a join key is very common on both sides, its pairs are quadratic in
its size and a plain join emits all of them from one task.  Adaptive query
execution only sees input sizes, so it cannot split such output-heavy keys.
``grid_join`` counts rows per key on both sides, chooses a grid side ``g``
per key so that each cell meets about ``pairs_per_cell`` pairs, hashes left
rows into grid rows and right rows into grid columns, and copies each side
across the other dimension.  Every pair of rows meets in exactly one cell.
Keys with few rows get ``g = 1`` and are neither copied nor split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.plans.workspace import materialize

PAIRS_PER_CELL = 2_000_000


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hash: Sequence[str],
    right_hash: Sequence[str],
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``keys`` with hot keys salted.

    ``left_hash``/``right_hash`` name columns that spread a side's rows of one
    key evenly (for example a user id).  Returns the joined columns of both
    sides, like ``left.join(right, keys)``.
    """
    keys = list(keys)
    n_left = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    n_right = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
    side = F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("_nl") * F.col("_nr") / F.lit(float(pairs_per_cell)))))
    # Only hot keys are looked up.  They are few, and stored first so that
    # adaptive execution can split the lookup of a hot key as well.
    grid = n_left.join(n_right, keys).select(*keys, side.cast("int").alias("_g")).where(F.col("_g") > 1)
    grid = materialize(grid, "hot_keys")
    one = F.coalesce("_g", F.lit(1))
    spread = F.explode(F.sequence(F.lit(0), F.col("_g") - 1))
    lrows = left.join(grid, keys, "left").withColumn("_g", one).select(
        "*", F.pmod(F.xxhash64(*left_hash), F.col("_g")).cast("int").alias("_i")
    ).withColumn("_j", spread).drop("_g")
    rrows = right.join(grid, keys, "left").withColumn("_g", one).select(
        "*", F.pmod(F.xxhash64(*right_hash), F.col("_g")).cast("int").alias("_j")
    ).withColumn("_i", spread).drop("_g")
    return lrows.join(rrows, [*keys, "_i", "_j"]).drop("_i", "_j")
