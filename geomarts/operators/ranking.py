"""Top-1 per key without sorting whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top1_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool = True) -> DataFrame:
    """One row per key: the greatest (``last``) or least row under ``order``.

    ``order`` compares column by column with NULLs lowest.  The pick is a
    ``max_by``/``min_by`` aggregation, combined map-side before the shuffle,
    so a key holding a large share of the rows never lands whole on one
    task (unlike ``row_number() == 1`` over a window).  Rows that tie on the
    whole order are interchangeable: any one of them may be returned.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    chosen = pick(F.struct(*rest), F.struct(*order)).alias("_top")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col("_top")[c].alias(c) for c in rest])
