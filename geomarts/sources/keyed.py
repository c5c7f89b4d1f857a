"""Tables with one row per key, kept as a log of changes.

Rewriting a large table for each small batch would cost the whole table every
time.  Here a batch writes only its own rows, under ``<root>/changes``, and
readers take the newest row of every key.  After a number of batches the merged
table is written once, under ``<root>/merged``, and later reads start there.

Batches are numbered.  Writing a batch again after a stop adds another attempt
of the same number with the same content, of which one is read, so a restart
neither loses nor doubles changes.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.sources import versioned

#: Batches after which the table is merged.
MERGE_AFTER = 100


def _folders(spark: SparkSession, root: str) -> tuple[str | None, dict[int, str]]:
    """The newest merged table, and the change folders it doesn't cover by batch."""
    merged = versioned.newest_attempts(spark, os.path.join(root, "merged"))
    covered = max(merged, default=-1)
    changes = versioned.newest_attempts(spark, os.path.join(root, "changes"))
    return merged.get(covered), {n: path for n, path in changes.items() if n > covered}


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row of every key, or None before the first batch."""
    merged, changes = _folders(spark, root)
    paths = [*([merged] if merged else []), *changes.values()]
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    others = [c for c in rows.columns if c not in (*keys, "_batch")]
    newest = F.max_by(F.struct(*others), "_batch").alias("r")
    return rows.groupBy(*keys).agg(newest).select(*[F.col(c) if c in keys else F.col("r")[c].alias(c) for c in rows.columns if c != "_batch"])


def write_changes(batch: DataFrame, number: int, root: str, keys: Sequence[str], merge_after: int = MERGE_AFTER) -> None:
    """Add the rows of batch ``number``, at most one per key, and merge the table when that is due."""
    spark = batch.sparkSession
    versioned.write_version(batch.withColumn("_batch", F.lit(number).cast("long")), os.path.join(root, "changes"), number)
    if len(_folders(spark, root)[1]) >= merge_after:
        merged = read_keyed(spark, root, keys).withColumn("_batch", F.lit(number).cast("long"))
        versioned.write_version(merged, os.path.join(root, "merged"), number)
