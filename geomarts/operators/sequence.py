"""Previous rows and positions along long ordered trails, split into bounded chunks.

A plain ``lag`` over ``Window.partitionBy(user)`` sends every row of a user
to one task.  One busy account can hold a large share of all rows, so that
task would carry a large share of the job.  Here each user's trail is cut into
chunks that are contiguous in the trail order (for messages: one day and one
range of 2^20 message ids).  ``lag`` runs inside each chunk; only the last row
of every chunk then takes part in a second, much smaller window over the
user's chunks, which supplies the previous row for each chunk's first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one message-id range inside a chunk (a power of two).
CHUNK_ID_BITS = 20


# Chunk value standing in for NULL message ids: below every real chunk, as
# NULL ids sort first in the trail order.
NULL_CHUNK = -(2**63)


def message_chunks(date: str = "date", message_id: str = "message_id", bits: int = CHUNK_ID_BITS) -> list[Column]:
    """Chunk keys for trails ordered by ``(date, message_id, ...)``.

    The day, then the message id shifted right by ``bits`` (a floor division,
    so it never decreases along the order).  NULL ids form their own chunk,
    which sorts first in its day as NULL ids do.  Both keys are non-null.
    """
    return [F.col(date), F.coalesce(F.shiftright(F.col(message_id), bits), F.lit(NULL_CHUNK))]


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    chunks: Sequence[Column],
    prefix: str = "prev_",
) -> DataFrame:
    """Attach ``prev_<c>`` for every ``c`` in ``carry``: the value on the row
    just before in ``order`` among rows with the same ``key``; NULL on the
    first row of each key.

    ``order`` names columns compared ascending with NULLs first.  ``chunks``
    must be non-null and never decrease along ``order`` within a key.  Rows
    that tie on the whole order may come in any order relative to each
    other, so ``carry`` should be determined by the order columns.

    The rows are shuffled once, by key and chunk, for a ``lag`` inside each
    chunk.  The last row of every chunk comes from a ``max_by`` aggregation
    (combined map-side); a small window over those rows, one per chunk,
    gives each chunk the tail of the chunk before it, which an equi-join on
    the same keys hands to the chunk's first row.
    """
    key = list(key)
    chunk_names = [f"_chunk{i}" for i in range(len(chunks))]
    sort = [F.col(c).asc_nulls_first() for c in order]
    d = df.withColumns(dict(zip(chunk_names, chunks)))
    w_in = Window.partitionBy(*key, *chunk_names).orderBy(*sort)
    inner = d.withColumns(
        {"_pos": F.row_number().over(w_in), **{"_lag_" + c: F.lag(F.col(c)).over(w_in) for c in carry}}
    )
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    tails = d.groupBy(*key, *chunk_names).agg(last.alias("_last"))
    w_chunk = Window.partitionBy(*key).orderBy(*chunk_names)
    before = tails.select(
        *key, *chunk_names, *[F.lag(F.col("_last")[c]).over(w_chunk).alias("_tail_" + c) for c in carry]
    )
    joined = inner.join(before, [*key, *chunk_names], "left")
    first = F.col("_pos") == 1
    prev = {prefix + c: F.when(first, F.col("_tail_" + c)).otherwise(F.col("_lag_" + c)) for c in carry}
    return joined.withColumns(prev).select(*df.columns, *prev)


def with_position(df: DataFrame, key: Sequence[str], order: Sequence[str], chunks: Sequence[Column], name: str) -> DataFrame:
    """Attach the 1-based position of every row in ``order`` among rows with the same ``key``.

    ``chunks`` are as in ``with_previous``: rows are numbered inside their
    chunk, and the sizes of the key's earlier chunks are added.  ``df`` is
    read twice, so it should be a stored table.
    """
    chunk_names = [f"_chunk{i}" for i in range(len(chunks))]
    d = df.withColumns(dict(zip(chunk_names, chunks)))
    inside = Window.partitionBy(*key, *chunk_names).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    earlier = Window.partitionBy(*key).orderBy(*chunk_names).rowsBetween(Window.unboundedPreceding, -1)
    sizes = d.groupBy(*key, *chunk_names).agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select(*key, *chunk_names, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = d.withColumn("_pos", F.row_number().over(inside)).join(before, [*key, *chunk_names])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_pos")).alias(name))
