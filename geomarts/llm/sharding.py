"""A uniform shuffle into shards whose row counts differ by one at most.

Dealing rows to shards at random would give uneven shards.  Instead the
counts are drawn first: of a uniformly shuffled table cut into shards, how
many rows of each input partition lie in each shard follows a multivariate
hypergeometric law.  Drawing that matrix fixes every shard's size exactly.
Each partition then deals its rows in random order by its row of the matrix,
the rows are exchanged, and every shard is put in random order.  Together this
is a uniform shuffle, with one exchange.

The matrix has one number per partition and shard, and nothing else passes
through the driver.  The input is stored first with each row's place in its
partition, so a repeated task deals the same rows to the same shards.

Defined results: null or empty values in any column are ordinary rows;
repeated rows are dealt one by one; an empty table gives an empty result; the
new columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.plans.workspace import materialize

#: Rows of a shard that are put in order by one task, about.
ROWS_PER_TASK = 20_000

#: Bytes of text and binary columns that are put in order by one task, about.
BYTES_PER_TASK = 64_000_000


def draw_matrix(sizes: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Rows of each partition that go to each shard; shard sizes differ by one at most.

    Every row first picks a shard by itself, which makes the sizes uneven by
    about their square root.  Rows chosen at random leave the overfull shards
    for the free places of the others, in random order.  No row is treated
    unlike another, so all even dealings are equally likely, and the counts
    follow the hypergeometric law at any size.
    """
    total = int(sum(sizes))
    want = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    counts = rng.multinomial(np.array(sizes, np.int64), np.full(shards, 1 / shards))
    leaving = [np.zeros(0, np.int64)]
    for s in range(shards):
        ends = np.cumsum(counts[:, s])
        surplus = int(ends[-1] - want[s]) if len(ends) else 0
        if surplus > 0:
            leaving.append(np.searchsorted(ends, rng.choice(int(ends[-1]), surplus, replace=False), side="right"))
            np.subtract.at(counts[:, s], leaving[-1], 1)
    places = np.repeat(np.arange(shards), want - counts.sum(axis=0))
    np.add.at(counts, (rng.permutation(np.concatenate(leaving)), places), 1)
    return counts


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, from 0, without gaps)."""
    names = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    texts = [F.octet_length(f"`{n}`") for n, t in rows.dtypes if t in ("string", "binary")]
    length = sum((F.coalesce(n, F.lit(0)) for n in texts), F.lit(0).cast("long"))
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    stored = materialize(rows.select(F.struct(*names).alias("r"), F.spark_partition_id().alias("part"), place.alias("place"), length.alias("length")), "shard_input")
    found = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("length")).collect()
    sizes = {r["part"]: r["n"] for r in found}
    parts = sorted(sizes)
    matrix = draw_matrix([sizes[p] for p in parts], shards, np.random.default_rng([seed, 0]))
    deals = {p: matrix[i] for i, p in enumerate(parts)}

    @F.pandas_udf("int")
    def deal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        dealing, order = -1, np.zeros(0, np.int32)
        for part, place in batches:
            part, place = part.to_numpy(), place.to_numpy()
            shard = np.zeros(len(part), np.int32)
            for p in np.unique(part).tolist():
                if p != dealing:
                    dealing, order = p, np.repeat(np.arange(shards, dtype=np.int32), deals[p])
                    np.random.default_rng([seed, 1, p]).shuffle(order)
                shard[part == p] = order[place[part == p]]
            yield pd.Series(shard)

    # Random numbers order a shard; their remainder splits it into groups that one task can sort.
    groups = 1 + max(sum(sizes.values()) // ROWS_PER_TASK, sum(r["length"] for r in found) // BYTES_PER_TASK) // shards
    dealt = stored.withColumn("shard", deal("part", "place")).withColumn("key", F.xxhash64("part", "place", F.lit(seed)))
    dealt = dealt.withColumn("g", F.pmod("key", F.lit(groups)))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("g").rowsBetween(Window.unboundedPreceding, -1))
    counts = dealt.groupBy("shard", "g").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.select("shard", "g", F.coalesce(before, F.lit(0)).alias("before")), "shard_offsets")
    order = Window.partitionBy("shard", "g").orderBy("key", "part", "place")
    slots = dealt.withColumn("i", F.row_number().over(order) - 1).join(counts, ["shard", "g"])
    return slots.select("r.*", "shard", (F.col("i") + F.col("before")).alias("slot"))
