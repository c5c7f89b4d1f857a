"""Drawing documents whose words are distributed like those of a target.

Every run of up to ``n`` words is a feature and falls into one of a fixed
number of buckets.  A bucket's gain is the logarithm of how much more common it
is in the target than in the documents, and a document's weight is the sum of
its features' gains.  Adding independent Gumbel noise to the weights and taking
the highest scores draws without replacement, in proportion to importance.

Inside a batch every distinct n-gram is interned once in an open-addressed
table: its hash says where to look, and its bytes decide.  A slot holds the
n-gram's bucket and how often it occurs, and each occurrence keeps the number of
its slot, through which gains are gathered.

Only bucket totals, a fixed number, pass through the driver.  Ranks are global:
rows are ordered by ranges of the score, numbered inside each, and shifted by
the sizes of the ranges before.

Defined results: a null or wordless text has no features and weight 0; repeated
rows are documents of their own; a row without an id has a score like any other;
an empty table, or an empty target, gives a result without error; other columns
are never read.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.words import chunks
from geomarts.plans.workspace import materialize

N = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # ASCII letters and digits, and all other characters


class GramTable:
    """Distinct n-grams of one batch, in an open-addressed table.

    ``slot`` has the slot of every occurrence; by slot, ``bucket`` and ``count``
    describe its n-gram.  Different n-grams with the same hash get slots of
    their own.
    """

    def __init__(self, grams: list[bytes], buckets: int, digest=xxhash.xxh64_intdigest):
        size = 1 << max(2 * len(grams), 2).bit_length()
        owner = np.full(size, -1, np.int64)  # an occurrence of the slot's n-gram
        keys = np.fromiter(map(digest, grams), np.uint64, len(grams))
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        seeking = np.arange(len(grams))
        while len(seeking):
            at = self.slot[seeking]
            free = owner[at] < 0
            owner[at[free]] = seeking[free]  # of several that want a free slot, one gets it
            held = owner[at]
            same = keys[held] == keys[seeking]
            likely = np.flatnonzero(same & (held != seeking))
            equal = map(operator.eq, map(grams.__getitem__, held[likely].tolist()), map(grams.__getitem__, seeking[likely].tolist()))
            same[likely] = np.fromiter(equal, bool, len(likely))
            seeking = seeking[~same]
            self.slot[seeking] = (self.slot[seeking] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket, self.count = np.zeros(size, np.int64), np.bincount(self.slot, minlength=size)
        self.bucket[used] = [crc32(grams[i]) % buckets for i in owner[used].tolist()]


def grams_of(text: bytes | None, n: int = N) -> tuple[list[bytes], int]:
    """All runs of 1 to ``n`` words of UTF-8 text, repeats included, and the number of words."""
    words = _WORD.findall((text or b"").lower())
    grams = list(words)
    for k in range(2, n + 1):
        grams += map(b" ".join, zip(*(words[i:] for i in range(k)), strict=False))
    return grams, len(words)


def _tables(texts: pa.Array, n: int, buckets: int) -> Iterator[tuple[GramTable, np.ndarray, np.ndarray]]:
    """For some texts at a time: their table, and each text's number of features and of words."""
    for part in chunks((t.as_py() or b"" for t in texts)):
        found = [grams_of(t, n) for t in part]
        yield GramTable([g for grams, _ in found for g in grams], buckets), np.array([len(g) for g, _ in found]), np.array([w for _, w in found])


def bucket_totals(texts: DataFrame, text_col: str = "text", n: int = N, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for table, _, _ in _tables(batch["text"], n, buckets):
                total += np.bincount(table.bucket, table.count, minlength=buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col(f"`{text_col}`").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, one feature added to each."""
    s, t = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel(key: str | Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise that depends on ``key`` and ``seed`` alone."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("long")


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", n: int = N) -> DataFrame:
    """One row per row of ``docs``: ``id, n_words, n_features, weight``."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    schema = T.StructType([texts.schema["id"], *[T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for table, features, words in _tables(batch["text"], n, len(gains)):
                sums = np.append(0, np.cumsum(gains[table.bucket][table.slot]))
                ends = np.cumsum(features)
                columns = [words, features, sums[ends] - sums[ends - features]]
                ids = batch["id"].slice(first, len(features))
                first += len(features)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], schema.fieldNames())

    return texts.mapInArrow(weighed, schema)


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` with ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn; they are ranked from 1 by score, ties by the lower id.  The
    others have no rank.
    """
    rows = weighed.withColumn("score", F.col("weight") + gumbel("id", seed)).withColumn("open", F.col("n_words") >= min_words)
    rows = materialize(rows, "scores")
    total, able = rows.agg(F.count(F.lit(1)), F.count_if("open")).first()
    order = [F.desc("open"), F.desc("score"), F.asc_nulls_last("id")]
    parts = 1 + math.isqrt(total) // 16  # so neither their number nor their size grows as fast as the table
    rows = materialize(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "score_ranges")
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # a row per range
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = rows.withColumn("i", F.row_number().over(Window.partitionBy("part").orderBy(*order)))
    rank = F.col("i") + F.col("before")
    ranked = numbered.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    return ranked.select(*weighed.columns, "score", F.when(rank <= percent * able // 100, rank).alias("rank"))
