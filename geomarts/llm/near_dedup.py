"""Near-duplicate documents by circulant MinHash.

A document's set holds its distinct runs of ``shingle`` words.  MinHash needs
many random permutations of all possible shingles; here two are enough.  The
first scatters the shingles, the second is shifted round by one place for each
signature coordinate, so coordinate ``k`` of all shingles is one slice of the
same table.  Coordinates are banded, and documents that agree in a band are
candidates.  Every link is confirmed on the full sets.

Documents with equal sets are one candidate.  In each band the others are
compared with the least id first; most groups are then connected.  Bands that
still hold documents of several components are compared again with a member of
the band's largest component, as long as that finds links in number.  What
documents of those bands are then still in different components meet by their
rarest shingles: similar sets must share one of the first few in any common
order, so none is missed, while texts that merely share a frequent passage do
not meet.  So a large group of copies costs comparisons in proportion to its
size, and no candidate link between two components stays unchecked.

With 40 bands of 6 coordinates, a pair at 80 % similarity shares no band with
a probability of about 5 in a million.  A corpus of many billions of documents
wants more coordinates a band, to keep chance candidates few.

Defined results: words are what ASCII white space separates, with A-Z
lower-cased; a text of fewer words than a shingle is one shingle; a null or
wordless text has an empty set and no links; rows that repeat an id are one
document with several texts; a row without an id has no links; other columns
are never read.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.words import kept
from geomarts.operators.graph import connected_components, undirected_edges
from geomarts.plans.workspace import materialize

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 40, 6
POSITIONS = 1 << 20

#: Shingles whose table slices are compared at once; so many fit a processor's cache.
AT_ONCE = 256

#: Shingles whose frequency orders them; any order is right, rare ones first saves comparisons.
FREQUENT = 100_000


def shingles(text: bytes | None, size: int) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``size`` words of UTF-8 text."""
    words = (text or b"").lower().split()
    if len(words) <= size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size)), strict=False))


def hashed(text: bytes | None, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles, in order.

    Each word is hashed once; a shingle's hash mixes those of its words.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(words) - size + 1
    out = of_word[:n].copy()
    for i in range(1, size):
        out = _mixed(out) + of_word[i : i + n]
    out = _mixed(out)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class CirculantSketch:
    """Signatures of ``bands * rows`` coordinates from two permutations."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.scatter = rng.permutation(POSITIONS).astype(np.int32)
        ranks = rng.permutation(POSITIONS).astype(np.int32)
        table = np.concatenate((ranks, ranks[: bands * rows - 1]))
        self.slices = np.lib.stride_tricks.sliding_window_view(table, bands * rows)
        self.mix = rng.integers(1 << 62, size=(bands, rows + 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Least rank of a non-empty set under every shift."""
        at = self.scatter[hashes & np.uint64(POSITIONS - 1)]
        least = self.slices[at[:AT_ONCE]].min(axis=0)
        for i in range(AT_ONCE, len(at), AT_ONCE):
            np.minimum(least, self.slices[at[i : i + AT_ONCE]].min(axis=0), out=least)
        return least

    def keys(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit number for each band's coordinates."""
        parts = signature.reshape(self.bands, self.rows).astype(np.uint64) + np.uint64(1)
        key = (parts * self.mix[:, 1:]).sum(axis=1, dtype=np.uint64) ^ self.mix[:, 0]
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return (key ^ (key >> np.uint64(29))).view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs``: ``id, n`` (set size)``, set`` (the set's fingerprint)``, keys`` (by band)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    new = [("n", T.LongType()), ("set", T.BinaryType()), ("keys", T.ArrayType(T.LongType()))]
    schema = T.StructType([texts.schema["id"], *[T.StructField(n, t) for n, t in new]])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = kept(CirculantSketch, bands, rows)
        for batch in batches:
            sizes, sets, keys = [], [], []
            for text in batch["text"]:
                found = hashed(text.as_py(), shingle)
                sizes.append(len(found))
                sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(of.keys(of.signature(found)) if len(found) else None)
            columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set", "keys"])

    return texts.mapInArrow(sketch, schema)


def _confirm(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``x, y``) whose full sets are similar enough, stored."""
    both = pairs.join(texts.toDF("x", "tx"), "x").join(texts.toDF("y", "ty"), "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, b = None, set()  # rows of one y follow each other
        for batch in batches:
            keep = []
            for tx, ty in zip(batch["tx"], batch["ty"], strict=True):
                a, ty = shingles(tx.as_py(), shingle), ty.as_py()
                if ty != last:
                    last, b = ty, shingles(ty, shingle)
                same = len(a & b)
                keep.append(same > 0 and 100 * same >= percent * (len(a) + len(b) - same))
            yield pa.RecordBatch.from_arrays([batch["x"], batch["y"]], ["x", "y"]).filter(pa.array(keep, pa.bool_()))

    return materialize(both.select("x", "y", "tx", "ty").mapInArrow(compare, both.select("x", "y").schema), "near_links")


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``x > y`` of the columns ``id`` and ``other`` that may be linked.

    The sets, of ``n`` and ``other_n`` shingles, can only share what follows
    the places ``at`` and ``other_at`` where they first meet.
    """
    most = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    rows = rows.where(((100 + percent) * most >= percent * (F.col("n") + F.col("other_n"))) & (F.col("id") != F.col("other")))
    return rows.select(F.greatest("id", "other").alias("x"), F.least("id", "other").alias("y")).distinct()


def _mixed_bands(members: DataFrame, labels: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Members, with their component, of the bands that hold several components.

    ``largest`` is the band's largest component.  The second table has, for
    those outside it, one of its members to compare with (by ``seed``).
    """
    found = members.join(labels, members["id"] == labels["user_id"], "left")
    found = found.select("key", "id", "n", "at", F.coalesce("component", "id").alias("component"))
    one = F.min(F.struct(F.xxhash64("id", F.lit(seed)).alias("h"), "id", "n", "at"))
    sizes = found.groupBy("key", "component").agg(F.count(F.lit(1)).alias("m"), one.alias("one"))
    bands = sizes.groupBy("key").agg(F.max(F.struct("m", "component", "one")).alias("l"), F.count(F.lit(1)).alias("c"))
    other = [F.col("l.one.id").alias("other"), F.col("l.one.n").alias("other_n"), F.col("l.one.at").alias("other_at")]
    bands = bands.where("c > 1").select("key", F.col("l.component").alias("largest"), *other)
    mixed = materialize(found.join(materialize(bands, "mixed_bands"), "key"), "mixed_members")
    return mixed.drop("other", "other_n", "other_at"), mixed.where(F.col("component") != F.col("largest"))


def _rare_shingles(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``at, key, id, n``: of each text as many of its rarest shingles as a similar text can't all lack."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed(t.as_py(), shingle).view(np.int64) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64()))], ["id", "s"])

    schema = T.StructType([texts.schema["id"], T.StructField("s", T.ArrayType(T.LongType()))])
    found = materialize(texts.mapInArrow(sets, schema), "shingle_sets")
    counts = found.select(F.explode("s").alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("c")).where("c > 2")
    frequent = {r["h"]: r["c"] for r in counts.orderBy(F.desc("c"), "h").limit(FREQUENT).collect()}

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for s in (s.values.to_pylist() for s in batch["s"]):  # one text at a time: hashes are large as Python numbers
                s.sort(key=lambda h: (frequent.get(h, 0), h))
                out.append(np.array(s[: len(s) + (-percent * len(s) // 100) + 1], np.int64))  # the second term rounds the overlap up
            n = pa.array([len(s) for s in batch["s"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], n, pa.array(out, pa.list_(pa.int64()))], ["id", "n", "s"])

    schema = T.StructType([schema["id"], T.StructField("n", T.LongType()), schema["s"]])
    return materialize(found.mapInArrow(rarest, schema).select(F.posexplode("s").alias("at", "key"), "id", "n"), "rare_shingles")


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id, kept``.

    Documents are linked when their sets share ``percent`` of their union.
    ``component_id`` is the least id that links lead to; that document is kept.
    """
    rows = materialize(sketches(docs, id_col, text_col, shingle), "sketches")
    full = rows.where((F.col("n") > 0) & F.col("id").isNotNull())
    sets = full.groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    sets = materialize(sets, "distinct_sets")
    copies = full.select("set", F.col("id").alias("x")).join(sets.select("set", F.col("id").alias("y")), "set")
    links = copies.where(F.col("x") != F.col("y")).select("x", "y")

    keys = sets.select("id", "n", F.lit(0).alias("at"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("m"), F.min(F.struct("id", "n", "at")).alias("c")).where("m > 1")
    shared = materialize(shared.select("key", F.col("c.id").alias("other"), F.col("c.n").alias("other_n"), F.col("c.at").alias("other_at")), "shared_bands")
    members = materialize(keys.join(shared, "key"), "band_members")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = materialize(texts.join(materialize(members.select("id").distinct(), "candidates"), "id", "left_semi"), "candidate_texts")

    tested = materialize(_pairs(members, percent), "near_pairs")
    links = links.unionByName(_confirm(tested, texts, shingle, percent))
    members = members.select("key", "id", "n", "at")

    def untested(rows: DataFrame) -> DataFrame:
        return materialize(_pairs(rows, percent).join(tested, ["x", "y"], "left_anti"), "near_pairs")

    for seed in itertools.count():
        labels = materialize(connected_components(undirected_edges(links, "x", "y")), "near_labels")
        mixed, outside = _mixed_bands(members, labels, seed)
        pairs = untested(outside)
        found = _confirm(pairs, texts, shingle, percent)
        tested, links = tested.unionByName(pairs), links.unionByName(found)
        if 10 * found.count() <= pairs.count():
            break
    rare = _rare_shingles(texts.join(mixed.select("id").distinct(), "id", "left_semi"), shingle, percent)
    mixed, outside = _mixed_bands(rare, labels, seed)
    others = mixed.drop("largest").toDF("key", "other", "other_n", "other_at", "other_component")
    rest = outside.drop("other", "other_n", "other_at").join(others, "key")
    in_largest = F.col("other_component") == F.col("largest")
    rest = rest.where((F.col("component") != F.col("other_component")) & (in_largest | (F.col("id") > F.col("other"))))
    more = _confirm(untested(rest), texts, shingle, percent)
    if not (found.isEmpty() and more.isEmpty()):
        labels = materialize(connected_components(undirected_edges(links.unionByName(more), "x", "y")), "near_labels")
    out = rows.join(labels, rows["id"] == labels["user_id"], "left")
    component = F.coalesce("component", "id")
    return out.select("id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """``docs``, all columns, with one document of each linked group."""
    groups = near_groups(docs, id_col, text_col, shingle, percent)
    gone = materialize(groups.where(~F.col("kept")).select(F.col("id").alias(id_col)).distinct(), "near_copies")
    return docs.join(gone, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
