"""Near-duplicate documents by SimHash and ball hashing.

A document's fingerprint has one bit for each bit of a 64-bit hash: set if more
than half of the document's shingles have it set.  Similar texts differ in few
bits.  To find fingerprints that differ in at most three, every fingerprint is
sent to all variants within half that distance, where two similar ones meet:

* Two that differ in one or two bits share a variant with at most one flipped
  bit each.  All that share such a variant are that close, so they are linked
  with the least of them, without comparing pairs.
* Half of three is no whole number of bits.  Here a third of the bits is left
  out in turn.  In one of the three turns at least one differing bit is gone, and the
  remaining two are met by single flips again.  What meets may differ more in
  the bits left out, so these pairs are compared.  Only variants are looked at
  where fingerprints of several groups meet, which after the first step are few.

Equal fingerprints count as one throughout, so large groups of copies cost no
more than a single document.

Defined results: words are what ASCII white space separates, with A-Z
lower-cased; a text of fewer words than a shingle is one shingle; a null or
wordless text has the fingerprint zero, linked like any other; rows that repeat
an id are documents of their own; a row without an id joins the group of its
fingerprint; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.operators.graph import connected_components, undirected_edges
from geomarts.operators.skew import grid_join
from geomarts.plans.workspace import materialize

SHINGLE = 3
SEED = 42
DISTANCE = 3

#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 16

#: Fingerprints whose variants are made in one task, about: few enough to be combined in memory.
ROWS_PER_TASK = 5_000

_BLOCKS = (range(0, 21), range(21, 42), range(42, 64))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of UTF-8 text as an unsigned number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts, ends[size - 1 :].tolist(), strict=True)), ">u8", len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), AT_ONCE):
        ones += np.unpackbits(hashes[i : i + AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs``: ``id, fp`` (the fingerprint as a signed 64-bit number)."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fp"])

    return texts.mapInArrow(hashed, T.StructType([texts.schema["id"], T.StructField("fp", T.LongType())]))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _masked(bits: Column, left_out: range = range(0)) -> Column:
    """``bits`` with those of ``left_out`` cleared."""
    return bits.bitwiseAND(F.lit(_signed(sum(1 << i for i in range(64) if i not in left_out))))


def _variants(bits: Column, left_out: range = range(0)) -> Column:
    """``bits`` without those of ``left_out``, and the same with each other bit flipped."""
    flips = [0, *(1 << i for i in range(64) if i not in left_out)]
    return F.array(*[_masked(bits, left_out).bitwiseXOR(F.lit(_signed(flip))) for flip in flips])


def _in_turns(values: Callable[[range], Column]) -> Column:
    """``turn, value`` for each third of the bits left out."""
    return F.inline(F.array(*[F.struct(F.lit(i).alias("turn"), values(b).alias("value")) for i, b in enumerate(_BLOCKS)]))


def _spread(prints: DataFrame) -> DataFrame:
    """Stored fingerprints dealt to many tasks: their table is small, but not that of their variants."""
    return prints.repartition(1 + prints.count() // ROWS_PER_TASK, "fp")


def _close_links(groups: DataFrame) -> DataFrame:
    """Links ``x, y`` between the components of fingerprints; they connect all that differ in at most two bits."""
    met = _spread(groups).select("component", F.explode(_variants(F.col("fp"))).alias("v"))
    # At most 65 distinct fingerprints are within one bit of a variant.
    return met.select(F.col("component").alias("x"), F.min("component").over(Window.partitionBy("v")).alias("y")).where("x != y").distinct()


def _senders(mixed: DataFrame, groups: DataFrame) -> DataFrame:
    """Who sent the variants ``mixed`` (``turn, v``): ``turn, v, fp, component``."""
    # Flipping is its own inverse: who sent a variant is found among the variants of that variant.
    senders = F.element_at(F.array(*[_variants(F.col("v"), b) for b in _BLOCKS]), F.col("turn") + 1)
    sent = mixed.select("turn", "v", F.explode(senders).alias("value"))
    plain = groups.select("fp", "component", _in_turns(lambda b: _masked(F.col("fp"), b)))
    # Spark estimates both sides before they are exploded, and would broadcast many times what it expects.
    return sent.hint("merge").join(plain.hint("merge"), ["turn", "value"]).drop("value")


def _far_links(groups: DataFrame) -> DataFrame:
    """Links ``x, y`` between components whose fingerprints (``fp, component``) differ in three bits."""
    met = _spread(groups).select("component", _in_turns(lambda b: _variants(F.col("fp"), b))).select("component", "turn", F.explode("value").alias("v"))
    spread = met.groupBy("turn", "v").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = materialize(spread.where("least != most").select("turn", "v"), "mixed_variants")
    members = materialize(_senders(mixed, groups), "variant_members")
    others = members.select("turn", "v", F.col("fp").alias("other"), F.col("component").alias("other_component"))
    pairs = grid_join(members, others, ["turn", "v"], ["fp"], ["other"])
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= DISTANCE
    return pairs.where((F.col("component") < F.col("other_component")) & close).select(F.col("component").alias("x"), F.col("other_component").alias("y")).distinct()


def _relabelled(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` with the components that ``links`` connect made one."""
    labels = connected_components(undirected_edges(materialize(links, "simhash_links"), "x", "y"))
    labels = materialize(labels.toDF("component", "joined"), "simhash_labels")
    return materialize(groups.join(labels, "component", "left").select("fp", F.coalesce("joined", "component").alias("component")), "simhash_groups")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs``: ``id, fp, component_id``.

    Documents are linked when their fingerprints differ in three bits or fewer;
    ``component_id`` is the least id that links lead to.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    # Numbers name the components: they take fewer bytes than fingerprints where very many are shuffled.
    prints = rows.groupBy("fp").agg(F.min("id").alias("least")).withColumn("component", F.monotonically_increasing_id())
    prints = materialize(prints, "distinct_fingerprints")
    groups = prints.select("fp", "component")
    groups = _relabelled(groups, _close_links(groups))
    groups = _relabelled(groups, _far_links(groups))
    ids = groups.join(prints.select("fp", "least"), "fp").groupBy("component").agg(F.min("least").alias("component_id"))
    ids = materialize(groups.join(ids, "component").select("fp", "component_id"), "simhash_components")
    return rows.join(ids, "fp").select("id", "fp", "component_id")


def hexadecimal(fp: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
