"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized and only those longer than a sequence are cut.
Lengths are small integers, so the whole packing problem is its histogram:
how many pieces there are of each length.  The plan is made on those counts,
at most one per length, whatever the number of documents:

* Pieces above a third of the capacity are matched greedily, the longest
  first with the longest partner that fits; no sequence takes more than two.
* Shorter pieces then go, longest first, into the smallest gap that fits.

A plan line says: pieces number a to b of this length go to these sequences at
this offset.  Every piece is numbered within its length and follows its line.
Numbering moves only keys and lengths; token ids are joined once, at the end,
by a key of their own, so a length that many pieces share is no hot key.

Defined results: a null or empty text is one piece with the end token alone;
repeated rows are pieces of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.words import WordValues, chunks, kept
from geomarts.plans.workspace import materialize

CAPACITY = 1024

#: Pieces of one length that are numbered in one task, about.
ROWS_PER_TASK = 200_000

WORDS_AT_ONCE = 200

_BREAK = re.compile(r"(?<=\S)(?= )")

_WHITE_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace()]


def _split(text: str) -> list[str]:
    """``text`` cut before every space that follows no white space."""
    if "\0" in text or any(c in text and c + " " in text for c in _WHITE_SPACE):
        return _BREAK.split(text)
    return text.replace(" ", "\0 ").split("\0")


class TextIds:
    """Token ids of whole texts from a byte-level BPE file of ``tokenizers``.

    Such a tokenizer never joins a space to the word before it, so texts are
    cut at single spaces, and each word with its space is looked up.  Without
    ``special``, strings of special tokens inside texts are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.tokenizer.model._resize_cache(0)  # every word is encoded once and kept here
        self.words = WordValues(self._encode)
        space = self.tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space
        self.marks = {m: np.array(self.tokenizer.encode(m, add_special_tokens=False).ids, "<u4").tobytes() for m in ".,"}
        self.opens[[i for token, i in vocabulary.items() if token.startswith(space)]] = True

    def _encode(self, words: list[str]) -> list[bytes]:
        """Token ids of each word.

        A full stop or comma after a letter is a token of its own, so such
        words share the ids of the word without it.
        """
        known = self.words.known
        stems = {w: w[:-1] for w in words if len(w) > 2 and w[-1] in self.marks and w[-2].isalpha()}
        found = self._encode_each({w for w in words if w not in stems} | {w for w in stems.values() if w not in known})
        for w, stem in stems.items():
            found[w] = (found.get(stem) or known[stem]) + self.marks[w[-1]]
        return [found[w] for w in words]

    def _encode_each(self, words: set[str]) -> dict[str, bytes]:
        """Words with one space, in front, are encoded many at once: a space opens each one's first token."""
        found: dict[str, bytes] = {}
        joined = [w for w in words if len(w) > 1 and w[0] == " " and " " not in w[1:]]
        groups = [joined[i : i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)]
        for group, x in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(x.ids, "<u4")
            data, ends = ids.tobytes(), [*(4 * np.flatnonzero(self.opens[ids])).tolist(), 4 * len(ids)]
            found.update(zip(group, (data[a:b] for a, b in pairwise(ends)), strict=True))
        rest = [w for w in words if w not in found]
        for w, x in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            found[w] = np.array(x.ids, "<u4").tobytes()
        return found

    def of(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        return [b"".join(ids) for ids in self.words.of([_split(text) for text in texts])]


def cut_documents(
    docs: DataFrame, tokenizer: str, end_id: int, keep: Sequence[str] = ("doc_id",), text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``docs`` and cut what is longer than ``capacity``.

    Returns one row per piece: the columns ``keep``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit) and ``piece_key`` (different on every row).  ``end_id`` follows every document.  Of a
    longer document the first piece may be shorter than ``capacity``.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    new = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([rows.schema["row"], *[T.StructField(n, t) for n, t in new]])
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = kept(TextIds, tokenizer)
        for batch in batches:
            first = 0
            for texts in chunks(x.as_py() for x in batch["text"]):
                at, piece, start, data = [], [], [], []
                for i, ids in enumerate(of.of(texts), first):
                    ids += end
                    stop = (len(ids) // 4 - 1) % capacity + 1
                    for k, b in enumerate(range(stop, len(ids) // 4 + 1, capacity)):
                        a = b - (capacity if k else stop)
                        at.append(i)
                        piece.append(k)
                        start.append(a)
                        data.append(ids[4 * a : 4 * b])
                first += len(texts)
                length = [len(x) // 4 for x in data]
                columns = [
                    batch["row"].take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(data, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "piece", "start", "length", "ids"])

    return rows.mapInArrow(cut, schema).select("row.*", "piece", "start", "length", "ids", F.monotonically_increasing_id().alias("piece_key"))


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go.

    ``counts`` has the number of pieces by length.  Returns lines ``(length,
    first, n, sequence, offset)``: pieces ``first`` to ``first + n - 1`` of
    that length start at ``offset`` of sequences ``sequence`` onwards.
    """
    left, used = Counter(counts), Counter()
    lines: list[tuple[int, int, int, int, int]] = []
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: sequences (first, n)
    opened = 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        lines.append((length, used[length], n, sequence, offset))
        used[length] += n
        left[length] -= n

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((b for b in large if a + b <= capacity and left[b] > (a == b)), 0)
            n = left[a] // 2 if a == b else min(left[a], left[b]) if b else left[a]
            place(a, n, opened, 0)
            if b:
                place(b, n, opened, a)
            gaps[capacity - a - b].append((opened, n))
            opened += n
    for s in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[s]:
            gap = min((g for g, open_ in gaps.items() if g >= s and open_), default=0)
            if not gap:
                n = -(-left[s] // (capacity // s))
                gaps[capacity].append((opened, n))
                opened += n
                continue
            first, n = gaps[gap].pop()
            each = min(gap // s, left[s])  # the fullest sequence stays the best fit until it is full
            m = min(n, left[s] // each)
            for i in range(each):
                place(s, m, first, capacity - gap + i * s)
            gaps[gap - each * s].append((first, m))
            if n > m:
                gaps[gap].append((first + m, n - m))
    return lines


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in place of ``piece_key``.

    ``pieces`` is a stored table with columns ``length`` and ``piece_key``.
    Sequences are filled without gaps from offset 0.
    """
    spark, names = pieces.sparkSession, [c for c in pieces.columns if c != "piece_key"]
    tasks = 1 + pieces.count() // ROWS_PER_TASK
    rows = pieces.select("piece_key", F.col("length").alias("l"), F.pmod(F.xxhash64("piece_key"), F.lit(tasks)).alias("b"))
    counts = materialize(rows.groupBy("l", "b").agg(F.count(F.lit(1)).alias("n")), "length_counts")
    by_length = {r["l"]: r["n"] for r in counts.groupBy("l").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("l").orderBy("b").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("l", "b", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("l", "b").orderBy("piece_key")) - 1
    rows = rows.withColumn("i", number).join(before, ["l", "b"]).withColumn("i", F.col("i") + F.col("before"))
    plan = spark.createDataFrame(plan_sequences(by_length, capacity), "pl long, first long, n long, sequence long, at long")
    here = (F.col("l") == F.col("pl")) & (F.col("i") >= F.col("first")) & (F.col("i") < F.col("first") + F.col("n"))
    placed = rows.join(F.broadcast(plan), here)  # the plan's size depends on the capacity alone
    placed = placed.select("piece_key", (F.col("sequence") + F.col("i") - F.col("first")).alias("sequence_id"), F.col("at").alias("offset"))
    return pieces.join(materialize(placed, "piece_places"), "piece_key").select(*[F.col(f"`{c}`") for c in names], "sequence_id", "offset")
