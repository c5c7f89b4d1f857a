"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, each in its own places.  A text's tokens
fall into groups: the shortest runs of tokens that start and end together on
both sides.  Inside a batch, an as-of join keyed by document finds for every
token start the token of the other side that covers it.  Both directions
together give all overlaps, and where a token and its cover start together, a
new group begins.

Tokens are linked when they share a group.  How many documents link a pair of
ids tells how well the ids correspond.  These counts are summed over each
document's links again: the most frequent pairs, a fixed number of them, are
sent to all tasks, and the rest, none of which is frequent, are joined.

Defined results: a null or empty text, and a text that a tokenizer doesn't give
back byte for byte, has no tokens; repeated rows count as documents of their
own; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.packing import TextIds
from geomarts.llm.words import chunks, kept
from geomarts.plans.workspace import materialize

#: Pairs of ids whose counts every task holds.
FREQUENT = 200_000

#: Characters of text aligned at once.
CHUNK_CHARS = 500_000


class ByteTokens:
    """Tokens of a byte-level BPE file of ``tokenizers``; texts get a space in front."""

    def __init__(self, path: str):
        self.ids = TextIds(path, special=False)
        tokenizer = self.ids.tokenizer
        # A vocabulary writes printable bytes as themselves and the others, in order, from code point 256 on.
        shown = [b for b in range(33, 256) if chr(b).isprintable()]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(byte_of[c] for c in token)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, "<u4").astype(np.int64) for ids in self.ids.of([" " + t for t in texts])]


class PieceTokens:
    """Tokens of a ``sentencepiece`` model, which puts a space in front itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = ((i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size()))
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(list(texts), num_threads=1)]


class Tokens:
    """The tokens of some texts of one side, one after the other."""

    def __init__(self, ids: list[np.ndarray], lengths: np.ndarray):
        self.id = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        self.doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
        length = lengths[self.id]
        self.start = np.cumsum(length) - length  # among the bytes of all texts

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"doc": self.doc, "start": self.start, "at": np.arange(len(self.id))})


def covers(a: Tokens, b: Tokens) -> np.ndarray:
    """For every token of ``a``, the token of ``b`` in the same document that covers its first byte."""
    return pd.merge_asof(a.frame()[["doc", "start"]], b.frame(), on="start", by="doc")["at"].to_numpy(np.int64)


def _tally(group: np.ndarray, token: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids and how often they stand in it."""
    key, times = np.unique(group * width + token, return_counts=True)
    return key // width, key % width, times


class Alignment:
    """Two tokenizers' tokens over the same texts, in groups."""

    def __init__(self, a: Tokens, b: Tokens, docs: int):
        self.a, self.b, self.docs = a, b, docs
        cover_a, cover_b = covers(a, b), covers(b, a)
        opens_a, opens_b = b.start[cover_a] == a.start, a.start[cover_b] == b.start
        self.group_a, self.group_b = np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1
        self.doc_of_group = a.doc[opens_a]
        # Tokens that start together are found from both sides.
        later = np.flatnonzero(~opens_b)
        self.overlaps = np.append(np.arange(len(cover_a)), cover_b[later]), np.append(cover_a, later)

    def per_doc(self, docs: np.ndarray) -> np.ndarray:
        return np.bincount(docs, minlength=self.docs)

    def links(self, widths: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs of ids that each document links: document, pair (``a << 32 | b``) and how often."""
        groups = len(self.doc_of_group)
        in_a, in_b = np.bincount(self.group_a, minlength=groups), np.bincount(self.group_b, minlength=groups)
        simple = (in_a == 1) & (in_b == 1)
        one_a, one_b = simple[self.group_a], simple[self.group_b]
        ga, ta, na = _tally(self.group_a[~one_a], self.a.id[~one_a], widths[0])
        gb, tb, nb = _tally(self.group_b[~one_b], self.b.id[~one_b], widths[1])
        first, several = np.searchsorted(gb, ga), np.searchsorted(gb, ga, side="right") - np.searchsorted(gb, ga)
        left = np.repeat(np.arange(len(ga)), several)
        right = np.arange(len(left)) - np.repeat(np.cumsum(several) - several, several) + first[left]
        doc = np.append(self.a.doc[one_a], self.doc_of_group[ga[left]])
        pair = np.append(self.a.id[one_a] * widths[1] + self.b.id[one_b], ta[left] * widths[1] + tb[right])
        times = np.append(np.ones(one_a.sum(), np.int64), na[left] * nb[right])
        key = doc * (widths[0] * widths[1]) + pair
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        doc, pair = np.divmod(key[order][starts], widths[0] * widths[1])
        times = np.add.reduceat(times[order], starts) if len(starts) else times
        return doc, (pair // widths[1] << 32) | pair % widths[1], times


class Aligner:
    """Aligns texts under a byte-level file and a ``sentencepiece`` model."""

    def __init__(self, a_path: str, b_path: str):
        self.sides = ByteTokens(a_path), PieceTokens(b_path)
        self.widths = len(self.sides[0].bytes), len(self.sides[1].bytes)
        self.lengths = [np.array([len(x) for x in side.bytes], np.int64) for side in self.sides]
        numbers = [np.array([str(i) + mark for i in range(w)], object) for w in self.widths for mark in ",|;"]
        self.within_a, self.ends_a, self.within_b, self.ends_b = numbers[0], numbers[1], numbers[3], numbers[5]

    def align(self, texts: Sequence[str | None]) -> Alignment:
        ids = [side.encode([t or "" for t in texts]) for side in self.sides]
        for i, text in enumerate(texts):
            want = b" " + text.encode() if text else b""
            for side, of in zip(self.sides, ids, strict=True):
                if not want or b"".join(map(side.bytes.__getitem__, of[i].tolist())) != want:
                    want = b""
            if not want:
                ids[0][i] = ids[1][i] = np.zeros(0, np.int64)
        a, b = (Tokens(x, n) for x, n in zip(ids, self.lengths, strict=True))
        return Alignment(a, b, len(texts))

    def written(self, found: Alignment) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides."""
        in_a, in_b = (np.bincount(g, minlength=len(found.doc_of_group)) for g in (found.group_a, found.group_b))
        parts = np.empty(len(found.a.id) + len(found.b.id), object)
        for group, ids, before, within, ends in (
            (found.group_a, found.a.id, np.cumsum(in_b) - in_b, self.within_a, self.ends_a),
            (found.group_b, found.b.id, np.cumsum(in_a), self.within_b, self.ends_b),
        ):
            last = np.append(group[1:] != group[:-1], True)[: len(group)]
            place = np.arange(len(ids)) + before[group]
            parts[place[last]], parts[place[~last]] = ends[ids[last]], within[ids[~last]]
        stops = np.cumsum(found.per_doc(found.a.doc) + found.per_doc(found.b.doc)).tolist()
        return ["".join(parts[i:j].tolist())[:-1] for i, j in zip([0, *stops], stops, strict=False)]


_COUNTS = ("n_a", "n_b", "n_groups", "n_overlaps")


def align_documents(docs: DataFrame, a_path: str, b_path: str, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its tokens under both tokenizers, aligned.

    Returns ``row`` (the columns ``keep``), the numbers ``n_a`` and ``n_b`` of
    tokens, ``n_groups`` and ``n_overlaps``, ``groups`` (as ``a1,a2|b1;a3|b2``),
    ``pairs`` (the distinct pairs of linked ids, as one number each) and
    ``times`` (how often the document links each).
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    many = T.ArrayType(T.LongType(), False)
    new = [*((n, T.LongType()) for n in _COUNTS), ("groups", T.StringType()), ("pairs", many), ("times", many)]
    schema = T.StructType([rows.schema["row"], *[T.StructField(n, t) for n, t in new]])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = kept(Aligner, a_path, b_path)
        for batch in batches:
            first = 0
            for texts in chunks((x.as_py() or "" for x in batch["text"]), CHUNK_CHARS):
                found = of.align(texts)
                doc, pair, times = found.links(of.widths)
                at = pa.array(np.append(0, np.cumsum(found.per_doc(doc))), pa.int32())
                numbers = [found.per_doc(d) for d in (found.a.doc, found.b.doc, found.doc_of_group, found.a.doc[found.overlaps[0]])]
                columns = [
                    batch["row"].slice(first, len(texts)), *(pa.array(n, pa.int64()) for n in numbers), pa.array(of.written(found), pa.string()),
                    *(pa.ListArray.from_arrays(at, pa.array(x, pa.int64())) for x in (pair, times)),
                ]
                first += len(texts)
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return rows.mapInArrow(align, schema)


def sum_link_counts(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """How common each document's links are among all documents.

    ``aligned`` is a stored table with ``key`` (different on every row),
    ``pairs`` and ``times``.  Returns ``key, n_links, n_best, count_sum``: the
    links, those whose pair is the first id's most common one, and the sum over
    all links of the number of documents that have the pair.  Documents without
    links are left out.
    """
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair_counts")
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))  # a row per id of the vocabulary
    counts = counts.join(F.broadcast(most), a == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    counts = materialize(counts, "pair_counts")
    common = materialize(counts.orderBy(F.desc("n"), "pair").limit(frequent), "common_pairs")
    links = aligned.select("key", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    rest = links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(counts, "pair")
    best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
    sums = [F.sum("times").alias("n_links"), best.alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    parts = [part.groupBy("key").agg(*sums) for part in (links.join(F.broadcast(common), "pair"), rest)]
    return parts[0].unionByName(parts[1]).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
