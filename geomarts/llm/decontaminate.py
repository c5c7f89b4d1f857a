"""Finding and removing benchmark passages in training documents.

The words of all test items form one generalised suffix automaton.  Each
document streams through it, word by word; the automaton's state gives the
longest run of words ending here that some item contains.  Where that run
reaches the window length, the window's words are marked and the items that
hold the window are read off the state.  An item shorter than a window counts
when it occurs whole.

A run cannot hold a word that no item has, so only stretches of known words
that are long enough for the shortest window are streamed.

The items are read in blocks of bounded size, each with an automaton of its
own, so benchmarks of any size work.  A task scans documents for one block, so
it holds one automaton; what the blocks mark is merged by document.

Defined results: a null or wordless document has no words and is clean; a null
or wordless item matches nothing; an item without an id has the empty id;
repeated documents are rows of their own; items that repeat an id count as
one; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.words import kept
from geomarts.plans.workspace import materialize

WINDOW = 13

#: UTF-8 bytes of test items in one automaton (a few hundred bytes of memory each word).
BLOCK_BYTES = 400_000

#: Share of a document's words inside benchmark passages from which it is contaminated.
COVERAGE = 0.05

#: Maps a UTF-8 byte to itself if it belongs to a word (A-Z lower-cased), else to a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text: ASCII letters and digits, and all beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of ``(item id, UTF-8 text)`` items."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW):
        self.window = self.shortest = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, str]] = []
        self.whole: dict[int, set[str]] = {}  # by state: the items, shorter than a window, that are its longest run
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            state = 0
            for n, w in enumerate(ids, 1):
                state = self._extend(state, w)
                if n >= window:
                    ends.append((state, item_id))
            if 0 < len(ids) < window:
                self.whole.setdefault(state, set()).add(item_id)
                self.shortest = min(self.shortest, len(ids))
        # A run's items are those that end in its state or in one that has it as a suffix.
        self.holders: dict[int, set[str]] = {}
        for state, item_id in ends:
            self.holders.setdefault(state, set()).add(item_id)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            if state in self.holders and self.length[up] >= window:
                self.holders.setdefault(up, set()).update(self.holders[state])
        # By state, itself included: its shortest suffix state of a window or more, and its longest that is a short item.
        self.least = list(range(len(self.link)))
        self.item = [state if state in self.whole else 0 for state in self.least]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            if self.length[up] >= window:
                self.least[state] = self.least[up]
            self.item[state] = self.item[state] or self.item[up]

    def _add(self, moves: dict[int, int], length: int) -> int:
        self.next.append(moves)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, q: int, w: int) -> int:
        """Give the runs of ``q`` that end a run of ``p`` a state of their own."""
        copy = self._add(dict(self.next[q]), self.length[p] + 1)
        self.link[copy], self.link[q] = self.link[q], copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: int) -> int:
        """The state after ``last`` reads ``w``."""
        q = self.next[last].get(w)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, q, w)
        new, p = self._add({}, self.length[last] + 1), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, q, w)
        return new

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words; marked spans of words, end exclusive, in order; item ids."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, (0 for _ in words)), np.int64, len(words))
        unknown = np.concatenate(([-1], np.flatnonzero(ids == 0), [len(words)]))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for at in np.flatnonzero(np.diff(unknown) > self.shortest):
            start, end = int(unknown[at]) + 1, int(unknown[at + 1])
            self._stream(ids[start:end].tolist(), start, spans, found)
        return len(words), merged(spans), found

    def _stream(self, ids: list[int], start: int, spans: list[tuple[int, int]], found: set[str]) -> None:
        nxt, link, length, window = self.next, self.link, self.length, self.window
        state = run = known = 0
        for i, w in enumerate(ids, start + 1):
            while state and w not in nxt[state]:
                state = link[state]
                run = length[state]
            if w in nxt[state]:
                state, run = nxt[state][w], run + 1
            if run >= window:
                holder = self.least[state]
                spans.append((i - window, i))
                if holder != known:
                    found |= self.holders[holder]
                    known = holder
            if self.whole and run >= self.shortest:
                shorter = self.item[state]
                while shorter:
                    if run >= length[shorter]:
                        spans.append((i - length[shorter], i))
                        found |= self.whole[shorter]
                    shorter = self.item[link[shorter]]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The items in blocks of about ``BLOCK_BYTES``; at least one block."""
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary")).dropna()
    block, size, first = [], 0, True
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield tuple(block)
            block, size, first = [], 0, False
    if block or first:
        yield tuple(block)


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    keep: Sequence[str],
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Benchmark passages in every document.

    Returns one row per row of ``docs``: ``row`` (a struct of its columns
    ``keep``), ``n_words``, ``spans`` (marked words, from 0, end exclusive,
    disjoint and in order) and ``items`` (ids of the items found, sorted).
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    blocks = list(_blocks(items, item_id_col, item_text_col))
    if len(blocks) == 1:
        return _scan(rows, "row", blocks[0], window)
    rows = materialize(rows.withColumn("key", F.monotonically_increasing_id()), "keyed_documents")
    first, *others = (_scan(rows, "key", block, window) for block in blocks)
    marks = functools.reduce(DataFrame.unionByName, (found.where(F.size("spans") > 0) for found in others), first)
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
    marks = marks.groupBy("key").agg(F.max("n_words").alias("n_words"), *lists)

    @F.udf(SPANS)
    def union(spans):
        return merged(spans)

    spans = F.when(F.size("spans") > 1, union("spans")).otherwise(F.col("spans")).alias("spans")
    return rows.select("key", "row").join(marks, "key").select("row", "n_words", spans, F.array_sort(F.array_distinct("items")).alias("items"))


def _scan(rows: DataFrame, key: str, block: tuple[tuple[str, bytes], ...], window: int) -> DataFrame:
    """``key, n_words, spans, items`` of every row's ``text`` for one block of items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept(ItemAutomaton, block, window)
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch["text"]:
                n, marked, found = automaton.find(text.as_py() or b"")
                counts.append(n)
                spans.append([{"start": a, "end": b} for a, b in marked])
                items.append(sorted(found))
            new = [pa.array(counts, pa.int64()), pa.array(spans, _ARROW_SPANS), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch[key], *new], [key, "n_words", "spans", "items"])

    new = [("n_words", T.LongType()), ("spans", SPANS), ("items", T.ArrayType(T.StringType()))]
    return rows.select(key, "text").mapInArrow(scan, T.StructType([rows.schema[key], *[T.StructField(n, t) for n, t in new]]))


def marked_words(spans: Column) -> Column:
    """Number of words inside ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(spans: Column, n_words: Column, coverage: float = COVERAGE) -> Column:
    """Whether benchmark passages cover at least ``coverage`` of the words, and one at least."""
    hit = marked_words(spans)
    return (hit > 0) & (hit * F.lit(1 / coverage) >= n_words)


def cut_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the marked words and what stands between them."""
    data = text.encode()
    plain = data.translate(_WORD_BYTES)
    words = np.flatnonzero(np.frombuffer(plain, np.uint8) != 0x20)
    first = words[np.insert(np.diff(words) > 1, 0, True)]
    last = words[np.append(np.diff(words) > 1, True)] + 1
    out, at = [], 0
    for start, end in spans:
        out.append(data[at : first[start]])
        at = int(last[end - 1])
    return b"".join([*out, data[at:]]).decode()


def remove_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW, longest: int = 2 * WINDOW, coverage: float = COVERAGE
) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts.

    A passage goes when it is longer than ``longest`` words, or when all
    passages of its document cover at least ``coverage`` of the words.
    Documents without such passages keep their text as it is.
    """
    names = docs.columns
    found = find_passages(docs, items, names, text_col, window=window)
    long = F.filter("spans", lambda s: s["end"] - s["start"] > longest)
    gone = F.when(is_contaminated(F.col("spans"), F.col("n_words"), coverage), F.col("spans")).otherwise(long)

    @F.udf("string")
    def cut(text, spans):
        return cut_passages(text, [(s["start"], s["end"]) for s in spans]) if spans else text

    text = F.col("row")[text_col]
    new = F.when(F.size("gone") > 0, cut(text, "gone")).otherwise(text)
    found = found.withColumn("gone", gone)
    return found.select(*[new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names])


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``docs``, all columns, without contaminated documents (see ``is_contaminated``)."""
    found = find_passages(docs, items, docs.columns, text_col, window=window)
    return found.where(~is_contaminated(F.col("spans"), F.col("n_words"), coverage)).select("row.*")
