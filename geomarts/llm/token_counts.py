"""Counting the tokens of a ``sentencepiece`` BPE model without building them.

A BPE model joins, again and again, the adjacent pair of symbols with the best
rank, the leftmost first.  Pairs never reach across the start of a word, so
texts are cut there, and each distinct word is counted once.  A batch of words
is held as flat arrays of symbols; in every round each word still open joins
its best pair, all words at once, and closed words leave the arrays.  Words
beyond a length, for which one pair a round would be slow, are joined with a
heap instead.

Defined results: a null or empty text has no tokens; an empty table gives an
empty result; characters that no piece has count their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.words import WordValues, chunks, kept

SPACE = "▁"  # how the model writes a space
LONG_WORD = 256
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_NONE = np.int64(1 << 30)  # the rank of a pair that isn't joined


class PieceCounter:
    """Token counts from the model file ``path`` of ``sentencepiece`` (BPE, no normalisation)."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
        symbols = {p: k for k, p in enumerate(dict.fromkeys([*pieces, *"".join(pieces)]), 1)}  # 0: in no piece
        ranks = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.width = len(symbols) + 1
        pairs = sorted(
            (symbols[a] * self.width + symbols[b], ranks[score], symbols[p])
            for p, score in pieces.items()
            for a, b in ((p[:i], p[i:]) for i in range(1, len(p)))
            if a in symbols and b in symbols
        )
        self.keys, self.ranks, self.joined = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.pairs: dict[int, tuple[int, int]] = {}  # the same, for single look-ups
        self.of_char = np.zeros(0x110000, np.int64)
        points = np.arange(0x110000)
        self.cost = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        for p, k in symbols.items():
            if len(p) == 1:
                self.of_char[ord(p)] = k
                if p in pieces:
                    self.cost[ord(p)] = 1
        self.words = WordValues(self.count_words)

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined symbol of each pair."""
        key = a * self.width + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE), self.joined[at]

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of each word; a word begins with ``SPACE``."""
        counts = np.zeros(len(words), np.int64)
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        for i in set(range(len(words))).difference(short):
            counts[i] = self._count_long(words[i])
        if not short:
            return counts.tolist()
        points = np.frombuffer("".join([words[i] for i in short]).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.array(short), [len(words[i]) for i in short])
        symbol, cost = self.of_char[points], self.cost[points]
        rank, joined = self._pairs(symbol, np.append(symbol[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)] = _NONE
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), starts)
            live = best < (_NONE << 32)
            counts[word[starts[~live]]] = np.add.reduceat(cost, starts)[~live]
            at = best[live] & 0xFFFFFFFF
            ends = np.append(word[1:] != word[:-1], True)
            symbol[at], cost[at], rank[at], ends[at] = joined[at], 1, _NONE, ends[at + 1]
            stay = np.repeat(live, np.diff(np.append(starts, len(word))))
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            word, symbol, cost, rank, joined, ends = (x[stay] for x in (word, symbol, cost, rank, joined, ends))
            changed = np.unique(np.concatenate((at, at[at > 0] - 1)))
            changed = changed[~ends[changed]]  # a word's last symbol begins no pair
            rank[changed], joined[changed] = self._pairs(symbol[changed], symbol[changed + 1])
        return counts.tolist()

    def _count_long(self, word: str) -> int:
        """Tokens of one word, joining pairs from a heap."""
        points = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        symbol, cost = self.of_char[points].tolist(), self.cost[points].tolist()
        before, after = list(range(-1, len(symbol) - 1)), [*range(1, len(symbol)), -1]
        rank, joined = self._pairs(self.of_char[points[:-1]], self.of_char[points[1:]])
        if not self.pairs:
            self.pairs.update(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.joined.tolist())))
        heap = [(int(r), i, symbol[i], symbol[i + 1], int(j)) for i, (r, j) in enumerate(zip(rank, joined)) if r < _NONE]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, new = heapq.heappop(heap)
            k = after[i]
            if symbol[i] != a or k < 0 or symbol[k] != b:
                continue
            symbol[i], cost[i], symbol[k], cost[k] = new, 1, -1, 0
            after[i] = after[k]
            if after[k] >= 0:
                before[after[k]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] >= 0:
                    pair = self.pairs.get(symbol[x] * self.width + symbol[after[x]])
                    if pair:
                        heapq.heappush(heap, (pair[0], x, symbol[x], symbol[after[x]], pair[1]))
        return sum(cost)

    def count(self, texts: Sequence[str]) -> list[int]:
        """Tokens of each text."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        return [sum(x) for x in self.words.of(split)]


def count_tokens(docs: DataFrame, model: str, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, ``n_bytes`` (UTF-8) and ``n_tokens``."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    schema = T.StructType([rows.schema["row"], rows.schema["n_bytes"], T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(PieceCounter, model)
        for batch in batches:
            counts = [n for texts in chunks(x.as_py() for x in batch["text"]) for n in counter.count(texts)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["n_bytes"], pa.array(counts, pa.int64())], ["row", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema).select("row.*", "n_bytes", "n_tokens")
