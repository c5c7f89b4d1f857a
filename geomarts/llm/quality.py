"""Selecting documents by graded ratings with an ordinal classifier.

Raters give each document a grade, 0 the worst.  A cumulative-link model has
one weight per text feature and an ordered threshold between each two grades:
the chance of a grade of at most ``k`` is ``sigmoid(threshold[k] - score)``.  So
all grades share one scale of quality, and a document gets an expected grade
and the chance of each grade or better.

Features are the distinct words of a text, the beginnings of its words (many
languages vary the ends), its runs of punctuation, and how often words repeat
or are in capitals, all hashed into one table of weights.  The model is fitted
on a bounded sample of rated documents, the same one each time; every document
is then rated on its whole text.

Defined results: a null text counts as empty; repeated rows are rated alike;
rated ids without a document and null grades are left out; without ratings
every document has the best grade; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.llm.decontaminate import words_of
from geomarts.llm.words import kept

#: Most rated documents that the model is fitted on.
SAMPLE = 12_000

#: Hashed features; one weight each.
WIDTH = 1 << 20

#: A feature gets a weight if it is in so many sample documents, and in those of
#: some grade more or less often than chance by so many standard deviations.
LEAST_DOCUMENTS, LEAST_DEVIATION = 5, 4.0

_WORDS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_PUNCTUATION = bytes(0x20 if b in _WORDS else b for b in range(256))
_CAPITALS = bytes(range(0x41, 0x5B))


def features(text: bytes) -> np.ndarray:
    """Hashed features of UTF-8 text."""
    words = words_of(text)
    distinct = set(words)
    tokens = [b"w" + w for w in distinct]
    tokens += [b"p" + w[:5] for w in distinct if len(w) > 5]
    marks = text.translate(_PUNCTUATION).split()
    tokens += [b"." + p for p in set(marks)]
    tokens.append(b"P%d" % (10 * len(marks) // max(len(words), 1)))
    letters = len(text) - len(text.translate(None, _CAPITALS))
    tokens.append(b"C%d" % (10 * letters // max(len(text), 1)))
    # Long texts repeat words anyway, so their number counts by its order of magnitude.
    tokens.append(b"D%d,%d" % (10 * len(distinct) // max(len(words), 1), len(words).bit_length() // 2))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)) & np.uint64(WIDTH - 1)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # one fewer than grades, in order

    def tails(self, score: np.ndarray) -> np.ndarray:
        """For each score the chance of grade 1 or better, 2 or better, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit(texts: Sequence[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 150, decay: float = 1e-5, rate: float = 0.05) -> OrdinalModel:
    """Fit by gradient ascent (Adam) on the penalised likelihood."""
    weights = np.zeros(WIDTH, np.float32)
    if not len(texts):
        return OrdinalModel(weights, np.full(n_grades - 1, -50.0))
    lengths = np.array([len(t) for t in texts])
    flat = np.concatenate(texts).astype(np.int64)
    seen = np.bincount(flat, minlength=WIDTH)
    enough = np.zeros(WIDTH, bool)
    for grade in range(n_grades):
        own = np.bincount(flat[np.repeat(grades == grade, lengths)], minlength=WIDTH)
        chance = np.sum(lengths[grades == grade]) / len(flat)
        enough |= (seen >= LEAST_DOCUMENTS) & (np.abs(own - chance * seen) >= LEAST_DEVIATION * np.sqrt(np.maximum(chance * seen, 1e-9)))
    used = np.flatnonzero(enough)
    place = np.zeros(WIDTH, np.int64)
    place[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(texts)), lengths)[enough[flat]]
    flat = place[flat[enough[flat]]]
    # Parameters: the weights, the first threshold, the logarithms of the steps between thresholds.
    x = np.zeros(len(used) + n_grades - 1)
    m, v = np.zeros_like(x), np.zeros_like(x)
    k, w = n_grades - 1, len(used)
    for t in range(1, steps + 1):
        cut = np.cumsum(np.concatenate((x[w : w + 1], np.exp(x[w + 1 :]))))
        score = np.bincount(row, x[flat], len(texts))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cut[None, :], -50, 50)))
        below = np.hstack((np.zeros((len(texts), 1)), below, np.ones((len(texts), 1))))
        each = np.arange(len(texts))
        low, high = below[each, grades], below[each, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        gradient = np.zeros_like(x)
        gradient[:w] = np.bincount(flat, (low + high - 1)[row], w) / len(texts) - decay * x[:w]
        by_cut = np.zeros(k + 2)
        np.add.at(by_cut, grades + 1, high * (1 - high) / chance)
        np.add.at(by_cut, grades, -low * (1 - low) / chance)
        after = np.cumsum(by_cut[1:-1][::-1])[::-1] / len(texts)  # each step moves all later thresholds
        gradient[w], gradient[w + 1 :] = after[0], after[1:] * np.exp(x[w + 1 :])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        x += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    weights[used] = x[:w]
    return OrdinalModel(weights, np.cumsum(np.concatenate((x[w : w + 1], np.exp(x[w + 1 :])))))


def fit_ratings(
    docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE
) -> OrdinalModel:
    """Fit on at most ``sample`` of ``ratings`` (``id_col, grade``), chosen by a hash of the id."""
    chosen = ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int")).dropna().groupBy("id").agg(F.min("grade").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rated = texts.join(F.broadcast(chosen), "id").select("grade", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept.cache_clear()  # what an earlier job left in this worker
        for batch in batches:
            found = [features(t.as_py()).astype("<u4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.binary())], ["grade", "found"])

    rows = rated.mapInArrow(extract, "grade int, found binary").toArrow()
    found = [np.frombuffer(x.as_py(), "<u4") for x in rows["found"]]
    return fit(found, rows["grade"].to_numpy().astype(np.int64), n_grades)


def rate(docs: DataFrame, model: OrdinalModel, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns ``keep``), ``expected_grade`` and ``tails``.

    ``tails`` has the chance of grade 1 or better, of 2 or better, and so on.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size
    schema = T.StructType([rows.schema["row"], T.StructField("expected_grade", T.DoubleType()), T.StructField("tails", T.ArrayType(T.DoubleType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept.cache_clear()  # what an earlier job left in this worker
        model = shared.value
        for batch in batches:
            tails = model.tails(np.array([model.weights[features(t.as_py())].sum(dtype=np.float64) for t in batch["text"]]))
            columns = [batch["row"], pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "expected_grade", "tails"])

    return rows.mapInArrow(score, schema)


def grades_of_labels(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no labels: 0 toxic, 1 harmless but poor, 2 good.  Returns ``doc_id, grade``."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))
