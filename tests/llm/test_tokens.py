"""Token counts, packing and sharding against the tokenizer libraries and exact invariants."""

import gc
import math
import os
import random
import weakref
from collections import Counter

import numpy as np
import pytest

from geomarts.llm import packing, sharding, token_counts
from geomarts.llm.words import WordValues, kept


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


# Made-up texts with white space, marks and characters that tokenizers treat specially.
PARTS = ["a", "the", "ing", "  ", " ", "\n", "\t", "▁", "é", "Ⅷ", " ", "\U0001f600", "1", "<s>", "<|endoftext|>", "'s", ".", "　"]


def _texts(n=400):
    rnd = random.Random(5)
    return ["".join(rnd.choices(PARTS, k=rnd.randrange(40))) for _ in range(n)] + ["", " ", "x" * 3000, "ab" * 900, " " * 500]


def test_piece_counts_match_the_library(tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    want = [len(x) for x in SentencePieceProcessor(model_file=path).encode(_texts(), num_threads=1)]
    assert token_counts.PieceCounter(path).count(_texts()) == want


def test_ids_match_the_library(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(_texts(), add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in packing.TextIds(path).of(_texts())] == want


@pytest.mark.parametrize("n", [0, 1, 50, 3000])
def test_plans_place_every_piece_once_without_gaps(n):
    rng = random.Random(n)
    counts = Counter(rng.randint(1, 1024) for _ in range(n))
    filled, numbers = {}, Counter()
    for length, first, many, sequence, offset in packing.plan_sequences(counts):
        assert first == numbers[length]
        numbers[length] += many
        for i in range(many):
            filled.setdefault(sequence + i, []).append((offset, length))
    assert numbers == counts
    for pieces in filled.values():
        ends = [0, *(a + b for a, b in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
        assert sum(3 * length > 1024 for _, length in pieces) <= 2
    if n >= 3000:
        assert len(filled) <= 1.03 * sum(k * v for k, v in counts.items()) / 1024


def test_packed_documents_read_back_whole(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    texts = [*_texts(20), None, "word " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece long")
    pieces = packing.cut_documents(docs, path, end_id=2).orderBy("doc_id", "piece").collect()
    ids = {}
    for p in pieces:
        assert p.start == len(ids.setdefault(p.doc_id, b"")) // 4 and p.length <= 1024
        ids[p.doc_id] += p.ids
    assert [ids[i] for i in range(len(texts))] == [x + b"\2\0\0\0" for x in packing.TextIds(path).of([t or "" for t in texts])]
    assert packing.pack(packing.cut_documents(docs.limit(0), path, end_id=2)).count() == 0


def test_many_full_pieces_leave_no_gap_and_do_not_overlap(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_TASK", 300)
    rnd = random.Random(8)
    rows = [(i, length, i) for i, length in enumerate([1024] * 3000 + [rnd.randint(1, 1024) for _ in range(1000)])]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, piece_key long").repartition(7)
    packed = packing.pack(pieces).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == [r[:2] for r in rows]
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = [0, *(a + b for a, b in sorted(placed))]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024


def test_word_memory_is_limited_by_size():
    memory = WordValues(lambda words: [w.upper() for w in words], limit=10_000)
    for i in range(50):
        assert memory.of([[f"{i}" + "x" * 5000, "a"]]) == [[f"{i}" + "X" * 5000, "A"]]
        assert memory.held < 25_000


def test_new_columns_replace_those_of_the_same_name(spark):
    rows = spark.createDataFrame([(i, "x", 7) for i in range(9)], "id long, shard string, slot long")
    found = sharding.shuffle_into_shards(rows, shards=2).collect()
    assert sorted((r["shard"], r.slot) for r in found) == [(0, i) for i in range(5)] + [(1, i) for i in range(4)]


def test_shards_differ_by_one_row_and_hold_every_row(spark):
    rows = spark.createDataFrame([(i % 7 or None, str(i % 5)) for i in range(103)], "part long, g string").repartition(5)
    out = sharding.shuffle_into_shards(rows, shards=4, seed=3)
    assert out.columns == ["part", "g", "shard", "slot"]
    found = out.collect()
    assert Counter((r["part"], r.g) for r in found) == Counter(tuple(r) for r in rows.collect())
    slots = {s: sorted(r.slot for r in found if r["shard"] == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [25, 26, 26, 26]
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sharding.shuffle_into_shards(rows.limit(0)).count() == 0


def test_large_matrices_are_exact_too():
    sizes = [700_000_000_000, 900_000_000, 5, 0, 1]
    matrix = sharding.draw_matrix(sizes, 3, np.random.default_rng(1))
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_matrices_follow_the_hypergeometric_law():
    rng = np.random.default_rng(4)
    drawn = Counter(int(sharding.draw_matrix([3, 5], 2, rng)[0, 0]) for _ in range(20_000))
    want = {k: math.comb(4, k) * math.comb(4, 3 - k) / math.comb(8, 3) for k in range(4)}
    assert all(abs(drawn[k] / 20_000 - p) < 0.015 for k, p in want.items())
    assert sharding.draw_matrix([], 3, rng).shape == (0, 3)


def test_a_worker_keeps_the_memory_of_one_job_at_a_time():
    words, gone = kept(WordValues, len), weakref.ref(kept(WordValues, len))
    assert kept(WordValues, len) is words
    del words
    kept(Counter)
    gc.collect()
    assert gone() is None
