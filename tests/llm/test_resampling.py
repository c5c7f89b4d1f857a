"""Importance resampling against plain Python, on made-up texts."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from made_up import prose

from geomarts.llm import resampling


def _grams(text, n):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)], len(words)


@pytest.mark.parametrize("n", [1, 2])
def test_weights_and_ranks_match_plain_python(spark, n):
    buckets = 50
    texts = [prose(i, 5 + i) for i in range(60)] + [None, "", "?! --", "Ünï ÜNÏ a-b_c", prose(3, 3000), prose(7, 40), prose(7, 40)]
    target = [prose(100, 50), None, prose(3, 30)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, score long, rank long")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    gains = resampling.bucket_gains(*(resampling.bucket_totals(x, n=n, buckets=buckets) for x in (docs, items)))
    got = {r.id: r for r in resampling.draw(resampling.weigh(docs, gains, n=n)).collect()}

    s, t = (Counter(crc32(g.encode()) % buckets for x in part for g in _grams(x, n)[0]) for part in (texts, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want = {}
    for i, text in enumerate(texts):
        grams, words = _grams(text, n)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[crc32(g.encode()) % buckets] for g in grams)
        want[i] = (words, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    assert {i: (r.n_words, r.n_features, r.weight, r.score) for i, r in got.items()} == want
    able = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    assert {i: r["rank"] for i, r in got.items() if r["rank"]} == {i: k for k, i in enumerate(able[: len(able) // 10], 1)}


def test_equal_hashes_do_not_mix_words():
    words = [b"a", b"b", b"a", b"c", b"b", b"a", b""]
    table = resampling.GramTable(words, 1000, digest=lambda w: 7 if w != b"c" else 8)
    assert len(set(table.slot.tolist())) == 4
    assert table.count[table.slot].tolist() == [3, 2, 3, 1, 2, 3, 1]
    assert table.bucket[table.slot].tolist() == [crc32(w) % 1000 for w in words]


def test_ranks_run_on_across_ranges_and_ties(spark):
    rows = [(i % 500 or None, 20 + (i % 3 == 0), 1, i % 4) for i in range(3000)]
    frame = spark.createDataFrame(rows, "id long, n_words long, n_features long, weight long")
    ranks = [r["rank"] for r in resampling.draw(frame, percent=50, min_words=20).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 1501)) and len(ranks) == 3000
    assert resampling.draw(frame.limit(0)).count() == 0
    assert resampling.bucket_gains(np.zeros(5, np.int64), np.zeros(5, np.int64)).tolist() == [0] * 5
