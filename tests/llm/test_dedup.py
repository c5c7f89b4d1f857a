"""Exact and near duplicates against brute force, on made-up texts."""

import hashlib
import re

from made_up import prose

from geomarts.llm import exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, name long, kept string"


def _docs(spark):
    a, b = prose(1, 300), prose(2, 40)
    rows = [(1, a), (2, a.replace(" ", "\t\n", 5)), (3, a[:-1]), (4, b), (5, b), (6, None), (7, ""), (8, " "), (9, "\n  "), (None, b), (4, b), (4, a)]
    return spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA), rows


def test_copies_match_grouping_by_text(spark, monkeypatch):
    docs, rows = _docs(spark)
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    want = []
    for (i, _), t in zip(rows, norm, strict=True):
        ids = [k for (k, _), u in zip(rows, norm, strict=True) if u == t]
        want.append((i, min(k for k in ids if k is not None), len(ids), hashlib.sha256(t.encode()).hexdigest()))
    got = exact_dedup.mark_copies(docs, block_chars=16).collect()
    assert sorted(map(repr, want)) == sorted(repr((r.id, r.keep_id, r.group_size, r.text_sha256)) for r in got)


def test_a_very_common_block_is_named_once(spark):
    docs = spark.createDataFrame([(i, "same text" if i % 4 else f"text {i}") for i in range(6000)], "doc_id long, text string")
    sizes = exact_dedup.mark_copies(docs.repartition(6)).groupBy("keep_id").count().orderBy("count", ascending=False)
    assert [tuple(r) for r in sizes.take(2)] == [(1, 4500), sizes.take(2)[1][0:2]] and sizes.count() == 1501


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(spark):
    docs, _ = _docs(spark)
    kept = exact_dedup.drop_copies(docs, block_chars=16)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6, 8]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_near_groups_match_all_pairs(spark):
    base = prose(3, 120).split()
    texts = [None, "", "one", "ONE", "two words", prose(4, 120)]
    for k in range(30):  # each differs from the next by a few words, so far ones are linked by a chain only
        base = [*base[:k], f"new{k}", *base[k + 1 :]]
        texts.append(" ".join(base))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    sets = [near_dedup.shingles((t or "").encode(), 2) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.id: (r.n_shingles, r.component_id) for r in near_dedup.near_groups(docs, shingle=2).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_dedup.drop_near_copies(docs, shingle=2).count() == len(set(group))


def test_signatures_agree_as_often_as_sets_are_similar():
    import numpy as np

    sketch, rng = near_dedup.CirculantSketch(), np.random.default_rng(0)
    both = rng.integers(1 << 63, size=4000, dtype=np.uint64)
    a, b = sketch.signature(both[:3600]), sketch.signature(both[400:])
    assert abs((a == b).mean() - 0.8) < 0.08
