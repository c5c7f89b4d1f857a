"""Aligned tokens against plain loops over the two libraries' tokens."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geomarts.llm import alignment
from geomarts.plans.workspace import materialize

# Made-up texts: both tokenizers cut them in different places; some don't read back byte for byte.
TEXTS = [
    "The quick brown foxes jumped over unbelievably lazy dogs.", "the the the cat", None, "", " ", "  two  spaces\n\ttab", "<|endoftext|> and <s>",
    "naïve café 東京タワー \U0001f600\U0001f600", "a▁b", "xyxyxyxyxyx" * 300, "=-" * 2000, "0123456789" * 40, "the the the cat",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _tokens(paths):
    """Each text's tokens under both libraries, as (id, end) in bytes; none where the bytes differ."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    for text in TEXTS:
        found = []
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        for side in (0, 1):
            at, out = 0, []
            for i in ids if side == 0 else b.encode(text or ""):
                token = a.id_to_token(i) if side == 0 else b.id_to_piece(i)
                at += len(token) if side == 0 else 1 if b.is_byte(i) else len(token.replace("▁", " ").encode())
                out.append((i, at))
            found.append(out)
        whole = b.decode(b.encode(text or "")) == text and "▁" not in (text or "")
        yield found if text and whole else ([], [])


def _groups(a, b):
    ends = sorted({e for _, e in a} & {e for _, e in b})
    out, last = [], 0
    for end in ends:
        out.append(tuple([i for i, e in side if last < e <= end] for side in (a, b)))
        last = end
    return out


def test_groups_and_corpus_counts_match_plain_loops(spark, paths):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string")
    found = alignment.align_documents(docs, *paths)
    stored = materialize(found.withColumn("key", F.monotonically_increasing_id()), "aligned")
    want = [_groups(*x) for x in _tokens(paths)]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in want]
    docs_with = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in docs_with.items():
        best[x] = max(best[x], n)
    written = [";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups) for groups in want]
    rows = {r["row"].doc_id: r for r in stored.collect()}
    assert [rows[i].groups for i in range(len(TEXTS))] == written
    assert [(rows[i].n_a, rows[i].n_b, rows[i].n_groups) for i in rows] == [
        (sum(len(a) for a, _ in want[i]), sum(len(b) for _, b in want[i]), len(want[i])) for i in rows
    ]
    for frequent in (1, 5, 100_000):  # whatever part of the pairs is common
        sums = {r["row"].doc_id: (r.n_links, r.n_best, r.count_sum) for r in stored.join(alignment.sum_link_counts(stored, frequent), "key").collect()}
        assert sums == {
            i: (sum(c.values()), sum(n for p, n in c.items() if docs_with[p] == best[p[0]]), sum(n * docs_with[p] for p, n in c.items()))
            for i, c in enumerate(links)
            if c
        }


def test_an_empty_table_has_no_tokens(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, *paths).count() == 0


def test_overlaps_are_found_from_both_sides(paths):
    found = alignment.Aligner(*paths).align(["unbelievably lazy"])
    a, b = found.a, found.b
    ends = [[*side.start[1:], len(" unbelievably lazy")] for side in (a, b)]
    want = {(i, j) for i in range(len(a.id)) for j in range(len(b.id)) if a.start[i] < ends[1][j] and b.start[j] < ends[0][i]}
    assert set(zip(*(x.tolist() for x in found.overlaps), strict=True)) == want and len(found.overlaps[0]) == len(want)
