import random

import numpy as np
import pyarrow as pa
import pytest

from geomarts.operators import graph
from geomarts.operators.graph import connected_components, pagerank, undirected_edges


def _random_edges(seed, n=60, m=70):
    rnd = random.Random(seed)
    return [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)] + [(1000, 1000)]


def test_components_match_union_find(spark):
    pairs = _random_edges(1)
    df = spark.createDataFrame(pairs, "sender long, recipient long")
    got = {r.user_id: r.component for r in connected_components(undirected_edges(df, "sender", "recipient")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for v in list(parent):
        root = find(v)
        want[v] = min(u for u in parent if find(u) == root)
    assert got == want


def test_components_of_a_long_shuffled_chain(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    labels = connected_components(undirected_edges(df, "a", "b"))
    assert {(r.component, r["count"]) for r in labels.groupBy("component").count().collect()} == {(0, 1000)}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


@pytest.mark.parametrize("piece_edges", [1_000_000, 2])
def test_pagerank_matches_power_iteration(spark, piece_edges):
    pairs = sorted({(a, b) for a, b in _random_edges(2, n=30, m=80) if a != b})
    df = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.user_id: r.rank for r in pagerank(df, piece_edges=piece_edges).collect()}
    nodes = sorted({v for e in pairs for v in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {v: [b for a, b in pairs if a == v] for v in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        new += 0.85 * dangling / n
        for v in nodes:
            for w in out[v]:
                new[idx[w]] += 0.85 * r[idx[v]] / len(out[v])
        r = new
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-5)


def test_pagerank_rounds_move_packed_edges():
    n = 300
    block = pa.table({"g": pa.array([0] * n, pa.int32()), "to": pa.array([1] * n, pa.int32()), "src": pa.array(range(n), pa.int32()), "dst": pa.array([7] * n, pa.int32())})
    row = graph._pack_edges(block)
    assert row.num_rows == 1 and row.nbytes < 9 * n
    share = pa.array([np.ones(n).tobytes()], pa.binary())
    (flow,) = graph._spread(iter(row.append_column("share", share).to_batches()))
    assert np.frombuffer(flow["at"][0].as_py(), "<i4").tolist() == [7]  # one place of eight is sent alone
    assert np.frombuffer(flow["flow"][0].as_py(), "<f8").tolist() == [n]
