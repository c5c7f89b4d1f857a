"""Iterative graph algorithms on the contact graph, written as DataFrame joins.

Each iteration is a join and an aggregation; ``min`` and ``sum`` combine
map-side, so a vertex with very many edges never gathers them in one task
before the shuffle.  Lineage is cut with reliable ``checkpoint()`` after every
iteration so the plans stay small and a lost executor only recomputes from
the last checkpoint.  Every round ends with one small action (has anything
changed, how large was the change), so the number of rounds adapts to the
graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.plans.workspace import ensure_checkpoint_dir, materialize


def undirected_edges(pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, de-duplicated: ``src, dst``."""
    both = F.inline(
        F.array(
            F.struct(F.col(src).alias("src"), F.col(dst).alias("dst")),
            F.struct(F.col(dst).alias("src"), F.col(src).alias("dst")),
        )
    )
    return pairs.select(both).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the least vertex id of its component.

    ``edges`` holds ``src, dst`` in both directions (self loops allowed,
    they make a lone vertex).  Works by contraction: each round gives every
    vertex a new pseudo-random priority, moves it to the best vertex among
    itself and its neighbours, and keeps only the edges between different
    targets.  Random priorities shrink any graph, long chains included, by a
    constant factor a round, so the loop ends after about the logarithm of
    the vertex count; it runs until no edge is left.  Each round's moves are
    written out, and composing them gives every vertex its final target.
    Returns ``user_id, component``.
    """
    vertices = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    left = materialize(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), "components_edges")
    moves = []
    while not left.isEmpty():
        salt = F.lit(len(moves))

        def ranked(name: str):
            return F.struct(F.xxhash64(F.col(name), salt).alias("p"), F.col(name).alias("v"))

        best = left.groupBy("src").agg(F.min(ranked("dst")).alias("b"))
        move = best.select(F.col("src").alias("id"), F.least(F.col("b"), ranked("src"))["v"].alias("to"))
        move = materialize(move, "components_moves")
        moves.append(move)
        a, b = move.toDF("src", "a"), move.toDF("dst", "b")
        left = left.join(a, "src").join(b, "dst").where(F.col("a") != F.col("b"))
        left = materialize(left.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "components_edges")
    if not moves:
        return vertices.select(F.col("id").alias("user_id"), F.col("id").alias("component"))
    final = moves.pop()
    while moves:
        later = final.toDF("to", "end")
        final = moves.pop().join(later, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
        final = materialize(final, "components_targets")
    ids = final.groupBy("to").agg(F.min("id").alias("least"))
    ids = materialize(ids.select("to", F.least("to", "least").alias("component")), "components_ids")
    labels = final.join(ids, "to").select("id", "component")
    return vertices.join(labels, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("component", "id").alias("component")
    )


#: Edges that PageRank keeps in one block, about, and the most vertices in one group.
PIECE_EDGES = 1_000_000

_RANKS = "g int, rank binary, deg binary, share binary, change double, dangling double"


def _pack_edges(block: pa.Table) -> pa.Table:
    """The edges between two groups of vertices as one row."""
    packed = [pa.array([block[c].to_numpy().astype("<i4").tobytes()], pa.binary()) for c in ("src", "dst")]
    return pa.table([block["g"][:1], block["to"][:1], *packed], ["g", "to", "src", "dst"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block of edges carries to its target group: to all of it, or to the places ``at`` if they are few."""
    for batch in batches:
        for to, src, dst, share in zip(*(batch[c] for c in ("to", "src", "dst", "share")), strict=True):
            src, dst = (np.frombuffer(x.as_buffer(), "<i4") for x in (src, dst))
            flow, at = np.bincount(dst, np.frombuffer(share.as_buffer(), "<f8")[src]), None
            used = np.flatnonzero(flow)
            if 12 * len(used) < 8 * len(flow):
                flow, at = flow[used], used.astype("<i4").tobytes()
            columns = [pa.array([to.as_py()], pa.int32()), pa.array([at], pa.binary()), pa.array([flow.tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["g", "at", "flow"])


def _ranks_row(g: int, rank: np.ndarray, deg: np.ndarray, change: float) -> pa.RecordBatch:
    share = np.divide(rank, deg, out=np.zeros(len(rank)), where=deg > 0)
    packed = [pa.array([x.tobytes()], pa.binary()) for x in (rank, deg, share)]
    columns = [pa.array([g], pa.int32()), *packed, pa.array([change]), pa.array([float(rank[deg == 0].sum())])]
    return pa.RecordBatch.from_arrays(columns, ["g", "rank", "deg", "share", "change", "dangling"])


def _add_flows(base: float, damping: float) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A group's next ranks from its last ones and all that flows in."""

    def update(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inflow, old, deg = np.zeros(0), None, None
        for batch in batches:
            for at, flow, rank, degrees in zip(*(batch[c] for c in ("at", "flow", "rank", "deg")), strict=True):
                if rank.is_valid:
                    old, deg = np.frombuffer(rank.as_py(), "<f8"), np.frombuffer(degrees.as_py(), "<i8")
                    at, flow = slice(len(old)), 0.0
                else:
                    flow = np.frombuffer(flow.as_buffer(), "<f8")
                    at = np.frombuffer(at.as_buffer(), "<i4") if at.is_valid else slice(len(flow))
                size = at.stop if isinstance(at, slice) else int(at[-1]) + 1 if len(at) else 0
                if size > len(inflow):
                    inflow = np.concatenate((inflow, np.zeros(size - len(inflow))))
                inflow[at] += flow
        new = base + damping * inflow
        yield _ranks_row(key[0].as_py(), new, deg, float((np.abs(new - old) / new).max()))

    return update


def _unpack_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for g, rank in zip(batch["g"], batch["rank"], strict=True):
            rank = np.frombuffer(rank.as_buffer(), "<f8")
            columns = [pa.array(np.full(len(rank), g.as_py(), np.int32)), pa.array(np.arange(len(rank), dtype=np.int32)), pa.array(rank)]
            yield pa.RecordBatch.from_arrays(columns, ["g", "i", "rank"])


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-6,
    piece_edges: int = PIECE_EDGES,
) -> DataFrame:
    """PageRank over a directed graph of distinct ``src, dst`` edges.

    Every rank is ``(1 - damping) / N`` plus ``damping`` times the rank
    flowing in; a vertex spreads its rank evenly over its out-neighbours,
    and vertices without out-edges spread theirs evenly over all ``N``
    vertices.  Ranks sum to 1.  Iterates until no rank changes by more than
    ``rel_tol`` of itself; the distance to the fixed point is then at most
    about ``damping / (1 - damping)`` times that.

    Vertices are dealt into groups and numbered within them, and the edges
    between two groups are one row of numbers, about ``piece_edges`` of them.
    So a round moves eight bytes for an edge, each group's ranks, and for each
    block the sums that flow into its targets, and it sorts no edges.  Each
    round's ranks are checkpointed reliably, and one aggregate yields both the
    largest change and the next round's dangling mass.  Returns ``user_id, rank``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = materialize(edges.select("src", "dst"), "pagerank_edges")
    ends = F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"))))
    vertices = materialize(edges.select(ends).groupBy("id").agg(F.sum("out").alias("deg")), "pagerank_degrees")
    n, n_edges, sinks = vertices.agg(F.count(F.lit(1)), F.sum("deg"), F.count_if(F.col("deg") == 0)).first()
    if n == 0:
        return vertices.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank"))
    groups = max(math.ceil(math.sqrt(n_edges / piece_edges)), math.ceil(n / piece_edges))
    numbered = vertices.withColumn("g", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    numbered = numbered.withColumn("i", F.row_number().over(Window.partitionBy("g").orderBy("id")) - 1)
    numbered = materialize(numbered, "pagerank_vertices")
    sources = numbered.select(F.col("id").alias("src"), "g", F.col("i").alias("from"))
    targets = numbered.select(F.col("id").alias("dst"), F.col("g").alias("to"), F.col("i").alias("into"))
    blocks = edges.join(sources, "src").join(targets, "dst").select("g", "to", F.col("from").alias("src"), F.col("into").alias("dst"))
    blocks = blocks.groupBy("g", "to").applyInArrow(_pack_edges, "g int, to int, src binary, dst binary")
    blocks = materialize(blocks, "pagerank_blocks")

    def begin(group: pa.Table) -> pa.Table:
        deg = np.zeros(len(group), np.int64)
        deg[group["i"].to_numpy()] = group["deg"].to_numpy()
        return pa.Table.from_batches([_ranks_row(group["g"][0].as_py(), np.full(len(deg), 1 / n), deg, 1.0)])

    ranks = numbered.groupBy("g").applyInArrow(begin, _RANKS).checkpoint()
    dangling = sinks / n
    while True:
        update = _add_flows((1 - damping + damping * dangling) / n, damping)
        flows = blocks.join(ranks.select("g", "share"), "g").select("to", "src", "dst", "share").mapInArrow(_spread, "g int, at binary, flow binary")
        rows = flows.unionByName(ranks.select("g", "rank", "deg"), allowMissingColumns=True)
        ranks = rows.groupBy("g").applyInArrow(update, _RANKS).checkpoint()
        change, dangling = ranks.agg(F.max("change"), F.sum("dangling")).first()
        if change < rel_tol:
            break
    found = ranks.select("g", "rank").mapInArrow(_unpack_ranks, "g int, i int, rank double")
    return numbered.join(found, ["g", "i"]).select(F.col("id").alias("user_id"), "rank")
