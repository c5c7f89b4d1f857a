"""Jobs over the contact graph.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import graph, social
from geomarts.plans.workspace import materialize
from geomarts.sources import tables


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of the contact graph: ``user_id, component, size``.

    A community's id is its least user id.
    """
    rows = social.contact_rows(tables.events(spark, data_dir, event_type="message"))
    edges = graph.undirected_edges(rows, "sender", "recipient")
    labels = materialize(graph.connected_components(edges), "communities")
    sizes = materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "community_sizes")
    return labels.join(sizes, "component").select("user_id", "component", "size")


def contact_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) over who messages whom: ``user_id, rank``."""
    rows = social.contact_rows(tables.events(spark, data_dir, event_type="message"))
    edges = (
        rows.where(F.col("sender") != F.col("recipient"))
        .select(F.col("sender").alias("src"), F.col("recipient").alias("dst"))
        .distinct()
    )
    return graph.pagerank(edges)
