"""Distributed connected components using alternating small-star and large-star steps.

Each step is a per-node min aggregation and a join, so high-degree nodes are partially aggregated
before the shuffle and split in the join. See Kiveris et al., "Connected components in MapReduce and
beyond", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from coldledger.llm.workspace import Workspace


def find_connected_components(edges_df: DataFrame, work: Workspace) -> DataFrame:
    """Map each node in a two-column edge list to its root, the minimum node in its component.

    Roots are excluded. Each iteration is materialized in ``work``, which the result reads from.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges_df = work.store(edges_df.filter("node > root").distinct())
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _compress_paths(work.store(_merge_roots(edges_df, work)), work)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (member, points, is_root)"
    )
    role_counts_df = endpoints_df.groupBy("member").agg(
        (F.sum("points") + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0


def _merge_roots(edges_df: DataFrame, work: Workspace) -> DataFrame:
    """Link each node and its other roots to its minimum root (the small-star step)."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(_min_root_per_node(edges_df, work), "node")
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))


def _compress_paths(edges_df: DataFrame, work: Workspace) -> DataFrame:
    """Relink each node to its root's minimum root, if there is one (the large-star step)."""
    joined_df = edges_df.join(
        _min_root_per_node(edges_df, work).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _min_root_per_node(edges_df: DataFrame, work: Workspace) -> DataFrame:
    return work.per_key(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))
