"""Connected components and hierarchy roots, computed in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so query plans stay short and
losing an executor reruns only that executor's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.joins import lookup_join
from weirhouse.operators.routing import union_all
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.storage import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node in its connected component.

    ``edges`` has two columns of nodes. Nodes with only self-loops are excluded.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Both need only each node's smallest
    neighbour, so adjacency lists are never built.
    """
    current_edges = materialize(_canonical_edges(edges, *edges.columns).distinct())
    while True:
        symmetric_edges = current_edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes, metrics = materialize_with_metrics(
            symmetric_edges.groupBy("node").agg(
                F.least("node", F.min("other")).alias("component"),
                F.count("*").alias("degree"),
            ),
            tangled=F.count_if(
                (F.col("component") < F.col("node")) & (F.col("degree") > 1)
            ),
        )
        # Converged when every node with a smaller neighbour has degree 1: all components are stars.
        if metrics["tangled"] == 0:
            return nodes.select("node", "component")
        current_edges = materialize(_small_star(_large_star(current_edges, nodes)))


def _canonical_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "component")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.col("component").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = materialize_if_large(edges)
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    rewired_edges = _canonical_edges(
        lookup_join(edges, min_neighbours, ["high"]), "low", "least"
    )
    return rewired_edges.unionByName(
        _canonical_edges(min_neighbours, "high", "least")
    ).distinct()


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add each node's ``root`` and ``depth``; both are null if its ancestors form a cycle.

    ``nodes`` has one row per node. A node whose parent is null or unknown is a root.
    Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes.
    """
    nodes = materialize(nodes)
    parent_lookup = nodes.select(
        F.col(node_col).alias(parent_col), F.lit(True).alias("_open")
    )
    has_parent = F.col("_open").isNotNull()
    paths_df = lookup_join(nodes, parent_lookup, [parent_col], "left").withColumns(
        {
            "root": F.when(has_parent, F.col(parent_col)).otherwise(F.col(node_col)),
            "depth": has_parent.cast("bigint"),
            "_open": has_parent,
        }
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        paths_df, metrics = materialize_with_metrics(
            paths_df, open=F.count_if("_open"), finished=F.count_if(~F.col("_open"))
        )
        unresolved_df = paths_df.filter("_open")
        # If an iteration resolves no nodes, none of the remaining nodes has a root.
        if metrics["open"] == 0 or metrics["finished"] == 0:
            rootless_df = unresolved_df.withColumns(
                {"root": F.lit(None), "depth": F.lit(None)}
            )
            return union_all(
                *resolved_dfs, paths_df.filter("NOT _open"), rootless_df
            ).drop("_open")
        ancestor_lookup = union_all(*resolved_dfs, paths_df).select(
            F.col(node_col).alias("root"),
            F.struct("root", "depth", "_open").alias("_ahead"),
        )
        resolved_dfs.append(paths_df.filter("NOT _open"))
        paths_df = lookup_join(unresolved_df, ancestor_lookup, ["root"]).select(
            *nodes.columns,
            F.col("_ahead.root"),
            (F.col("depth") + F.col("_ahead.depth")).alias("depth"),
            F.col("_ahead._open"),
        )
