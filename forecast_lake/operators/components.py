"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.functions.graphs import local_roots
from forecast_lake.operators.joins import skew_join
from forecast_lake.workspace import materialize, scratch_tables


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000, count: int | None = None
) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each iteration, every node
    merges into the connected node with the lowest random rank that any task finds in its chunk of edges.
    Each iteration removes a constant fraction of nodes, so even a long chain converges in O(log n) iterations,
    and completed components are dropped immediately. High-degree nodes are reduced to one row per chunk before
    any shuffle, and salted if they are still skewed.

    Full chunks merge more nodes, and the loop ends once all edges fit in one chunk. For a materialized table,
    pass its edge ``count`` so that the first iteration also uses full chunks.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    find_local_roots = partial(local_roots, max_edges=edges_per_chunk)
    with scratch_tables(edges.sparkSession) as write_scratch:
        root_mappings = []
        while True:
            num_chunks = None if count is None else count // edges_per_chunk + 1
            rank_exprs = (
                f"xxhash64({len(root_mappings)}, `{endpoint}`) AS {endpoint}_rank"
                for endpoint in ("left", "right")
            )
            ranked_edges = (
                edges.coalesce(num_chunks) if num_chunks else edges
            ).selectExpr("`left`", "`right`", *rank_exprs)
            stars = ranked_edges.mapInArrow(
                find_local_roots, f"node {node_type}, root {node_type}, rank bigint"
            )
            if num_chunks == 1:
                break
            stars, min_rank_root = write_scratch(stars, "stars"), F.min_by(
                "root", "rank"
            ).alias("component")
            roots = write_scratch(
                stars.groupBy("node").agg(min_rank_root, F.count("*").alias("count")),
                "roots",
            )
            root_mappings.append(roots.drop("count"))
            edges = write_scratch(_contract_edges(stars, roots), "edges")
            count = edges.count()

        # Later iterations produce smaller mappings, so compose them in reverse order.
        labels = stars.selectExpr("node", "root AS component")
        for roots in reversed(root_mappings):
            merged = skew_join(
                roots,
                labels.toDF("component", "merged_into"),
                ["component"],
                "node",
                "left",
            )
            labels = merged.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return materialize(labels, "components")


def merge_components(
    new_edges: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Compute the components of a materialized edge table, merged with any existing ``labels`` from earlier edges."""
    edges = new_edges.select("left", "right")
    if labels is not None:
        if edges.isEmpty():
            return labels
        edges = edges.union(labels)
    return connected_components(edges, count=edges.count())


def _contract_edges(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the edges remaining between merged nodes. A chunk's star graphs preserve the connectivity of its edges."""
    relabelled = skew_join(
        stars,
        roots.selectExpr("node", "component AS a"),
        ["node"],
        "root",
        counts=roots,
    )
    root_labels = roots.selectExpr("node AS root", "component AS b")
    relabelled = skew_join(
        relabelled, root_labels, ["root"], "node", counts=stars.groupBy("root").count()
    )
    return (
        relabelled.filter("a != b")
        .selectExpr("least(a, b) AS `left`", "greatest(a, b) AS `right`")
        .distinct()
    )
