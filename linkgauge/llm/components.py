"""Connected components using the alternating star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkgauge.functions.expressions import alias_columns
from linkgauge.llm.frames import store


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum ID in its component.

    Roots have no row of their own. Each step is a pre-aggregated minimum and a join, so no task
    collects a whole component, and long chains converge in a logarithmic number of iterations.
    """
    pairs = links.toDF("one", "other").where("one <> other")
    edges = pairs.select(
        *alias_columns(node="greatest(one, other)", root="least(one, other)")
    )
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_merge_roots(store(_compress_paths(edges))))
    return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_columns(least="min(root)"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    parent_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return edges.join(parent_roots, "root", "left").selectExpr(
        "node", "ifnull(least, root) AS root"
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Point each node and its other roots to the node's minimum root."""
    joined = edges.join(_get_min_roots(edges), "node")
    merged_edges = joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return merged_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, roots)")
    degrees = endpoints.groupBy("id").agg(
        *alias_columns(roots="sum(roots)", edges="count(*)")
    )
    return degrees.where("roots > 0 AND edges > 1").isEmpty()
