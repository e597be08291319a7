"""Build graphs from shared keys and compute their connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from muster.operators.skew import find_hot_groups, get_hot_row_threshold, salted_join
from muster.storage.scratch import (
    release_materialized,
    materialize,
    get_observed_metrics,
)


def link_by_key(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all values of ``node_col`` that share ``keys``.

    Each node is linked only to its group's minimum, so a group of n yields fewer than n edges.
    ``df`` is read multiple times.
    """
    node_ranges = df.groupBy(*keys).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("highest")
    )
    hubs = node_ranges.filter("a <> highest").drop("highest")
    edges = salted_join(df.select(*keys, col(node_col).alias("b")), hubs, keys)
    return edges.select("a", "b").filter("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to the representative node of its ``component``.

    The graph is contracted until no edges remain: every node merges into the neighbour with the
    lowest hash (Boegeholz, Brand and Todor, 2020). Each level reduces the node count by a constant
    factor, so even long chains converge in a few levels.
    """
    threshold = get_hot_row_threshold(edges.sparkSession)
    levels = []
    edges = materialize(_normalize_links(edges), "links")
    while edge_count := get_observed_metrics(edges)["rows"]:
        directed_edges = edges.select(
            inline(array(_make_directed_edge("a", "b"), _make_directed_edge("b", "a")))
        )
        is_large = edge_count > threshold
        # Reuse each seed for two levels so a hub found in one absorbs its neighbours in the next.
        leaders = materialize(
            _find_leaders(directed_edges, seed=len(levels) // 2), "leaders"
        )
        levels.append((leaders, is_large))
        hot = find_hot_groups(directed_edges, ["node"]) if is_large else {}
        previous_edges = edges
        for endpoint in ("a", "b"):
            edges = salted_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint], hot=hot
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialize(_normalize_links(edges), "links")
        release_materialized(previous_edges)

    if not levels:
        return edges.toDF("node", "component")
    components = levels.pop()[0].toDF("node", "component")
    for leaders, is_large in reversed(levels):
        components = _propagate_components(leaders, components, is_large)
    return components


def label_components(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``component`` and join them onto every row of ``members``."""
    members = materialize(members, "components")
    return salted_join(
        members, members.groupBy("component").agg(*aggregates), ["component"]
    )


def _make_directed_edge(src: str, dst: str) -> Column:
    return struct(col(src).alias("node"), col(dst).alias("neighbour"))


def _normalize_links(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered.distinct()


def _find_leaders(directed_edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""

    def make_sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    min_key = F.min(least(make_sort_key("node"), make_sort_key("neighbour")))
    return directed_edges.groupBy("node").agg(min_key["node"].alias("leader"))


def _propagate_components(
    leaders: DataFrame, components: DataFrame, is_large: bool
) -> DataFrame:
    """Assign each node in one contraction level its leader's component from the later levels."""
    leader_components = components.withColumnRenamed("node", "leader")
    joined = salted_join(
        leaders, leader_components, ["leader"], "left", None if is_large else {}
    )
    return joined.select("node", coalesce("component", "leader").alias("component"))
