"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage to truncate its lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from tourledger.operators.frames import union_all
from tourledger.operators.lookups import semi_join, lookup_join
from tourledger.sources.files import materialize

# Merge iteration results once they exceed this count, to keep the next iteration's plan small.
_MAX_UNION_INPUTS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given two-column undirected edges.

    The smallest node is the ``root`` and has no row of its own. Large-star and small-star steps
    alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so even a
    long chain converges in few iterations and the edge count never grows. The neighbours of a
    high-degree node are only aggregated and joined, never collected.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, roots, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"], "inner")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    stats = nodes.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return stats.filter("has_root AND links > 1").isEmpty()


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum number of ``steps`` from each ``origin`` to every reachable ``node``.

    ``edges`` has distinct ``(source, target)`` rows and is read repeatedly, so materialize it.

    Plain breadth-first search needs one iteration per hop. Chains of nodes with out-degree one have
    only one path, so they get shortcut edges that double in length with each iteration. A chain of
    n hops then takes about log n iterations. Shortcuts never cross a branching node, so each
    iteration adds at most one per node.
    """
    weighted_edges = edges.withColumn("length", lit(1).cast("bigint"))
    degrees = edges.groupBy("source").agg(
        F.min("target").alias("target"), count("*").alias("ways")
    )
    shortcuts = degrees.filter("ways = 1").selectExpr(
        "source", "target", "1L AS length"
    )
    doublings_left = edges.count().bit_length()

    one_hop_paths = edges.selectExpr(
        "source AS origin", "target AS node", "1L AS steps"
    )
    frontier = materialize(semi_join(one_hop_paths, origins, ["origin"]))
    path_dfs = [frontier]
    while not frontier.isEmpty():
        if doublings_left:
            shortcuts = materialize(_double_edge_hops(shortcuts))
            weighted_edges = weighted_edges.unionByName(shortcuts)
            doublings_left = 0 if shortcuts.isEmpty() else doublings_left - 1
        frontier = materialize(
            _relax_frontier(frontier, weighted_edges, union_all(path_dfs))
        )
        path_dfs.append(frontier)
        if len(path_dfs) > _MAX_UNION_INPUTS:
            path_dfs = [materialize(_keep_shortest_paths(union_all(path_dfs)))]
    return _keep_shortest_paths(union_all(path_dfs))


def _double_edge_hops(shortcuts: DataFrame) -> DataFrame:
    next_hops = shortcuts.selectExpr("source AS target", "target AS landing")
    chained = lookup_join(shortcuts, next_hops, ["target"], "inner")
    return chained.selectExpr("source", "landing AS target", "2 * length AS length")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("origin", "node").agg(F.min("steps").alias("steps"))


def _relax_frontier(
    frontier: DataFrame, edges: DataFrame, known: DataFrame
) -> DataFrame:
    """Extend the frontier by one edge, keeping paths that are new or shorter than known ones."""
    extended = frontier.join(edges, col("node") == col("source")).selectExpr(
        "origin", "target AS node", "steps + length AS steps"
    )
    all_paths = union_all([extended, known.withColumnRenamed("steps", "known")])
    shortest = all_paths.groupBy("origin", "node").agg(
        F.min("steps").alias("steps"), F.min("known").alias("known")
    )
    return shortest.filter("known IS NULL OR steps < known").drop("known")
