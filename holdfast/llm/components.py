"""In-memory and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import checkpoint_table
from holdfast.operators.frames import union_all
from holdfast.scratch import release


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return the indices of a minimal subset of pairs that does so.

    `roots` maps each element to the smallest member of its set and is updated in place.
    """
    pending = np.arange(len(left))
    selected = [np.zeros(0, np.int64)]
    while len(pending := pending[roots[left[pending]] != roots[right[pending]]]):
        low, high = np.sort([roots[left[pending]], roots[right[pending]]], axis=0)
        np.minimum.at(roots, high, low)
        merged = roots[high] == low
        selected.append(pending[merged][np.unique(high[merged], return_index=True)[1]])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
    return np.concatenate(selected)


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `parent`), return an edge from each node to its component's root.

    The root is the smallest node and has no row of its own. Alternating large-star and small-star
    steps (Kiveris et al., 2014) flatten a chain in logarithmically many steps. No step collects a
    node's neighbours: each aggregates their minimum and uses a join that Spark can split if skewed.
    """
    oriented_edges = edges.filter("node != parent").select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    # No step adds edges, so the initial count is an upper bound for every table below.
    num_edges = edges.count()
    edges = checkpoint_table(oriented_edges.distinct(), num_edges)
    while not _is_star_forest(edges, num_edges):
        for step in (_small_star, _large_star):
            min_parents = checkpoint_table(
                edges.groupBy("node").agg(F.min("parent").alias("least")), num_edges
            )
            previous_edges = edges
            edges = checkpoint_table(step(edges, min_parents), num_edges)
            release(previous_edges, min_parents)
    return edges


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return a minimal subset of edges (`left_id`, `right_id`, ...) that preserves connectivity.

    As in Boruvka's algorithm, each component selects one edge, to its smallest neighbour with a
    lower id, and the selected edges are contracted. This halves the number of components at least
    every two iterations.
    """
    num_edges = edges.count()
    forest_dfs = [edges.limit(0)]
    endpoints = (F.col("left_id").alias("a"), F.col("right_id").alias("b"))
    active_edges = checkpoint_table(
        edges.select(*endpoints, F.struct("*").alias("link")).filter("a != b"),
        num_edges,
    )
    while not active_edges.isEmpty():
        min_edge = F.min(F.struct(F.least("a", "b").alias("parent"), "link")).alias(
            "choice"
        )
        selected_edges = active_edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            min_edge
        )
        selected_edges = checkpoint_table(
            selected_edges.select("node", "choice.*"), num_edges
        )
        forest_dfs.append(selected_edges.select("link.*"))
        previous_edges = active_edges
        roots = connected_components(selected_edges)
        for endpoint in ("a", "b"):
            joined = active_edges.join(roots.toDF(endpoint, "root"), endpoint, "left")
            active_edges = joined.withColumn(
                endpoint, F.coalesce("root", endpoint)
            ).drop("root")
        active_edges = checkpoint_table(active_edges.filter("a != b"), num_edges)
        release(previous_edges, roots)
    return union_all(forest_dfs)


def _is_star_forest(edges: DataFrame, num_edges: int) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, as_node, as_parent)"
    )
    roles = endpoints.groupBy("id").agg(
        (F.sum("as_node") + F.max("as_parent")).alias("roles")
    )
    violations = checkpoint_table(roles.filter("roles > 1"), 2 * num_edges)
    is_star_forest = violations.isEmpty()
    release(violations)
    return is_star_forest


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    joined = edges.join(least, "node")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    joined = edges.join(least.withColumnRenamed("node", "parent"), "parent", "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()
