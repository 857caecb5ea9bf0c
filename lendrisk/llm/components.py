"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from lendrisk.llm.frames import ScratchDir, join_summary


def find_component_roots(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Given edges (``node``, ``partner``), map each non-root ``node`` to its ``root``, the smallest reachable node."""
    oriented_edges = pairs.select(
        greatest("node", "partner").alias("high"), least("node", "partner").alias("low")
    )
    edges = scratch.save(oriented_edges.filter("high != low").distinct())
    while True:
        n_edges, n_unconverged = _convergence_counts(edges)
        if not n_unconverged:
            return edges.toDF("node", "root")
        edges = scratch.save(_small_star(_large_star(edges, n_edges), n_edges))


def _convergence_counts(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which are neither the root nor a leaf of a star."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("downward"), count("*").alias("degree")
    )
    return degrees.selectExpr(
        "zeroifnull(sum(downward))", "count_if(downward > 0 AND degree > 1)"
    ).first()


def _with_min_neighbour(
    edges: DataFrame, join_key: str, other_endpoint: str, n_edges: int
) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return join_summary(
        edges, min_neighbours, join_key, spread_by=other_endpoint, max_rows=n_edges
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", "high", n_edges)
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_neighbour(edges, "high", "low", n_edges)
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()
