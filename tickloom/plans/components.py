"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.joins import skew_join
from tickloom.plans.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node in its component.

    `edges` has two columns of the same type. Large-star and small-star steps alternate until every
    component is a star around its minimum node (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge count never grows, and long paths shorten geometrically.
    """
    oriented_edges = _orient_edges(edges, *edges.columns)
    while True:
        oriented_edges = checkpoint(
            _small_star(checkpoint(_large_star(oriented_edges)))
        )
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "root")


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Direct each edge from its larger endpoint (`node`) to its smaller (`to`); drop self-loops."""
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to")
    )
    return oriented_edges.filter("node <> to")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its smaller endpoint points to, if any."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "to")
    joined = skew_join(edges, min_neighbours, ["to"], "left")
    return joined.select("node", F.coalesce("least", "to").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = _find_min_neighbours(edges)
    neighbour_edges = _orient_edges(edges.join(min_neighbours, "node"), "to", "least")
    return neighbour_edges.union(min_neighbours).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("to", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter("is_upper = 1 AND n > 1").isEmpty()
