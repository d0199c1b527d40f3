"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.llm.tables import staged
from gridframe.operators.joins import join_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `input_edges` has two columns, the endpoints of an undirected edge. The number of iterations is
    logarithmic in component size. Neighbours are never collected into a list: they are reduced to
    their minimum map-side and joined back, so a skewed key can be split across tasks. Each
    iteration is materialized to truncate the lineage.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    edges = staged(
        input_edges.select(*endpoints).filter("node != root").distinct(), "links"
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = join_lookup(
        edges, min_roots.withColumnRenamed("node", "root"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_lookup(edges, min_roots, ["node"])
        .select(node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()
