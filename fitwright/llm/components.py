"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count or collects adjacency lists. Each node's minimum neighbour is aggregated and joined back
to the edges, with salting for skewed, high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.llm.joins import skew_aware_join, materialize_and_coalesce


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column ``edge_list`` to the ``root`` of its component.

    The root is the smallest node in the component and has no output row of its own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize_and_coalesce(
        edges.filter(F.col("high") > F.col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_and_coalesce(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(edges, _smallest_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_aware_join(edges, _smallest_neighbours(edges, "high"), "high")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        not nodes.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .count()
    )
