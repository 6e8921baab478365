"""Connected components using alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from chartwright.sources.scratch import materialize


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, its smallest reachable node, omitting self-mappings.

    ``links_df`` has two node id columns, in either order. Null edges, duplicates and self-loops are
    ignored. Adjacency lists are never collected: a high-degree node's minimum is aggregated before
    the shuffle and materialized, so adaptive query execution can split the skewed join to its edges.
    """
    valid_links_df = links_df.toDF("one", "other").filter(col("one") != col("other"))
    edges_df = materialize(
        valid_links_df.select(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
    )
    while True:
        neighbour_range_df = materialize(_neighbour_range(edges_df))
        # Converged to a star forest once every node with a smaller neighbour has only that one.
        if neighbour_range_df.filter("lowest < node AND highest != lowest").isEmpty():
            leaves_df = neighbour_range_df.filter("lowest < node")
            return leaves_df.select("node", col("lowest").alias("component"))
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, neighbour_range_df)))
        )


def _neighbour_range(edges_df: DataFrame) -> DataFrame:
    bidirectional_df = edges_df.union(edges_df.select("low", "high")).toDF(
        "node", "neighbour"
    )
    return bidirectional_df.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )


def _large_star(edges_df: DataFrame, neighbour_range_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges_df.join(neighbour_range_df, col("low") == col("node"))
    return joined_df.select("high", least("low", "lowest").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = materialize(
        edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    rewired_df = (
        edges_df.join(min_neighbour_df, "high")
        .filter("low != lowest")
        .select("low", "lowest")
    )
    return min_neighbour_df.union(rewired_df).toDF("high", "low").distinct()
