"""Connected components of an edge list, computed by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from textscreen.operators.lookups import join_skewed
from textscreen.sources.storage import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Root nodes have no output row. The number of iterations grows logarithmically with component
    diameter. Neighbours are only aggregated and joined, so no task holds a full adjacency list.
    """
    edges_df = _canonicalize_edges(pairs_df)
    while True:
        reversed_df = edges_df.select(
            col("root").alias("node"), col("node").alias("root")
        )
        min_neighbours_df = _find_min_neighbours(edges_df.union(reversed_df))
        if min_neighbours_df.filter(
            (col("lowest") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges_df
        large_star_df = join_skewed(
            edges_df,
            min_neighbours_df.withColumnRenamed("node", "root"),
            ["root"],
            "degree",
        ).select("node", least("root", "lowest").alias("root"))
        min_roots_df = _find_min_neighbours(large_star_df)
        small_star_df = join_skewed(
            large_star_df, min_roots_df, ["node"], "degree"
        ).select("root", "lowest")
        edges_df = _canonicalize_edges(
            small_star_df.union(min_roots_df.select("node", "lowest"))
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, drop self-loops and deduplicate."""
    endpoints = greatest(*edges_df.columns).alias("node"), least(
        *edges_df.columns
    ).alias("root")
    return materialize(
        edges_df.select(*endpoints).filter(col("node") > col("root")).distinct()
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    aggregations = F.min("root").alias("lowest"), count("*").alias("degree")
    return materialize(edges_df.groupBy("node").agg(*aggregations))
