"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, converges in a number of iterations polylogarithmic in the length of the
longest path, and uses only aggregations and joins, so no task has to hold a whole component or
adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from examlake.operators.joins import skew_join
from examlake.sources.scratch import IterationStore


def symmetrize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions, as rows of ``node`` and ``neighbour``."""
    directed_edges = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges_df.select(inline(array(*directed_edges)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(edges_df, min_neighbour_df, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = skew_join(edges_df, min_neighbour_df, ["high"], "inner")
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every component is a star, i.e. any node with a smaller neighbour has degree 1."""
    nodes_df = (
        symmetrize_edges(edges_df, "high", "low")
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes_df.filter(
        (col("lowest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` that has an edge to another, with its ``component``'s minimum node id."""
    iteration_store = IterationStore(df.sparkSession)
    edges_df = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        edges_df = iteration_store.advance(_small_star(_large_star(edges_df)))
        if _has_converged(edges_df):
            break
    leaves_df = edges_df.select(
        col("high").alias("node"), col("low").alias("component")
    )
    roots_df = edges_df.select(
        col("low").alias("node"), col("low").alias("component")
    ).distinct()
    return leaves_df.unionByName(roots_df)
