"""Exact order statistics for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task. This module first uses a
histogram with a bounded number of buckets to find the bucket containing each requested position, and
then sorts only the distinct values in that bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, when

from examlake.functions.integers import floor_div
from examlake.functions.nulls import all_not_null
from examlake.operators.joins import bloom_filter

# Buckets are about 1% wide, and at most 8,065 of them cover the whole bigint range.
_BUCKETS_PER_DOUBLING = 64

PositionFn = Callable[[Column], Column]


def nearest_rank(percentile: int) -> PositionFn:
    """Return a function that maps a group's size to the nearest-rank position of ``percentile``."""
    return lambda size: floor_div(size * percentile + 99, 100)


def _log_bucket(value: Column) -> Column:
    magnitude = floor(log2(F.abs(value.cast("double")) + 1) * _BUCKETS_PER_DOUBLING)
    return coalesce(when(value < 0, -magnitude).otherwise(magnitude), lit(0))


def _find_target_buckets(
    bucketed_df: DataFrame, key_cols: Sequence[str], positions: Mapping[str, PositionFn]
) -> DataFrame:
    """Return the buckets containing a position, with each position's offset in the bucket or null."""
    count = col("count")
    group_window = Window.partitionBy(*key_cols)
    histogram_df = bucketed_df.groupBy(*key_cols, "_bucket").count()
    cumulative_df = histogram_df.withColumns(
        {
            "size": F.sum(count).over(group_window),
            "_below": F.sum(count).over(group_window.orderBy("_bucket")) - count,
        }
    )
    offsets = {
        name: position_fn(col("size")) - col("_below")
        for name, position_fn in positions.items()
    }
    return cumulative_df.select(
        *key_cols,
        "_bucket",
        "size",
        *(
            when(offset.between(1, count), offset).alias(name)
            for name, offset in offsets.items()
        ),
    ).dropna("all", subset=list(positions))


def values_at_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    """Return each group's ``size`` and the value of the bigint ``value_col`` at each of ``positions``.

    Each position function maps the group's size to a 1-based rank in ascending order. Rows with a
    null key or value are skipped.
    """
    non_null_df = df.filter(all_not_null(*key_cols, value_col))
    bucketed_df = non_null_df.select(
        *key_cols, value_col, _log_bucket(col(value_col)).alias("_bucket")
    )
    bucket_cols = [*key_cols, "_bucket"]
    targets_df = _find_target_buckets(bucketed_df, key_cols, positions)

    value_counts_df = (
        bloom_filter(bucketed_df, targets_df, bucket_cols)
        .groupBy(*bucket_cols, value_col)
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*bucket_cols).orderBy(value_col)
    )
    return (
        value_counts_df.join(targets_df, bucket_cols)
        .withColumn("_reached", cumulative_count)
        .groupBy(*key_cols, "size")
        .agg(
            *(
                F.min(when(col("_reached") >= col(name), col(value_col))).alias(name)
                for name in positions
            )
        )
    )


def medians(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and bigint ``value_col``'s ``median``, averaging the middle two."""
    positions = {
        "lower": nearest_rank(50),
        "upper": lambda size: floor_div(size, 2) + 1,
    }
    middle_values_df = values_at_positions(df, key_cols, value_col, positions)
    return middle_values_df.select(
        *key_cols, "size", ((col("lower") + col("upper")) / 2).alias("median")
    )
