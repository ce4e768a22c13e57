"""Consecutive surrogate keys, assigned without moving all rows to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from examlake.operators.joins import skew_join
from examlake.sources.scratch import materialize

# monotonically_increasing_id stores the row index in these low bits and the partition id above them.
_ROW_BITS = 33


def get_max_key(df: DataFrame, column: str) -> int:
    """Return the maximum value of ``column``, or 0 for an empty table."""
    return df.agg(coalesce(F.max(column), lit(0))).first()[0]


def add_sequential_ids(df: DataFrame, column: str, after: int = 0) -> DataFrame:
    """Add ``column`` with unique ids from ``after + 1`` to ``after + n``.

    Each partition numbers its own rows, which are then offset by the row count of the preceding
    partitions. The local ids are materialized first, so losing an executor cannot renumber rows.
    """
    monotonic_id = col("_serial")
    indexed_df = materialize(
        df.withColumn("_serial", monotonically_increasing_id())
    ).withColumns(
        {
            "_part": shiftright(monotonic_id, _ROW_BITS),
            "_row": monotonic_id % (1 << _ROW_BITS),
        }
    )
    partition_counts_df = indexed_df.groupBy("_part").count()
    preceding_count = F.sum("count").over(Window.orderBy("_part")) - col("count")
    offsets_df = partition_counts_df.select("_part", preceding_count.alias("_offset"))
    sequential_id = col("_offset") + col("_row") + (after + 1)
    return skew_join(indexed_df, offsets_df, ["_part"], "inner").select(
        sequential_id.alias(column), *df.columns
    )
