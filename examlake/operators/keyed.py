"""Per-key operators: deduplication to the latest row, top-k and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from examlake.operators.joins import bloom_filter, bloom_filter_complement
from examlake.schema import TableSpec

# Optional flag column for rows that get no tie-break priority from already being stored.
PROVISIONAL_COLUMN = "_provisional"


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's greatest row by ``order_by``, breaking ties by the remaining columns.

    Nulls sort lowest. This is an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*").select(*df.columns)


def top_k(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def merge(target_df: DataFrame, source_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the result of upserting ``source_df`` into ``target_df``. Nothing is deleted.

    If the table has ``recency`` columns, the latest version of each key is kept, and the target row
    wins ties. Otherwise ``source_df`` must have one row per key, which replaces the target row.
    Target rows that the Bloom filter rules out pass through without being shuffled.
    """

    def with_priority(df: DataFrame, wins_ties: bool) -> DataFrame:
        is_provisional = (
            col(PROVISIONAL_COLUMN) if PROVISIONAL_COLUMN in df.columns else lit(False)
        )
        return df.withColumn(
            "_standing", when(is_provisional, 0).otherwise(1 + wins_ties)
        )

    candidates_df = with_priority(
        bloom_filter(target_df, source_df, spec.key), wins_ties=bool(spec.recency)
    )
    versions_df = candidates_df.unionByName(
        with_priority(source_df, wins_ties=not spec.recency)
    )
    latest_df = latest_per_key(versions_df, spec.key, [*spec.recency, "_standing"])
    return bloom_filter_complement(target_df, source_df, spec.key).unionByName(
        latest_df.drop("_standing")
    )


def effective_changes(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows of ``source_df`` that would change ``target_df`` in a merge.

    ``source_df`` must have one row per non-null key. ``change_type`` is ``inserted`` or ``updated``.
    """
    key_cols = list(spec.key)
    version = struct(*(spec.recency or spec.columns))
    # Filter the target before the shuffle, so little more than the batch is shuffled.
    candidates_df = bloom_filter(target_df, source_df, key_cols)
    joined_df = source_df.join(
        candidates_df.select(*key_cols, version.alias("_old")), key_cols, "left"
    )
    old_version = col("_old")
    is_update = version > old_version if spec.recency else version != old_version
    change_type = when(old_version.isNull(), "inserted").otherwise("updated")
    return joined_df.filter(old_version.isNull() | is_update).select(
        *spec.columns, change_type.alias("change_type")
    )
