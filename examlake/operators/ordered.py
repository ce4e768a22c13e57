"""Window functions over partitions that are too large for one task.

A standard window sorts all rows of a key in one task, so a demo account or a stuck client would
become a straggler for the whole job. ``apply_chunked_window`` splits each key's rows into chunks and
evaluates the window within each chunk. The carry-over from other chunks is computed from one summary
row per chunk and joined back. The result equals that of the standard window.

Chunks are usually clock hours. If sampling shows a chunk to be oversized, e.g. because a client's
clock is stuck, it is range-partitioned further on the full sort keys of the sampled rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from examlake.functions.nulls import all_not_null
from examlake.functions.times import HOUR, time_bucket

# One row in this many is sampled, so an oversized chunk is split into ranges of about this size.
PART_ROWS = 8192
# The range boundaries are sent to every task. Beyond this limit, the ranges grow instead.
MAX_CHUNK_BOUNDARIES = 8191


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, decomposed into the steps that ``apply_chunked_window`` runs.

    Attributes:
        inside: Computes the chunk-local value, given the window over the chunk's rows.
        summary: Aggregates a chunk to one value, given the rows' sort key and ``inside``.
        carry: Computes the carry-over from other chunks, given their summaries and a window over them.
        combine: Computes the final value from ``inside`` and ``carry``, which is null if there is none.
        sorts: Whether ``summary`` uses the sort key, and so needs the same columns as the window.
        sees_ties: Whether rows with equal sort keys must stay in the same chunk.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    sorts: bool = False
    sees_ties: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the sum of a non-null ``value`` up to and including each row."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda *_: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def position() -> WindowMeasure:
    """Compute the 1-based row number as a bigint."""
    return running_sum(lit(1))


def first(value: Column | str) -> WindowMeasure:
    """Take ``value``, which must be non-null, from the key's first row."""
    return WindowMeasure(
        inside=lambda window: F.first(value).over(_cumulative_frame(window)),
        summary=lambda sort_key, _: min_by(value, sort_key),
        carry=lambda summary, window: F.first(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
        sorts=True,
    )


def lag(value: Column | str) -> WindowMeasure:
    """Take ``value``, which must be non-null, from the previous row. The first row gets null."""
    return WindowMeasure(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda sort_key, _: max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=coalesce,
        sorts=True,
    )


def lead(value: Column | str) -> WindowMeasure:
    """Take ``value``, which must be non-null, from the next row. The last row gets null."""
    return WindowMeasure(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda sort_key, _: min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=coalesce,
        sorts=True,
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Compute the maximum ``value`` over all preceding rows, ignoring nulls."""
    return WindowMeasure(
        inside=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda *_: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def max_strictly_before(value: Column | str) -> WindowMeasure:
    """Like ``max_before``, but exclude rows with the same sort key as the current row."""

    def compute_local_max(window: WindowSpec) -> Column:
        # Tied rows share a rank, and the preceding frame of the first contains none of the others.
        is_first_peer = rank().over(window) == row_number().over(window)
        return F.max(
            when(is_first_peer, F.max(value).over(_preceding_frame(window)))
        ).over(_cumulative_frame(window))

    return replace(max_before(value), inside=compute_local_max, sees_ties=True)


def collect_preceding(value: str, n: int) -> WindowMeasure:
    """Collect ``value`` from up to ``n`` preceding rows into an array, oldest first, keeping nulls."""
    value_struct = struct(col(value).alias("value"))

    def take_last_n(items: Column) -> Column:
        return F.slice(items, greatest(size(items) - n + 1, lit(1)), n)

    return WindowMeasure(
        inside=lambda window: collect_list(value_struct).over(
            window.rowsBetween(-n, -1)
        )["value"],
        summary=lambda sort_key, local: take_last_n(
            max_by(array_append(local, col(value)), sort_key)
        ),
        carry=lambda summary, window: flatten(
            collect_list(summary).over(window.rowsBetween(-n, -1))
        ),
        combine=lambda local, carry: take_last_n(concat(carry, local)),
        sorts=True,
    )


def _cuts(chunked_df: DataFrame, group_cols: Sequence[str], sort_key: Column) -> Column:
    """Return range boundaries: a sorted, deterministic sample of ``sort_key`` from oversized chunks."""
    # Hash the whole row, so that rows with the same ``sort_key`` are not all sampled or all skipped.
    is_sampled = pmod(xxhash64(*chunked_df.columns), lit(PART_ROWS)) == 0
    # Unlike a filter, a generator is not pushed below an upstream shuffle, so the shuffle can be reused.
    sample_df = chunked_df.select(
        *group_cols, explode(when(is_sampled, array(sort_key))).alias("_point")
    )
    counted_df = sample_df.withColumn(
        "_drawn", count("*").over(Window.partitionBy(*group_cols))
    )
    boundaries_df = (
        counted_df.filter(col("_drawn") > 2)
        .orderBy(xxhash64("_point"))
        .limit(MAX_CHUNK_BOUNDARIES)
    )
    return boundaries_df.agg(sort_array(collect_list("_point"))).scalar()


def _with_range_index(
    chunked_df: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add ``_part``, the number of boundaries at or before the row's ``sort_key``, by binary search."""

    def binary_search(boundaries: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), exponent)
            return when(
                get(boundaries, next_index - 1) <= sort_key, next_index
            ).otherwise(index)

        exponents = sequence(log2(size(boundaries)).cast("int"), lit(0))
        return aggregate(exponents, lit(0), advance)

    range_index = coalesce(transform(array("_cuts"), binary_search)[0], lit(0))
    with_boundaries_df = chunked_df.withColumn(
        "_cuts", _cuts(chunked_df, group_cols, sort_key)
    )
    return with_boundaries_df.withColumn("_part", range_index).drop("_cuts")


def cut(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    chunk: Column | None = None,
    keep_ties: bool = False,
) -> DataFrame:
    """Sample the rows and add ``_chunk`` and ``_part``, as the first step of ``apply_chunked_window``.

    Several ``apply_chunked_window`` calls on the result share that sample. They may filter the result,
    add more keys and omit trailing columns of ``order_by``. Set ``keep_ties`` if any of their measures
    has ``sees_ties`` set.
    """
    chunk = time_bucket(order_by[0], HOUR) if chunk is None else chunk
    group_cols = [*key_cols, "_chunk"]
    chunked_df = df.filter(all_not_null(*key_cols)).withColumn(
        "_chunk", coalesce(chunk, lit(0))
    )
    tie_breaker = [] if keep_ties else [xxhash64(*df.columns)]
    return _with_range_index(
        chunked_df, group_cols, struct(*group_cols, *order_by, *tie_breaker)
    )


def apply_chunked_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    chunk: Column | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each of ``measures``, computed over each key's rows sorted by ``order_by``.

    Args:
        df: The input rows. If they come from ``cut``, their existing chunks are reused.
        key_cols: The window's partition columns. Rows with a null in any of them are
            dropped.
        order_by: Ascending sort columns. The first may be null only if it is null in all rows of a key.
            Large groups of ties are split by their other columns, so keep those that distinguish them.
        chunk: A bigint that is non-decreasing along ``order_by``. Defaults to the clock hour of the
            first sort column.
    """
    if "_part" not in df.columns:
        keep_ties = any(measure.sees_ties for measure in measures.values())
        df = cut(df, key_cols, order_by, chunk, keep_ties=keep_ties)
    group_cols = [*key_cols, "_chunk", "_part"]
    # Dropping nulls here stops the join from adding a filter to one side, so both share their input.
    chunked_df = df.filter(all_not_null(*key_cols))
    if any(measure.sorts for measure in measures.values()):
        # Repartition so that one shuffle serves both the windows and the summaries.
        chunked_df = chunked_df.repartition(*group_cols)

    local_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    local_df = chunked_df.withColumns(
        {
            f"_inside_{name}": measure.inside(local_window)
            for name, measure in measures.items()
        }
    )

    summaries_df = local_df.groupBy(*group_cols).agg(
        *(
            measure.summary(struct(*order_by), col(f"_inside_{name}")).alias(name)
            for name, measure in measures.items()
        )
    )
    summary_window = Window.partitionBy(*key_cols).orderBy("_chunk", "_part")
    carry_cols = {
        f"_carry_{name}": measure.carry(col(name), summary_window)
        for name, measure in measures.items()
    }
    carry_df = (
        summaries_df.withColumns(carry_cols)
        .drop(*measures)
        .dropna("all", subset=list(carry_cols))
    )

    return local_df.join(carry_df, group_cols, "left").select(
        *df.drop("_chunk", "_part").columns,
        *(
            measure.combine(col(f"_inside_{name}"), col(f"_carry_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def as_of_join(
    df: DataFrame,
    marks: DataFrame,
    key_cols: Sequence[str],
    left_time_col: str,
    right_time_col: str,
) -> DataFrame:
    """Left join each row to its key's latest row in ``marks`` at or before ``left_time_col``.

    Timestamp ties in ``marks`` go to the row whose other columns are greatest. The two sides are
    unioned and sorted instead of being joined pairwise, so the work is linear in the row count.
    """
    value_cols = [
        name for name in marks.columns if name not in (*key_cols, right_time_col)
    ]
    deduplicated_marks_df = (
        marks.filter(all_not_null(right_time_col))
        .groupBy(*key_cols, col(right_time_col).alias(left_time_col))
        .agg(F.max(struct(right_time_col, *value_cols)).alias("_mark"))
    )
    timeline_df = df.unionByName(
        deduplicated_marks_df, allowMissingColumns=True
    ).withColumn("_is_row", col("_mark").isNull())
    matched_df = apply_chunked_window(
        timeline_df, key_cols, [left_time_col, "_is_row"], _latest=max_before("_mark")
    )
    return matched_df.filter("_is_row").select(*df.columns, "_latest.*")
