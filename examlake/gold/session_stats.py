"""Incremental refresh of the published session statistics, intended to run every hour or two.

A page is attributed to the period of its earliest start time, so a late-arriving visit can move it
to another period, and distinct counts are not additive. The job therefore stores every page's
visits, plus a page count per period for each entity (test, student or question). A refresh reads
only the new log rows, retracts the affected pages' previous contributions from the entity counts
and adds their current ones. A distinct count changes when an entity count moves to or from zero.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from examlake.functions.times import utc_date, utc_hour
from examlake.operators.joins import semi_join, bloom_filter
from examlake.reports import blocks
from examlake.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    PAGE_KEY,
    STRING,
    VISIT_COLUMNS,
    TableSpec,
    columns,
    visit_history_spec,
)
from examlake.sources.dated_log import filter_logged_since
from examlake.sources.partitions import partitions_of
from examlake.sources.scratch import staged
from examlake.sources.warehouse import Table, Warehouse

_MEASURE_COLUMNS = {
    "no_of_tests_per_day": BIGINT,
    "no_of_students_per_day": BIGINT,
    "total_sessions": BIGINT,
    "no_of_questions_per_day": BIGINT,
}
_DATE_COLUMNS = {"session_start_date": DATE, "session_end_date": DATE}
# A period is a (start date, end date) pair, or an hour of day when by_hour is true.
_PERIOD_COLUMNS = {"by_hour": BOOLEAN, **_DATE_COLUMNS, "session_start_hour": INT}
_ENTITY_KINDS = ("test", "student", "question")

DAILY_STATS = TableSpec(
    "session_stats_daily", columns(**_DATE_COLUMNS, **_MEASURE_COLUMNS)
)
HOURLY_STATS = TableSpec(
    "session_stats_hourly", columns(session_start_hour=INT, **_MEASURE_COLUMNS)
)
PAGE_VISITS = visit_history_spec("session_stats_visits")
ENTITY_COUNTS = TableSpec(
    "session_stats_tallies",
    columns(**_PERIOD_COLUMNS, kind=STRING, id=BIGINT, pages=BIGINT),
    key=(*_PERIOD_COLUMNS, "kind", "id"),
    partition_by="week",
    partition_rule="coalesce(string(trunc(session_start_date, 'week')), 'undated')",
)
TOTALS = TableSpec(
    "session_stats_totals", columns(**_PERIOD_COLUMNS, pages=BIGINT, **_MEASURE_COLUMNS)
)
# The three tables above cannot be updated atomically, so this one records whether they are in sync.
CONSISTENCY = TableSpec("session_stats_consistency", columns(is_consistent=BOOLEAN))


def _aggregate_entity_counts(pages: DataFrame) -> DataFrame:
    """Aggregate signed page totals into ``pages`` and ``sessions`` deltas per period and entity."""
    null_date = lit(None).cast(DATE)
    null_hour = lit(None).cast(INT)
    periods = (
        (lit(False), utc_date("first_start"), utc_date("last_end"), null_hour),
        (lit(True), null_date, null_date, utc_hour("first_start")),
    )
    period_structs = (
        struct(*period).cast(columns(**_PERIOD_COLUMNS)) for period in periods
    )
    ids_by_kind = create_map(
        *(map_arg for kind in _ENTITY_KINDS for map_arg in (lit(kind), f"{kind}_id"))
    )
    return (
        pages.select("*", inline(array(*period_structs)))
        .select("*", explode(ids_by_kind).alias("kind", "id"))
        .groupBy(*ENTITY_COUNTS.key)
        .agg(
            F.sum("sign").alias("pages"), expr("sum(sign * sessions)").alias("sessions")
        )
    )


def _totals(tallies: DataFrame, pages_before: Column) -> DataFrame:
    """Aggregate entity count deltas into measure deltas per period."""
    was_present = pages_before > 0
    is_present = pages_before + col("pages") > 0
    distinct_delta = when(
        col("id").isNotNull(), is_present.cast(INT) - was_present.cast(INT)
    )

    def sum_for_kind(value: Column, kind: str) -> Column:
        return coalesce(F.sum(when(col("kind") == kind, value)), lit(0))

    return tallies.groupBy(*_PERIOD_COLUMNS).agg(
        sum_for_kind(col("pages"), "test").alias("pages"),
        sum_for_kind(col("sessions"), "test").alias("total_sessions"),
        *(
            sum_for_kind(distinct_delta, kind).alias(f"no_of_{kind}s_per_day")
            for kind in _ENTITY_KINDS
        ),
    )


def _signed_page_totals(visits: DataFrame, sign: int) -> DataFrame:
    return blocks.page_totals(visits).withColumn("sign", lit(sign))


def _read_matching_rows(table: Table, keys_df: DataFrame, on: list[str]) -> DataFrame:
    """Semi-join ``table`` with ``keys_df`` using ``on``, reading only the relevant partitions."""
    candidates_df = bloom_filter(
        table.read(partitions_of(keys_df, table.spec)), keys_df, on
    )
    return semi_join(candidates_df, keys_df.select(*on).distinct(), on)


def _full_refresh(log_df: DataFrame, gold: Warehouse) -> None:
    gold.table(PAGE_VISITS).replace(log_df.select(*VISIT_COLUMNS).distinct())
    with staged(
        _aggregate_entity_counts(_signed_page_totals(gold.read(PAGE_VISITS), 1))
    ) as counts_df:
        gold.table(ENTITY_COUNTS).replace(counts_df)
        gold.table(TOTALS).replace(_totals(counts_df, lit(0)))


def _incremental_refresh(new_log_df: DataFrame, gold: Warehouse) -> None:
    visits_table = gold.table(PAGE_VISITS)
    counts_table = gold.table(ENTITY_COUNTS)
    key_cols = list(ENTITY_COUNTS.key)
    with (
        staged(new_log_df.select(*VISIT_COLUMNS).distinct()) as new_df,
        # A Bloom filter false positive includes all of that page's visits, so it cancels out below.
        staged(
            bloom_filter(
                visits_table.read(partitions_of(new_df, PAGE_VISITS)), new_df, PAGE_KEY
            )
        ) as old_df,
        staged(
            _aggregate_entity_counts(
                _signed_page_totals(old_df, -1).union(
                    _signed_page_totals(old_df.union(new_df), 1)
                )
            )
        ) as deltas_df,
    ):
        stored_df = _read_matching_rows(
            counts_table, deltas_df, key_cols
        ).withColumnRenamed("pages", "before")
        sum_exprs = (
            F.sum(name).alias(name) for name in ("before", "pages", "sessions")
        )
        combined_df = deltas_df.unionByName(stored_df, allowMissingColumns=True).fillna(
            0, ["before"]
        )
        with staged(combined_df.groupBy(*key_cols).agg(*sum_exprs)) as merged_df:
            counts_table.upsert(
                merged_df.withColumn("pages", col("before") + col("pages"))
            )
            totals_df = gold.read(TOTALS).unionByName(_totals(merged_df, col("before")))
            sum_exprs = (
                F.sum(name).alias(name) for name in ("pages", *_MEASURE_COLUMNS)
            )
            gold.table(TOTALS).replace(
                totals_df.groupBy(*_PERIOD_COLUMNS).agg(*sum_exprs).filter("pages > 0")
            )
        visits_table.upsert(new_df)
    visits_table.compact_if_due()
    counts_table.compact_if_due()


def _mark(gold: Warehouse, is_consistent: bool) -> None:
    single_row_df = gold.spark.range(1, numPartitions=1)
    gold.table(CONSISTENCY).replace(
        single_row_df.withColumn("is_consistent", lit(is_consistent))
    )


def refresh_session_stats(
    log_df: DataFrame, gold: Warehouse, since: datetime | None = None
) -> None:
    """Refresh ``session_stats_daily`` and ``session_stats_hourly`` from the session log.

    Args:
        since: Time of the previous refresh. Rows processed at or after it are treated as new,
            regardless of event time. An earlier value only adds work, so leave a margin for the
            micro-batch that was in flight. If omitted, or if the previous refresh was
            interrupted, everything is rebuilt from the full log.
    """
    is_incremental = (
        since and not gold.read(CONSISTENCY).filter("is_consistent").isEmpty()
    )
    _mark(gold, is_consistent=False)
    if is_incremental:
        _incremental_refresh(filter_logged_since(log_df, since), gold)
    else:
        _full_refresh(log_df, gold)
    _mark(gold, is_consistent=True)
    gold.table(DAILY_STATS).replace(gold.read(TOTALS).filter("NOT by_hour"))
    gold.table(HOURLY_STATS).replace(gold.read(TOTALS).filter("by_hour"))


def with_refresh_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each daily row in ``after`` as ``new``, ``changed`` or ``same`` relative to ``before``."""

    def to_structs(table: DataFrame, measures_alias: str) -> DataFrame:
        return table.select(
            struct(*_DATE_COLUMNS).alias("dates"),
            struct(*_MEASURE_COLUMNS).alias(measures_alias),
        )

    old, new = col("old"), col("new")
    status = when(old.isNull(), "new").when(old == new, "same").otherwise("changed")
    joined_df = to_structs(after, "new").join(
        to_structs(before, "old"), "dates", "left"
    )
    return joined_df.select("dates.*", "new.*", status.alias("refresh_status"))
