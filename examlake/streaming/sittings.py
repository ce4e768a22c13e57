"""Sessionizes streaming visits into sittings, which close when no page is opened for 30 minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.times import (
    micros_to_hours,
    format_interval,
    sum_durations,
    visit_duration_micros,
)
from examlake.operators.thinning import pre_deduplicate
from examlake.rules import (
    SITTING_INACTIVITY_GAP,
    WATERMARK_DELAY,
    is_on_time,
    is_valid_visit,
)
from examlake.schema import (
    ATTEMPT_KEY,
    BIGINT,
    DOUBLE,
    END_TIME,
    START_TIME,
    TIMESTAMP,
    VISIT_COLUMNS,
    TableSpec,
    columns,
)
from examlake.sources.tables import empty_table
from examlake.sources.warehouse import Warehouse
from examlake.streaming.runner import Runner

SITTINGS = TableSpec(
    "sittings",
    columns(
        test_id=BIGINT,
        student_id=BIGINT,
        first_start=TIMESTAMP,
        last_end=TIMESTAMP,
        visits=BIGINT,
        active_hrs=DOUBLE,
    ),
)


def _to_sittings(session_windows: DataFrame) -> DataFrame:
    return session_windows.select(
        *ATTEMPT_KEY,
        col("session_window.start").alias("first_start"),
        col("max").alias("last_end"),
        col("count").alias("visits"),
        micros_to_hours("sum").alias("active_hrs"),
    )


def track_sittings(
    session_log: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Append each sitting to ``sittings`` once no on-time visit can extend it."""
    visits = session_log.filter(
        is_valid_visit() & is_on_time(START_TIME, "processed_time")
    ).select(*VISIT_COLUMNS)
    session_windows = (
        pre_deduplicate(visits, VISIT_COLUMNS)
        .withWatermark(START_TIME, format_interval(WATERMARK_DELAY))
        .dropDuplicates()
        .groupBy(
            *ATTEMPT_KEY,
            session_window(START_TIME, format_interval(SITTING_INACTIVITY_GAP)),
        )
        # The state store names these fields after their aggregate functions, so the aliases match.
        .agg(
            F.max(END_TIME).alias("max"),
            count("*").alias("count"),
            sum_durations(visit_duration_micros()).alias("sum"),
        )
    )
    return runner.start(_to_sittings(session_windows), warehouse.log(SITTINGS).append)


def read_open_sittings(spark: SparkSession, runner: Runner) -> DataFrame:
    """Read the sittings that ``track_sittings`` has not yet closed from its state store."""
    if not runner.has_run(spark):
        return empty_table(spark, SITTINGS)
    return _to_sittings(runner.state(spark, operator=0).select("value.*"))
