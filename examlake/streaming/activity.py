"""Streaming activity aggregations, per clock hour and per attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_estimate,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.sketches import hll_sketch
from examlake.functions.times import (
    micros_to_hours,
    format_interval,
    sum_durations,
    visit_duration_micros,
)
from examlake.operators.joins import salted_join, bloom_filter
from examlake.rules import WATERMARK_DELAY, is_on_time, is_overtime, is_valid_visit
from examlake.schema import (
    ATTEMPT_KEY,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    END_TIME,
    TIMESTAMP,
    VISIT_COLUMNS,
    VISIT_ORDER,
    TableSpec,
    partition_by_test_range,
    columns,
    visit_history_spec,
)
from examlake.sources.batches import BatchId
from examlake.sources.scratch import staged
from examlake.sources.tables import Tables
from examlake.sources.warehouse import Warehouse
from examlake.streaming.runner import Runner, upsert_and_read_groups, upsert_sink

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    columns(
        window_start=TIMESTAMP,
        log_rows=BIGINT,
        visits=BIGINT,
        tests=BIGINT,
        students=BIGINT,
        questions=BIGINT,
    ),
    key=("window_start",),
)
ATTEMPT_PROGRESS = TableSpec(
    "attempt_progress",
    columns(
        test_id=BIGINT,
        student_id=BIGINT,
        visits=BIGINT,
        questions_seen=BIGINT,
        active_hrs=DOUBLE,
        last_seen=TIMESTAMP,
        resume_question_id=BIGINT,
        overtime=BOOLEAN,
    ),
    key=tuple(ATTEMPT_KEY),
    **partition_by_test_range(),
)
ATTEMPT_VISITS = visit_history_spec("attempt_progress_visits")


def track_hourly_activity(
    log_df: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Maintain ``hourly_activity``: row counts and approximate distinct ids by visit end hour.

    Invalid, late and future-dated rows are excluded. Each window is published while still open,
    and its state is evicted once the watermark passes it.
    """
    distinct_count_columns = {
        "visits": "session_id",
        "tests": "test_id",
        "students": "student_id",
        "questions": "question_id",
    }
    hourly_df = (
        log_df.filter(is_valid_visit() & is_on_time(END_TIME, "processed_time"))
        .withWatermark(END_TIME, format_interval(WATERMARK_DELAY))
        .groupBy(window(END_TIME, "1 hour"))
        .agg(
            count("*").alias("log_rows"),
            *(
                hll_sketch_estimate(hll_sketch(id_column)).alias(name)
                for name, id_column in distinct_count_columns.items()
            ),
        )
        .withColumn("window_start", col("window.start"))
    )
    return runner.start(
        hourly_df, upsert_sink(warehouse.table(HOURLY_ACTIVITY)), "update"
    )


def _aggregate_attempt_progress(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy(*ATTEMPT_KEY).agg(
        count("*").alias("visits"),
        count_distinct("question_id").alias("questions_seen"),
        sum_durations(visit_duration_micros()).alias("active_us"),
        F.max(END_TIME).alias("last_seen"),
        F.max(struct(*VISIT_ORDER))["question_id"].alias("resume_question_id"),
    )


def _with_overtime(progress_df: DataFrame, test_df: DataFrame) -> DataFrame:
    deadlines_df = bloom_filter(
        test_df.select("test_id", "deadline"), progress_df, ["test_id"]
    )
    joined_df = salted_join(
        progress_df, deadlines_df, ["test_id"], spread_by=["student_id"]
    )
    derived_columns = {
        "active_hrs": micros_to_hours("active_us"),
        "overtime": is_overtime("active_us"),
    }
    return joined_df.withColumns(derived_columns)


def track_attempt_progress(
    log_df: DataFrame, tables: Tables, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Maintain ``attempt_progress``: pages seen, active time, resume page and overtime flag.

    Visits count however late they arrive, so the full history is stored in a table rather than in
    streaming state. Each micro-batch recomputes the affected attempts from that table, which
    makes it idempotent.
    """
    upsert_progress = upsert_sink(warehouse.table(ATTEMPT_PROGRESS))

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with staged(batch_df.distinct()) as new_visits_df:
            visits_df = upsert_and_read_groups(
                warehouse.table(ATTEMPT_VISITS), new_visits_df, ATTEMPT_KEY
            )
            with staged(_aggregate_attempt_progress(visits_df)) as progress_df:
                upsert_progress(_with_overtime(progress_df, tables.test), batch)

    return runner.start(
        log_df.filter(is_valid_visit()).select(*VISIT_COLUMNS), process_batch
    )
