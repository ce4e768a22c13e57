"""Deduplicates retried visit messages in the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.messages import extract_valid_events
from examlake.functions.times import elapsed, format_interval
from examlake.rules import MAX_DELAY, WATERMARK_DELAY, is_on_time
from examlake.schema import BIGINT, END_TIME, INT, TIMESTAMP, TableSpec, columns
from examlake.sources.warehouse import Warehouse
from examlake.streaming.runner import Runner

UNIQUE_VISITS = TableSpec(
    "unique_visits",
    columns(
        msg_partition=INT,
        msg_offset=BIGINT,
        session_id=BIGINT,
        test_id=BIGINT,
        student_id=BIGINT,
        question_id=BIGINT,
        choice_id=BIGINT,
        session_start_time=TIMESTAMP,
        session_end_time=TIMESTAMP,
    ),
)


def first_arrivals(events: DataFrame, retry_gap: int = MAX_DELAY) -> DataFrame:
    """Return an update-mode stream of events whose ``session_id`` was not seen in the prior ``retry_gap``.

    Every retry, dropped or not, resets the gap, which Spark's built-in deduplication cannot
    express. Instead, this uses sliding windows of two halves, each ``retry_gap`` long. Only the
    first event in the second half can be emitted, and only the last event in the first half can
    suppress it. State per window is therefore constant in size, and each event is emitted in the
    micro-batch in which it arrives.
    """
    windowed_events = (
        events.withColumn("batch_time", current_timestamp())
        .withWatermark("msg_time", format_interval(WATERMARK_DELAY))
        .withColumn(
            "window",
            window(
                "msg_time", format_interval(2 * retry_gap), format_interval(retry_gap)
            ),
        )
    )
    in_second_half = elapsed("window.start", "msg_time") >= retry_gap
    event_struct = struct("batch_time", "msg_time", *UNIQUE_VISITS.columns)
    window_state = windowed_events.groupBy("session_id", "window").agg(
        F.min(when(in_second_half, event_struct)).alias("first"),
        F.max(when(~in_second_half, col("msg_time"))).alias("heard_before"),
        F.max("batch_time").alias("updated"),
    )
    is_new = col("first.batch_time") == col("updated")
    is_retry = coalesce(
        elapsed("heard_before", "first.msg_time") <= retry_gap, lit(False)
    )
    return (
        window_state.filter(is_new & ~is_retry)
        .select("first.*")
        .select(*UNIQUE_VISITS.columns)
    )


def deduplicate_visits(
    messages: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Append the first occurrence of each visit to ``unique_visits``, ignoring late messages."""
    events = extract_valid_events(messages).filter(is_on_time(END_TIME, "msg_time"))
    return runner.start(
        first_arrivals(events), warehouse.log(UNIQUE_VISITS).append, "update"
    )
