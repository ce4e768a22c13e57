"""Joins the visit and login streams and alerts on answers submitted without a valid login.

An answer can be evaluated once the watermark of both streams has passed it. Until then it is
buffered, along with recent logins, in a state table that holds about two hours of traffic. Each
micro-batch evaluates the answers that are due with an as-of join, which splits skewed attempts and
stays linear when a client logs in repeatedly. A stream-stream join would do neither.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.messages import extract_valid_events
from examlake.functions.times import elapsed
from examlake.operators.ordered import as_of_join
from examlake.rules import BUG_WINDOW_END, LOGIN_TTL, WATERMARK_DELAY, is_on_time
from examlake.schema import (
    ATTEMPT_KEY,
    BIGINT,
    END_TIME,
    INT,
    PAGE_KEY,
    STRING,
    TIMESTAMP,
    TableSpec,
    columns,
)
from examlake.sources.batches import BatchId
from examlake.sources.scratch import staged
from examlake.sources.warehouse import Warehouse
from examlake.streaming.runner import Runner

_EVENT_SCHEMA = columns(
    msg_partition=INT,
    msg_offset=BIGINT,
    test_id=BIGINT,
    student_id=BIGINT,
    question_id=BIGINT,
    answer_timestamp=TIMESTAMP,
    login_time=TIMESTAMP,
)
# Each row is either an answer or a login; the other event type's timestamp is null.
RECENT_EVENTS = TableSpec("login_alerts_recent", _EVENT_SCHEMA)
LOGIN_ALERTS = TableSpec("login_alerts", _EVENT_SCHEMA).with_columns(alert=STRING)


def _global_watermark(events_df: DataFrame) -> Column:
    """Return the lower of the two stream watermarks in epoch micros; null until both have data."""
    max_times_df = events_df.agg(
        *(unix_micros(F.max(c)) for c in ("answer_timestamp", "login_time"))
    )
    max_times = list(max_times_df.first())
    return lit(None if None in max_times else min(max_times) - WATERMARK_DELAY).cast(
        "long"
    )


def _is_before(time_column: str, cutoff_micros: Column) -> Column:
    return coalesce(unix_micros(time_column) < cutoff_micros, lit(False))


def _build_alerts(events_df: DataFrame, is_due: Column) -> DataFrame:
    answers_df = events_df.filter(is_due).drop("login_time")
    logins_df = events_df.select(*ATTEMPT_KEY, "login_time")
    login_age = elapsed("login_time", "answer_timestamp")
    in_bug_window = login_age <= BUG_WINDOW_END
    return (
        as_of_join(answers_df, logins_df, ATTEMPT_KEY, "answer_timestamp", "login_time")
        .filter(login_age.isNull() | (login_age > LOGIN_TTL))
        .withColumn(
            "alert", when(in_bug_window, "bug_window").otherwise("no_recent_login")
        )
        .withColumn("login_time", when(in_bug_window, col("login_time")))
    )


def emit_login_alerts(
    messages_df: DataFrame, logins_df: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Append to ``login_alerts`` each answer whose latest login had expired or is missing.

    An alert is written only once both streams are an hour past the answer, so a delayed login does
    not cause a false positive. Its type is ``bug_window`` if the login was at most 45 minutes old.
    """
    state_table = warehouse.table(RECENT_EVENTS)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        buffered_df = state_table.read()
        on_time_df = batch_df.filter(
            ~_is_before("answer_timestamp", _global_watermark(buffered_df))
        )
        # Replays are idempotent: rows already buffered are deduplicated, and alerts already
        # appended are skipped.
        with staged(buffered_df.unionByName(on_time_df).distinct()) as events_df:
            watermark = _global_watermark(events_df)
            is_due = _is_before("answer_timestamp", watermark)
            is_evictable = _is_before("login_time", watermark - BUG_WINDOW_END)
            warehouse.log(LOGIN_ALERTS).append(_build_alerts(events_df, is_due), batch)
            state_table.replace(events_df.filter(~is_due & ~is_evictable))

    answers_df = (
        extract_valid_events(messages_df)
        .filter(col("choice_id").isNotNull() & is_on_time(END_TIME, "msg_time"))
        .select(
            "msg_partition",
            "msg_offset",
            *PAGE_KEY,
            col(END_TIME).alias("answer_timestamp")
        )
    )
    login_events_df = logins_df.dropna().select(
        *ATTEMPT_KEY, col("session_timestamp").alias("login_time")
    )
    return runner.start(
        answers_df.unionByName(login_events_df, allowMissingColumns=True), process_batch
    )


def pending_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts that ``emit_login_alerts`` will write unless a delayed login arrives."""
    return _build_alerts(
        warehouse.read(RECENT_EVENTS), col("answer_timestamp").isNotNull()
    )
