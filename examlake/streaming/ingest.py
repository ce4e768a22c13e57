"""Stateless streaming ingestion jobs. Late events are never dropped."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.messages import decode_messages, extract_valid_events
from examlake.ingest import checks
from examlake.ingest.load import select_row_per_key
from examlake.operators.joins import bloom_filter
from examlake.rules import answer_id
from examlake.schema import (
    ANSWER,
    END_TIME,
    PAGE_KEY,
    SESSION_MESSAGES,
    VISIT_COLUMNS,
    TableSpec,
)
from examlake.sources.batches import BatchId
from examlake.sources.dated_log import (
    DATED_SESSION_LOG,
    with_event_date,
    get_event_dates,
    filter_by_dates,
)
from examlake.sources.lake import Lake
from examlake.sources.landing import LandingFolders
from examlake.sources.quarantine import Quarantine
from examlake.sources.scratch import staged
from examlake.sources.tables import Tables
from examlake.sources.warehouse import Warehouse
from examlake.streaming.runner import Runner, cached

# Source of processed_time: micro-batch time ("clock"), message time ("arrival"), or a fixed timestamp.
ProcessedTimeMode = Literal["clock", "arrival"] | datetime


def _processed_time(time_mode: ProcessedTimeMode) -> Column:
    if isinstance(time_mode, datetime):
        return lit(time_mode)
    return {"clock": current_timestamp(), "arrival": col("msg_time")}[time_mode]


def to_log_rows(events: DataFrame) -> DataFrame:
    """Convert events that have a ``processed_time`` to session log rows."""
    return with_event_date(events.select(*VISIT_COLUMNS, "processed_time"))


def to_answer_rows(events: DataFrame) -> DataFrame:
    """Convert events that have a choice to answer rows, timestamped with the visit's end time."""
    return events.filter(col("choice_id").isNotNull()).select(
        answer_id().alias("answer_id"),
        *PAGE_KEY,
        "choice_id",
        col(END_TIME).alias("answer_timestamp")
    )


def land_messages(
    messages: DataFrame, landing: LandingFolders, runner: Runner
) -> StreamingQuery:
    """Copy raw messages to the landing folder to preserve them beyond the topic's retention period."""
    return runner.start(messages, landing.sink(SESSION_MESSAGES).append)


def quarantine_messages(
    messages: DataFrame, quarantine: Quarantine, runner: Runner
) -> StreamingQuery:
    """Quarantine invalid messages with their raw payload and error reason for later repair."""

    def write_batch(invalid_df: DataFrame, batch: BatchId) -> None:
        with cached(invalid_df):
            quarantine.add(SESSION_MESSAGES, invalid_df, batch)

    return runner.start(
        decode_messages(messages).filter(col("error_reason").isNotNull()), write_batch
    )


def ingest_visits(
    messages: DataFrame,
    lake: Lake,
    runner: Runner,
    time_mode: ProcessedTimeMode = "clock",
) -> StreamingQuery:
    """Append valid messages to the session log, and land those with a choice as answers.

    Invalid messages are quarantined. All three sinks are idempotent per micro-batch, so a crash
    between writes neither loses nor duplicates rows. Set ``time_mode`` to ``"arrival"`` for a
    backlog; otherwise downstream jobs will treat all of it as late data.
    """
    is_valid = col("error_reason").isNull()
    decoded = (
        decode_messages(messages).withColumn(
            "processed_time", _processed_time(time_mode)
        )
        # Only the quarantine needs the raw payload, so avoid caching it for valid rows.
        .withColumn("msg_value", when(~is_valid, col("msg_value")))
    )

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            lake.silver.log(DATED_SESSION_LOG).append(
                to_log_rows(batch_df.filter(is_valid)), batch
            )
            lake.bronze.sink(ANSWER).append(
                to_answer_rows(batch_df.filter(is_valid)), batch
            )
            lake.quarantine.add(SESSION_MESSAGES, batch_df.filter(~is_valid), batch)

    return runner.start(decoded, write_batch)


def replay_topic(
    messages: DataFrame,
    silver: Warehouse,
    runner: Runner,
    time_mode: ProcessedTimeMode = "arrival",
) -> StreamingQuery:
    """Backfill the session log from the topic, appending each missing visit once.

    Each micro-batch is anti-joined against the log's matching date partitions, including rows
    added by earlier micro-batches. If messages are read in arrival order, a visit therefore gets
    its ``processed_time`` from its first message, and a second replay appends nothing.
    """

    def write_batch(events: DataFrame, batch: BatchId) -> None:
        deduplicated = events.groupBy(*VISIT_COLUMNS).agg(
            F.min("processed_time").alias("processed_time")
        )
        with staged(deduplicated) as visits:
            logged_visits = bloom_filter(
                filter_by_dates(silver.dated_session_log, get_event_dates(visits)),
                visits,
                VISIT_COLUMNS,
            )
            missing_visits = visits.join(
                logged_visits.select(*VISIT_COLUMNS).distinct(),
                VISIT_COLUMNS,
                "left_anti",
            )
            silver.log(DATED_SESSION_LOG).append(to_log_rows(missing_visits), batch)

    timestamped_events = extract_valid_events(messages).withColumn(
        "processed_time", _processed_time(time_mode)
    )
    return runner.start(timestamped_events, write_batch)


class _PrunedParentTables(Tables):
    """Stored tables, Bloom-filtered to approximately the rows that a small batch references.

    Foreign key checks on a micro-batch then scan the parent tables' keys without shuffling them.
    """

    def __init__(self, batch: DataFrame, stored: Tables):
        super().__init__(stored.spark)
        self._batch = batch
        self._stored = stored

    def read(self, spec: TableSpec) -> DataFrame:
        return bloom_filter(self._stored.read(spec), self._batch, spec.key)


def load_answers(
    answers: DataFrame, warehouse: Warehouse, quarantine: Quarantine, runner: Runner
) -> StreamingQuery:
    """Validate landed answers against the current parent tables and upsert them as they arrive.

    The latest answer wins regardless of arrival order, so the upsert is idempotent and does not
    need to read the stored answers. Rows are marked as provisional so that compaction does not
    let them win ties against later rows.
    """
    table = warehouse.table(ANSWER)

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with staged(
            checks.check_batch(
                batch_df, ANSWER, _PrunedParentTables(batch_df, warehouse)
            )
        ) as checked_df:
            quarantine.add(ANSWER, checks.rejected_rows(checked_df, ANSWER), batch)
            table.upsert(select_row_per_key(checked_df, ANSWER), provisional=True)
        table.compact_if_due()

    return runner.start(answers, write_batch)
