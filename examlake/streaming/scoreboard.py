"""Streaming count of correct answers per question, updated whenever a student resubmits.

An arbitrarily late answer can replace an earlier one, so current answers are stored in a table
rather than in streaming state. Each micro-batch is upserted into that table, and the affected
questions are then re-aggregated from it. Both steps are idempotent, so replays are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.messages import extract_valid_events
from examlake.operators.joins import bloom_filter
from examlake.operators.keyed import latest_per_key
from examlake.reports.blocks import grade_answers
from examlake.schema import (
    BIGINT,
    END_TIME,
    PAGE_KEY,
    TEST_QUESTION_KEY,
    TIMESTAMP,
    TableSpec,
    partition_by_test_range,
    columns,
)
from examlake.sources.batches import BatchId
from examlake.sources.scratch import staged
from examlake.sources.tables import Tables
from examlake.sources.warehouse import Warehouse
from examlake.streaming.runner import Runner, upsert_and_read_groups, upsert_sink

SCOREBOARD = TableSpec(
    "question_scoreboard",
    columns(
        test_id=BIGINT,
        question_id=BIGINT,
        answers=BIGINT,
        right_answers=BIGINT,
        last_answer_time=TIMESTAMP,
    ),
    key=tuple(TEST_QUESTION_KEY),
)
CURRENT_ANSWERS = TableSpec(
    "question_scoreboard_answers",
    columns(
        **dict.fromkeys(PAGE_KEY, BIGINT), session_end_time=TIMESTAMP, choice_id=BIGINT
    ),
    key=tuple(PAGE_KEY),
    recency=(END_TIME, "choice_id"),
    **partition_by_test_range(),
)


def _count_selections(answers: DataFrame) -> DataFrame:
    """Count answers per choice, so that popular choices do not skew the grading join."""
    return answers.groupBy(*TEST_QUESTION_KEY, "choice_id").agg(
        count("*").alias("picks"), F.max(END_TIME).alias(END_TIME)
    )


def _build_scoreboard(selection_counts: DataFrame, choices: DataFrame) -> DataFrame:
    return (
        grade_answers(
            selection_counts, bloom_filter(choices, selection_counts, ["choice_id"])
        )
        .groupBy(*TEST_QUESTION_KEY)
        .agg(
            F.sum("picks").alias("answers"),
            F.sum(when(col("is_right"), col("picks")).otherwise(0)).alias(
                "right_answers"
            ),
            F.max(END_TIME).alias("last_answer_time"),
        )
    )


def track_scoreboard(
    messages: DataFrame, tables: Tables, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Maintain ``question_scoreboard`` with the total and correct answer counts per question.

    Late answers are never dropped. Whenever a question receives an answer, all of its answers are
    regraded against the current answer key.
    """
    scoreboard_sink = upsert_sink(warehouse.table(SCOREBOARD))

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with staged(
            latest_per_key(batch_df, PAGE_KEY, CURRENT_ANSWERS.recency)
        ) as latest_answers:
            answers = upsert_and_read_groups(
                warehouse.table(CURRENT_ANSWERS), latest_answers, TEST_QUESTION_KEY
            )
            with staged(_count_selections(answers)) as selection_counts:
                scoreboard_sink(
                    _build_scoreboard(selection_counts, tables.choice), batch
                )

    events = extract_valid_events(messages).filter(col("choice_id").isNotNull())
    return runner.start(events.select(*CURRENT_ANSWERS.columns), write_batch)
