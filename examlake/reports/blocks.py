"""Shared transformations and aggregations for reports.

Most aggregate a large table to one row per attempt or per page. Reports join these instead of raw
rows, which reduces duplicates and skew from high-traffic tests or runaway clients before a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    size,
    when,
)

from examlake.functions.nulls import all_not_null
from examlake.functions.times import (
    DurationFn,
    elapsed,
    count_hour_boundaries,
    sum_durations,
)
from examlake.operators.joins import skew_join
from examlake.rules import is_submitted, is_valid_visit
from examlake.schema import (
    ATTEMPT_KEY,
    END_TIME,
    PAGE_KEY,
    START_TIME,
    TEST_QUESTION_KEY,
    VISIT_COLUMNS,
)


def attempts(test_assignment: DataFrame) -> DataFrame:
    """Deduplicate assignments to one row per attempt, keeping the highest ``assignment_id``."""
    return test_assignment.groupBy(*ATTEMPT_KEY).agg(
        F.max("assignment_id").alias("assignment_id"),
        max_by("assignment_date", "assignment_id").alias("assignment_date"),
        max_by("submission_date", "assignment_id").alias("submission_date"),
    )


def submitted_attempts(test_assignment: DataFrame) -> DataFrame:
    """Return submitted attempts with their ``submission_date``."""
    return (
        attempts(test_assignment)
        .filter(is_submitted())
        .select(*ATTEMPT_KEY, "submission_date")
    )


def visits(session_log: DataFrame) -> DataFrame:
    """Return valid visits from the session log, removing duplicates from retries and replays."""
    return session_log.filter(is_valid_visit()).select(*VISIT_COLUMNS).distinct()


def _page_time_aggregates(timer: DurationFn) -> list[Column]:
    return [
        F.min(START_TIME).alias("first_start"),
        F.max(END_TIME).alias("last_end"),
        sum_durations(
            timer(START_TIME, END_TIME) * col("log_rows").cast("double")
        ).alias("active_us"),
    ]


def attempt_totals(
    stays: DataFrame, timer: DurationFn = elapsed, required: Sequence[str] = ATTEMPT_KEY
) -> DataFrame:
    """Aggregate the raw log per attempt: row count, first start, last end and active time.

    Rows with a null in any ``required`` column are excluded.
    """
    return (
        stays.filter(all_not_null(*required))
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.sum("log_rows").alias("log_rows"),
            *_page_time_aggregates(timer),
            F.sum(count_hour_boundaries(START_TIME, END_TIME) * col("log_rows")).alias(
                "boundary_hours"
            ),
        )
    )


def page_times(stays: DataFrame, timer: DurationFn = elapsed) -> DataFrame:
    """Aggregate the raw log per page, including null keys: first start, last end and active time."""
    return stays.groupBy(*PAGE_KEY).agg(*_page_time_aggregates(timer))


def page_totals(session_log: DataFrame, timer: DurationFn = elapsed) -> DataFrame:
    """Return the ``page_times`` aggregates plus each page's distinct visit count as ``sessions``."""
    grouped_by_page = session_log.withColumn("log_rows", lit(1)).groupBy(*PAGE_KEY)
    return grouped_by_page.agg(
        *_page_time_aggregates(timer), count_distinct("session_id").alias("sessions")
    )


def answer_key(choice: DataFrame) -> DataFrame:
    """Return the correct choices for each question. A question may have zero or multiple."""
    return choice.filter(col("is_correct") == 1).select("question_id", "choice_id")


def grade_answers(
    answers: DataFrame, choice: DataFrame, output_col: str = "is_right"
) -> DataFrame:
    """Add ``output_col``, true when the answer selects a correct choice for its question."""
    answer_key_df = answer_key(choice).withColumn(output_col, lit(True))
    return skew_join(answers, answer_key_df, ["question_id", "choice_id"]).fillna(
        {output_col: False}
    )


def compute_scores(answers: DataFrame, choice: DataFrame) -> DataFrame:
    """Count correct answers per attempt as ``score``. Attempts without answers are omitted."""
    return (
        grade_answers(answers, choice)
        .groupBy(*ATTEMPT_KEY)
        .agg(count_if("is_right").alias("score"))
    )


def question_counts_per_test(question: DataFrame) -> DataFrame:
    """Count ``questions`` per test. Tests without questions are omitted."""
    return question.groupBy("test_id").agg(count("*").alias("questions"))


def filter_to_test_questions(df: DataFrame, question: DataFrame) -> DataFrame:
    """Keep only rows whose question belongs to their test."""
    return skew_join(
        df, question.select(*TEST_QUESTION_KEY), TEST_QUESTION_KEY, "left_semi"
    )


def count_questions(condition: Column | None = None) -> Column:
    """Return an aggregate expression counting distinct questions in rows that match ``condition``.

    Apply it after ``filter_to_test_questions`` so the collected set is bounded by the test's question
    count. Using ``collect_set`` avoids the extra shuffle of a distinct count.
    """
    question_id = col("question_id")
    matching_id = question_id if condition is None else when(condition, question_id)
    return size(collect_set(matching_id)).cast("long")


def with_answer_counts(
    attempts_df: DataFrame, question: DataFrame, answer: DataFrame
) -> DataFrame:
    """Add the ``questions``, ``answered`` and ``unanswered`` counts to each attempt.

    Subtracting counts avoids joining every attempt to every question in its test.
    """
    answered_df = (
        filter_to_test_questions(answer, question)
        .groupBy(*ATTEMPT_KEY)
        .agg(count_questions().alias("answered"))
    )
    counts_df = skew_join(
        attempts_df.join(answered_df, ATTEMPT_KEY, "left"),
        question_counts_per_test(question),
        ["test_id"],
    )
    counts_df = counts_df.fillna(0, ["questions", "answered"])
    return counts_df.withColumn("unanswered", col("questions") - col("answered"))


def unanswered_pages(
    attempts_df: DataFrame, question: DataFrame, answer: DataFrame
) -> DataFrame:
    """Return one row per attempt and test question that has no stored answer."""
    pages_df = skew_join(
        attempts_df,
        question.select(*TEST_QUESTION_KEY, "order_id"),
        ["test_id"],
        "inner",
    )
    return pages_df.join(answer.select(*PAGE_KEY), PAGE_KEY, "left_anti")
