"""Time-spent reports per attempt, per question and per visit.

Running sums over an attempt's questions use a regular window, because the data is already
aggregated to one row per question. Visit-level windows use ``ordered.apply_chunked_window``.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from examlake.functions.nulls import all_not_null
from examlake.functions.times import (
    DurationFn,
    elapsed,
    micros_to_hours,
    sum_durations,
    visit_duration_micros,
)
from examlake.operators import ordered
from examlake.operators.joins import HotKeySalter, skew_join
from examlake.reports import blocks
from examlake.rules import is_overtime
from examlake.schema import ATTEMPT_KEY, END_TIME, PAGE_KEY, START_TIME, VISIT_ORDER
from examlake.sources.tables import Tables


def _cumulative_question_window(in_visit_order: bool) -> WindowSpec:
    order_cols = ["first_start", "question_id"] if in_visit_order else ["question_id"]
    return Window.partitionBy(*ATTEMPT_KEY).orderBy(*order_cols)


def attempt_time(tables: Tables) -> DataFrame:
    """Return each logged attempt's active time, in exact hours and in hour boundaries crossed."""
    return blocks.attempt_totals(tables.stays).select(
        *ATTEMPT_KEY,
        "log_rows",
        col("first_start").alias("test_start_time"),
        col("last_end").alias("test_end_time"),
        micros_to_hours("active_us").alias("total_time_taken_in_hrs"),
        "boundary_hours",
    )


def question_time(tables: Tables, timer: DurationFn = elapsed) -> DataFrame:
    """Return each logged page's visit count, active time and span from first start to last end.

    A span much longer than the active time means that the student revisited the question later.
    """
    return blocks.page_totals(
        tables.session_log.filter(all_not_null(*PAGE_KEY)), timer
    ).select(
        *PAGE_KEY,
        "sessions",
        "first_start",
        "last_end",
        micros_to_hours("active_us").alias("active_hrs"),
        micros_to_hours(timer("first_start", "last_end")).alias("span_hrs"),
    )


def overtime_submissions(
    tables: Tables, timer: DurationFn = elapsed, in_visit_order: bool = False
) -> DataFrame:
    """Return the cumulative time by question for each submitted attempt, for debugging the app.

    ``test_id_of_invalid_test_app_error`` is set on rows past the deadline, where the app should
    have rejected the submission. An attempt with no log rows yields one row with null metrics.
    Questions are ordered by id, or by first visit if ``in_visit_order`` is set.
    """
    pages = blocks.page_times(tables.stays, timer)
    cumulative_us = sum_durations("active_us").over(
        _cumulative_question_window(in_visit_order)
    )
    deadlines = tables.test.select("test_id", "deadline")
    submitted_attempts = blocks.submitted_attempts(tables.test_assignment)
    return (
        skew_join(submitted_attempts, deadlines, ["test_id"], "inner")
        .join(pages.withColumn("running_us", cumulative_us), ATTEMPT_KEY, "left")
        .select(
            *PAGE_KEY,
            micros_to_hours("running_us").alias("total_test_time_in_hrs"),
            when(is_overtime("running_us"), col("test_id")).alias(
                "test_id_of_invalid_test_app_error"
            ),
            "submission_date",
        )
    )


def question_timeline(
    tables: Tables, timer: DurationFn = elapsed, in_visit_order: bool = False
) -> DataFrame:
    """Return each answered question's time spent, time to solve, time to reach and cumulative time.

    Time spent is measured from the question's first start to its last end, so it includes any time
    spent elsewhere before a revisit. Use ``visit_timeline`` for the true elapsed time.
    The cumulative time orders questions by id, or by first visit if ``in_visit_order`` is set.
    """
    deduplicated_visits = (
        tables.stays.filter(all_not_null(START_TIME, END_TIME))
        .groupBy(*PAGE_KEY, START_TIME)
        .agg(F.max(END_TIME).alias(END_TIME))
    )
    pages = (
        ordered.apply_chunked_window(
            deduplicated_visits,
            ATTEMPT_KEY,
            [START_TIME],
            earlier_end=ordered.max_strictly_before(END_TIME),
        )
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(START_TIME).alias("first_start"),
            F.max(END_TIME).alias("last_end"),
            min_by("earlier_end", START_TIME).alias("earlier_end"),
        )
    )
    span_us = timer("first_start", "last_end")
    cumulative_hrs = micros_to_hours(
        sum_durations(span_us).over(_cumulative_question_window(in_visit_order))
    )
    time_to_solve_us = timer("first_start", "answer_timestamp")
    return pages.join(tables.answer, PAGE_KEY).select(
        *PAGE_KEY,
        micros_to_hours(span_us).alias("time_taken_question_id_hrs"),
        micros_to_hours(time_to_solve_us).alias("time_taken_question_id_solved_hrs"),
        micros_to_hours(timer("earlier_end", "first_start")).alias(
            "time_taken_reach_next_question_id_hrs"
        ),
        cumulative_hrs.alias("time_taken_test_id_hrs"),
        cumulative_hrs.alias("cumulative_time_taken_in_test"),
    )


def visit_timeline(tables: Tables) -> DataFrame:
    """Return each visit's duration, gap since the previous visit and time since the test began."""
    sequenced_visits = ordered.apply_chunked_window(
        blocks.visits(tables.session_log),
        ATTEMPT_KEY,
        VISIT_ORDER,
        visit_no=ordered.position(),
        previous_end=ordered.lag(END_TIME),
        first_start=ordered.first(START_TIME),
    )
    return sequenced_visits.select(
        *ATTEMPT_KEY,
        "visit_no",
        "session_id",
        "question_id",
        START_TIME,
        micros_to_hours(visit_duration_micros()).alias("length_hrs"),
        micros_to_hours(elapsed("previous_end", START_TIME)).alias("gap_hrs"),
        micros_to_hours(elapsed("first_start", END_TIME)).alias("elapsed_hrs"),
    )


def test_stats(tables: Tables, timer: DurationFn = elapsed) -> DataFrame:
    """Build the denormalized reporting table: each log row of an assigned attempt, joined to its
    test and to the student's graded final answer to the question.

    Unstarted attempts and unassigned tests each yield one placeholder row with only the test
    columns populated.
    """
    log_df = tables.session_log.filter(all_not_null(*ATTEMPT_KEY)).select(
        *PAGE_KEY, START_TIME, END_TIME
    )
    tests = tables.test.select(
        "test_id",
        "total_questions",
        when(col("status") == 1, col("test_id")).alias("active_test"),
        when(col("status") == 0, col("test_id")).alias("inactive_test"),
    )
    assignments = tables.test_assignment.select(*ATTEMPT_KEY).distinct()
    assigned_tests = skew_join(assignments, tests, ["test_id"], "inner")
    log_counts = log_df.groupBy(*ATTEMPT_KEY).count()
    salter = HotKeySalter(log_counts)
    graded_answers = blocks.grade_answers(tables.answer, tables.choice)
    joined = (
        salter.scatter(log_df)
        .join(salter.replicate(assigned_tests), [*ATTEMPT_KEY, "salt"])
        .join(salter.replicate(graded_answers), [*PAGE_KEY, "salt"], "left")
    )

    duration_hrs = micros_to_hours(timer(START_TIME, END_TIME))
    enriched_log = joined.select(
        *tests.columns,
        "student_id",
        "question_id",
        "choice_id",
        when(col("is_right"), col("choice_id")).alias("correct_answer"),
        duration_hrs.alias("total_time_spend_per_student_per_question"),
        when(col(END_TIME) == col("answer_timestamp"), duration_hrs).alias(
            "total_time_spend_per_student_per_question_to_answer"
        ),
    )
    # Unlike an anti join, filtering on a null count lets Spark reuse the aggregate used for salting.
    unstarted_attempts = assigned_tests.join(log_counts, ATTEMPT_KEY, "left").filter(
        col("count").isNull()
    )
    unassigned_tests = tests.join(
        assignments.select("test_id").distinct(), "test_id", "left_anti"
    )
    placeholders = unstarted_attempts.select(*tests.columns).unionByName(
        unassigned_tests
    )
    return enriched_log.unionByName(placeholders, allowMissingColumns=True)
