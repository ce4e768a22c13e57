"""Completion reports: started and completed attempt counts, funnels and drop-off reasons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from examlake.functions.times import (
    DAY,
    MINUTE,
    DurationFn,
    elapsed,
    micros_to_hours,
    sum_durations,
    utc_date,
    visit_duration_micros,
)
from examlake.operators.joins import skew_join
from examlake.operators.quantiles import medians, nearest_rank, values_at_positions
from examlake.reports import blocks
from examlake.rules import is_overtime, is_submitted, is_valid_visit
from examlake.schema import ATTEMPT_KEY, PAGE_KEY, TEST_QUESTION_KEY, VISIT_ORDER
from examlake.sources.tables import Tables


def _is_started() -> Column:
    return col("log_rows").isNotNull()


def _attempt_log_totals(stays: DataFrame, timer: DurationFn) -> DataFrame:
    """Aggregate the session log per attempt.

    Rows with a null ``student_id`` are kept because they still show that a test was started.
    """
    totals = blocks.attempt_totals(stays, timer, required=["test_id"])
    return totals.select(*ATTEMPT_KEY, "log_rows", "first_start", "active_us")


def _attempts_with_log_totals(tables: Tables, timer: DurationFn = elapsed) -> DataFrame:
    """Left-join assigned attempts to their log totals, which are null for unstarted attempts."""
    assigned = blocks.attempts(tables.test_assignment)
    return assigned.join(
        tables.summary(_attempt_log_totals, timer), ATTEMPT_KEY, "left"
    )


def _with_deadline(attempts: DataFrame, tables: Tables) -> DataFrame:
    """Add the test's ``deadline`` to each attempt, dropping attempts with no matching test."""
    return skew_join(
        attempts, tables.test.select("test_id", "deadline"), ["test_id"], "inner"
    )


def _count_tests_and_attempts(df: DataFrame, suffix: str) -> DataFrame:
    per_test = (
        df.filter(col("test_id").isNotNull())
        .groupBy("test_id")
        .agg(count_distinct("student_id").alias("attempts"))
    )
    return per_test.agg(
        count("*").alias(f"tests_{suffix}"),
        coalesce(F.sum("attempts"), lit(0)).alias(f"attempts_{suffix}"),
    )


def tests_started(tables: Tables) -> DataFrame:
    """Return one row counting the distinct tests and attempts in the session log."""
    return _count_tests_and_attempts(
        tables.summary(_attempt_log_totals, elapsed), "started"
    )


def tests_completed(tables: Tables) -> DataFrame:
    """Return one row counting the distinct tests and attempts with a submitted assignment."""
    return _count_tests_and_attempts(
        tables.test_assignment.filter(is_submitted()), "completed"
    )


def tests_incomplete(tables: Tables, timer: DurationFn = elapsed) -> DataFrame:
    """Return one row summarizing unsubmitted attempts.

    Counts tests with an overtime attempt, tests with an unstarted attempt, and questions left
    unanswered in at least one attempt. The three counts may overlap.
    """
    unsubmitted = _attempts_with_log_totals(tables, timer).filter(~is_submitted())
    per_test = (
        _with_deadline(unsubmitted, tables)
        .groupBy("test_id")
        .agg(
            count("*").alias("attempts"),
            bool_or(is_overtime("active_us")).alias("overtime"),
            bool_or(~_is_started()).alias("unattempted"),
        )
    )
    # A question was skipped if and only if its answer count is below its test's attempt count.
    open_attempts = blocks.attempts(tables.test_assignment).filter(~is_submitted())
    answer_counts = (
        skew_join(tables.answer, open_attempts, ATTEMPT_KEY, "left_semi")
        .groupBy(*TEST_QUESTION_KEY)
        .agg(count_distinct("student_id").alias("answered"))
    )
    per_question = tables.question.join(
        answer_counts, TEST_QUESTION_KEY, "left"
    ).fillna(0, ["answered"])
    flags = (
        per_test.join(per_question, "test_id", "left")
        .groupBy("test_id", "overtime", "unattempted")
        .agg(count_if(col("answered") < col("attempts")).alias("unanswered"))
    )
    return flags.agg(
        count_if("overtime").alias("number_of_overtime_test"),
        count_if("unattempted").alias("number_of_unattempted_test"),
        coalesce(F.sum("unanswered"), lit(0)).alias("unanswered_questions_count"),
    )


def incomplete_reasons(tables: Tables) -> DataFrame:
    """Label each unsubmitted attempt with the first matching reason: ``not_attempted``,
    ``timed_out``, ``unanswered`` or ``not_submitted``, which includes failed submit calls.
    """
    unsubmitted = _attempts_with_log_totals(tables).filter(~is_submitted())
    with_counts = blocks.with_answer_counts(unsubmitted, tables.question, tables.answer)
    reason = (
        when(~_is_started(), "not_attempted")
        .when(is_overtime("active_us"), "timed_out")
        .when(col("unanswered") > 0, "unanswered")
        .otherwise("not_submitted")
    )
    return _with_deadline(with_counts, tables).select(
        *ATTEMPT_KEY,
        "assignment_id",
        reason.alias("reason"),
        micros_to_hours("active_us").alias("active_hrs"),
        "unanswered",
    )


def unanswered_questions(tables: Tables) -> DataFrame:
    """Return assigned questions with no stored answer, flagging those the student viewed."""
    assigned = tables.test_assignment.select(*ATTEMPT_KEY).distinct()
    viewed_pages = (
        tables.session_log.select(*PAGE_KEY).distinct().withColumn("viewed", lit(True))
    )
    return (
        blocks.unanswered_pages(assigned, tables.question, tables.answer)
        .join(viewed_pages, PAGE_KEY, "left")
        .fillna({"viewed": False})
        .select(*PAGE_KEY, "order_id", "viewed")
    )


def test_funnel(tables: Tables, timer: DurationFn = elapsed) -> DataFrame:
    """Return enrolled, submitted, overtime and unattempted counts per test, with the mean active
    time of started attempts.

    The ``attempts_*`` columns count attempts. The four columns ending in ``_test`` are 1 if the
    test has any such attempt, so that a dashboard can sum them into counts of tests.
    """
    count_exprs = {
        "total_student_enrolled": count("*"),
        "attempts_submitted": count_if(is_submitted()),
        "attempts_unsubmitted": count_if(~is_submitted()),
        "attempts_overtime": count_if(is_overtime("active_us")),
        "attempts_unattempted": count_if(~_is_started()),
    }
    per_test = (
        _with_deadline(_attempts_with_log_totals(tables, timer), tables)
        .groupBy("test_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            try_divide(sum_durations("active_us"), count_if(_is_started())).alias(
                "mean_us"
            ),
        )
    )

    def has_any(count_col: str) -> Column:
        return (col(count_col) > 0).cast("long")

    return (
        tables.test.join(per_test, "test_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "test_id",
            when(col("status") == 1, col("test_id")).alias("active_test_id"),
            when(col("status") == 0, col("test_id")).alias("inactive_test_id"),
            "total_questions",
            col("deadline").alias("max_time_test"),
            "total_student_enrolled",
            has_any("attempts_submitted").alias("total_submitted_test"),
            has_any("attempts_unsubmitted").alias("total_unsubmitted_test"),
            has_any("attempts_overtime").alias("test_failed_number_of_overtime_test"),
            has_any("attempts_unattempted").alias("number_of_unattempted_test"),
            micros_to_hours("mean_us").alias("avg_time_taken_per_student"),
            "attempts_submitted",
            "attempts_unsubmitted",
            "attempts_overtime",
            "attempts_unattempted",
        )
    )


def stage_funnel(tables: Tables) -> DataFrame:
    """Return attempt counts and conversion rates, with one row per test and funnel stage.

    The stages are enrolled, started, fully answered and submitted. Each counts only attempts that
    passed all previous stages.
    """
    is_fully_answered = _is_started() & (col("unanswered") == 0)
    stages = {
        "enrolled": lit(True),
        "started": _is_started(),
        "fully_answered": is_fully_answered,
        "submitted": is_fully_answered & is_submitted(),
    }
    per_test = (
        blocks.with_answer_counts(
            _attempts_with_log_totals(tables), tables.question, tables.answer
        )
        .groupBy("test_id")
        .agg(*(count_if(condition).alias(stage) for stage, condition in stages.items()))
    )
    prev_counts = [lit(None), *map(col, stages)]
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("attempts"),
            try_divide(stage, prev_count).alias("rate_from_previous"),
            try_divide(stage, "enrolled").alias("rate_from_enrolled"),
        )
        for stage_no, (stage, prev_count) in enumerate(
            zip(stages, prev_counts), start=1
        )
    ]
    all_tests = tables.test.join(per_test, "test_id", "left").fillna(0, list(stages))
    return all_tests.select("test_id", inline(array(*stage_structs)))


def page_dropoff_funnel(tables: Tables) -> DataFrame:
    """Count the students who reached, answered and dropped off at each question."""
    pages = (
        tables.session_log.filter(is_valid_visit())
        .groupBy(*PAGE_KEY)
        .agg(F.max(struct(*VISIT_ORDER)).alias("last_visit"))
    )
    answered = (
        tables.answer.select(*PAGE_KEY).distinct().withColumn("has_answer", lit(True))
    )
    is_last_page = col("last_visit") == F.max("last_visit").over(
        Window.partitionBy(*ATTEMPT_KEY)
    )
    per_question = (
        pages.join(answered, PAGE_KEY, "left")
        .withColumn("is_last_page", is_last_page)
        .join(blocks.submitted_attempts(tables.test_assignment), ATTEMPT_KEY, "left")
        .groupBy(*TEST_QUESTION_KEY)
        .agg(
            count("*").alias("reached"),
            count("has_answer").alias("answered"),
            count_if(col("is_last_page") & ~is_submitted()).alias("stopped_here"),
        )
    )
    count_cols = ["reached", "answered", "stopped_here"]
    return (
        tables.question.join(per_question, TEST_QUESTION_KEY, "left")
        .fillna(0, count_cols)
        .select("question_id", "test_id", "order_id", *count_cols)
        .withColumn("stop_rate", try_divide("stopped_here", "reached"))
    )


def assignment_cohorts(tables: Tables) -> DataFrame:
    """Return started and submitted counts and the median time to start per assignment date."""
    attempts = _attempts_with_log_totals(tables).withColumns(
        {
            "assigned_date": utc_date("assignment_date"),
            "wait_us": elapsed("assignment_date", "first_start"),
        }
    )
    submitted_within_24h = elapsed("assignment_date", "submission_date") <= DAY
    counts = attempts.groupBy("assigned_date").agg(
        count("*").alias("attempts"),
        count("first_start").alias("started"),
        count_if(is_submitted()).alias("submitted"),
        count_if(submitted_within_24h).alias("submitted_within_24h"),
    )
    median_waits = medians(attempts, ["assigned_date"], "wait_us").select(
        "assigned_date", micros_to_hours("median").alias("median_hrs_to_start")
    )
    return counts.join(median_waits, "assigned_date", "left")


def deadline_fit(
    tables: Tables, percent: int = 95, step: int = 15 * MINUTE
) -> DataFrame:
    """Return duration statistics for each test's submitted attempts, with a suggested deadline.

    Durations exclude retries and invalid rows. ``suggested_deadline`` is the duration at percentile
    ``percent``, rounded up to a multiple of ``step``.
    """
    durations = (
        blocks.visits(tables.session_log)
        .groupBy(*ATTEMPT_KEY)
        .agg(F.sum(visit_duration_micros()).alias("active_us"))
        .join(
            blocks.submitted_attempts(tables.test_assignment), ATTEMPT_KEY, "left_semi"
        )
    )
    overtime = (
        _with_deadline(durations, tables)
        .groupBy("test_id", "deadline")
        .agg(avg(is_overtime("active_us").cast("int")).alias("share_overtime"))
    )
    positions = {"median": nearest_rank(50), "most": nearest_rank(percent)}
    return overtime.join(
        values_at_positions(durations, ["test_id"], "active_us", positions), "test_id"
    ).select(
        "test_id",
        "deadline",
        col("size").alias("attempts"),
        micros_to_hours("median").alias("median_hrs"),
        "share_overtime",
        micros_to_hours(ceil(col("most") / step) * step).alias("suggested_deadline"),
    )
