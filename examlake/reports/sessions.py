"""Session statistics by day, hour, page, login and inferred session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from examlake.functions.nulls import all_not_null
from examlake.functions.times import (
    elapsed,
    micros_to_hours,
    minutes,
    time_bucket,
    sum_durations,
    utc_date,
    utc_hour,
    visit_duration_micros,
)
from examlake.operators import ordered
from examlake.operators.joins import skew_join
from examlake.reports import blocks
from examlake.rules import LOGIN_TTL, SITTING_INACTIVITY_GAP
from examlake.schema import ATTEMPT_KEY, END_TIME, PAGE_KEY, START_TIME, VISIT_ORDER
from examlake.sources.tables import Tables


def _page_aggregates() -> list[Column]:
    return [
        count_distinct("test_id").alias("no_of_tests_per_day"),
        count_distinct("student_id").alias("no_of_students_per_day"),
        F.sum("sessions").alias("total_sessions"),
        count_distinct("question_id").alias("no_of_questions_per_day"),
    ]


def session_stats_daily(tables: Tables) -> DataFrame:
    """Count tests, students, visits and questions by each page's first start and last end date."""
    return (
        blocks.page_totals(tables.session_log)
        .groupBy(
            utc_date("first_start").alias("session_start_date"),
            utc_date("last_end").alias("session_end_date"),
        )
        .agg(*_page_aggregates())
    )


def session_stats_hourly(tables: Tables) -> DataFrame:
    """Count tests, students, visits and questions by hour of day, across all days.

    Repeat visits to a question are attributed to the hour of the attempt's first visit to it.
    """
    start_hour = utc_hour("first_start").alias("session_start_hour")
    return (
        blocks.page_totals(tables.session_log)
        .groupBy(start_hour)
        .agg(*_page_aggregates())
    )


def session_duration_stats(tables: Tables) -> DataFrame:
    """Return each page's visit count, total and mean duration, and hour-of-day range."""
    return (
        tables.session_log.filter(all_not_null(*PAGE_KEY))
        .groupBy(*PAGE_KEY)
        .agg(
            count_distinct("session_id").alias("sessions"),
            micros_to_hours(sum_durations(visit_duration_micros())).alias(
                "total_time_taken_in_hrs"
            ),
            micros_to_hours(avg(visit_duration_micros())).alias("avg_taken_in_hrs"),
            F.min(utc_hour(START_TIME)).alias("start_hour"),
            F.max(utc_hour(END_TIME)).alias("end_hour"),
        )
    )


def login_session_stats(tables: Tables) -> DataFrame:
    """Return each login's visit count, active time, visits past expiry and page to resume on.

    A visit is attributed to the attempt's latest login at or before its start, even if expired.
    """
    logins = tables.user_session_log.dropna()
    visits_with_login = ordered.as_of_join(
        blocks.visits(tables.session_log),
        logins,
        ATTEMPT_KEY,
        START_TIME,
        "session_timestamp",
    )
    login_stats = visits_with_login.groupBy("user_session_id").agg(
        count("*").alias("visits"),
        count_distinct("question_id").alias("questions"),
        micros_to_hours(sum_durations(visit_duration_micros())).alias("active_hrs"),
        count_if(elapsed("session_timestamp", END_TIME) > LOGIN_TTL).alias(
            "expired_visits"
        ),
        max_by("question_id", struct(*VISIT_ORDER)).alias("resume_question_id"),
    )
    return logins.join(login_stats, "user_session_id", "left").fillna(
        0, ["visits", "questions", "active_hrs", "expired_visits"]
    )


def infer_sessions(tables: Tables, gap: int = SITTING_INACTIVITY_GAP) -> DataFrame:
    """Sessionize visits by inactivity gap, for use when logins were not recorded.

    A new session begins when a visit starts more than ``gap`` microseconds after the start of the
    attempt's previous visit.
    """
    # A time bucket as wide as the gap cannot contain a session boundary. Pre-aggregating to one row
    # per page and bucket bounds each attempt's window partition, regardless of its visit count.
    page_buckets = (
        blocks.visits(tables.session_log)
        .groupBy(*PAGE_KEY, time_bucket(START_TIME, gap).alias("period"))
        .agg(
            F.min(START_TIME).alias("first_start"),
            F.max(START_TIME).alias("last_start"),
            F.max(END_TIME).alias("last_end"),
            count("*").alias("visits"),
            sum_durations(visit_duration_micros()).alias("active_us"),
        )
    )
    window = Window.partitionBy(*ATTEMPT_KEY).orderBy("first_start", "question_id")
    previous_start = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(elapsed(previous_start, "first_start") <= gap, 0).otherwise(
        1
    )
    return (
        page_buckets.withColumn("opens", new_session_flag)
        .withColumn("session_no", F.sum("opens").over(window))
        .groupBy(*ATTEMPT_KEY, "session_no")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_end").alias("last_end"),
            F.sum("visits").alias("visits"),
            count_distinct("question_id").alias("questions"),
            micros_to_hours(sum_durations("active_us")).alias("active_hrs"),
        )
    )


def login_resumes(tables: Tables) -> DataFrame:
    """Return the pages visited just before and after each login that resumed an attempt.

    The app should return a student to the page they left. The ``outcome`` is ``same_page`` if it
    did, ``next_page`` if they resumed on the following page, and otherwise ``other_page``.
    """
    transitions = ordered.apply_chunked_window(
        blocks.visits(tables.session_log),
        ATTEMPT_KEY,
        VISIT_ORDER,
        before=ordered.lag(struct(START_TIME, END_TIME, "question_id")),
    ).filter(col("before").isNotNull())
    resumes = (
        ordered.as_of_join(
            transitions,
            tables.user_session_log,
            ATTEMPT_KEY,
            START_TIME,
            "session_timestamp",
        )
        .filter(col("before")[START_TIME] < col("session_timestamp"))
        .select(
            "user_session_id",
            *ATTEMPT_KEY,
            col("before.question_id").alias("left_question_id"),
            col("question_id").alias("resumed_question_id"),
            minutes(elapsed(col("before")[END_TIME], START_TIME)).alias(
                "break_minutes"
            ),
        )
    )
    with_page_numbers = resumes
    for prefix in ("left", "resumed"):
        page_numbers = tables.question.select(
            "test_id",
            col("question_id").alias(f"{prefix}_question_id"),
            col("order_id").cast("long").alias(f"{prefix}_page"),
        )
        with_page_numbers = skew_join(
            with_page_numbers, page_numbers, ["test_id", f"{prefix}_question_id"]
        )
    outcome = (
        when(col("resumed_question_id") == col("left_question_id"), "same_page")
        .when(col("resumed_page") == col("left_page") + 1, "next_page")
        .otherwise("other_page")
    )
    return with_page_numbers.select(*resumes.columns, outcome.alias("outcome"))
