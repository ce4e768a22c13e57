"""Entry points for running reports and audits on an export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from examlake.plans.sandbox import LAST_LOAD
from examlake.reports import (
    audits,
    completion,
    copying,
    grading,
    questions,
    sessions,
    timelines,
    traffic,
)
from examlake.schema import CHOICE
from examlake.sources.landing import ExportedLanding
from examlake.sources.tables import Export


def tests_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started tests and attempts."""
    return completion.tests_started(Export(spark, data_dir))


def tests_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submitted tests and attempts."""
    return completion.tests_completed(Export(spark, data_dir))


def tests_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tests with timed-out or unstarted attempts, and unanswered questions."""
    return completion.tests_incomplete(Export(spark, data_dir))


def incomplete_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each unsubmitted attempt was not completed."""
    return completion.incomplete_reasons(Export(spark, data_dir))


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assigned question that has no answer, and whether it was viewed."""
    return completion.unanswered_questions(Export(spark, data_dir))


def test_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise enrolments, submissions, overtime, no-shows and mean duration per test."""
    return completion.test_funnel(Export(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled, started, fully answered and submitted attempts per test."""
    return completion.stage_funnel(Export(spark, data_dir))


def page_dropoff_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many students reached, answered and dropped off at each question."""
    return completion.page_dropoff_funnel(Export(spark, data_dir))


def assignment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise started and submitted attempts by assignment date."""
    return completion.assignment_cohorts(Export(spark, data_dir))


def deadline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test's time limit with the time its students needed."""
    return completion.deadline_fit(Export(spark, data_dir))


def attempt_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each attempt."""
    return timelines.attempt_time(Export(spark, data_dir))


def question_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time spent per attempt and question."""
    return timelines.question_time(Export(spark, data_dir))


def overtime_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running time of submitted attempts, flagged where it exceeds the time limit."""
    return timelines.overtime_submissions(Export(spark, data_dir))


def question_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time on page, time to solve and time to reach for each answered question."""
    return timelines.question_timeline(Export(spark, data_dir))


def visit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's duration, preceding gap and elapsed time since the test started."""
    return timelines.visit_timeline(Export(spark, data_dir))


def session_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests, students, visits and questions by start and end date."""
    return sessions.session_stats_daily(Export(spark, data_dir))


def session_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tests, students, visits and questions by hour of day."""
    return sessions.session_stats_hourly(Export(spark, data_dir))


def session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts and durations per page."""
    return sessions.session_duration_stats(Export(spark, data_dir))


def login_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the activity in each login session, including the page to resume on."""
    return sessions.login_session_stats(Export(spark, data_dir))


def infer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits based on inactivity gaps."""
    return sessions.infer_sessions(Export(spark, data_dir))


def login_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each new login resumed on the student's last visited page."""
    return sessions.login_resumes(Export(spark, data_dir))


def question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise time spent, correct and incorrect answers, arrivals and revisits per question."""
    return questions.question_stats(Export(spark, data_dir))


def question_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten questions by time spent, correct answers, incorrect answers and revisits."""
    return questions.question_leaderboards(Export(spark, data_dir))


def distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated student visits to question pages."""
    return questions.distinct_visits(Export(spark, data_dir))


def question_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's transitions between question pages."""
    return questions.question_transitions(Export(spark, data_dir))


def question_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each question's revisits and direct arrivals from another question."""
    return questions.question_arrivals(Export(spark, data_dir))


def time_to_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each answer with its grade and response time."""
    return questions.time_to_answer(Export(spark, data_dir))


def slowest_questions_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three questions with the highest median time in each test."""
    return questions.slowest_questions_per_test(Export(spark, data_dir))


def approx_question_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of visit duration per question."""
    return questions.approx_question_time_quantiles(Export(spark, data_dir))


def answer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often answers to each question are resubmitted and whether they improve."""
    return questions.answer_changes(Export(spark, data_dir))


def attempt_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every attempt against the answer key."""
    return grading.attempt_scores(Export(spark, data_dir))


def paper_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answer key for each test."""
    return grading.paper_keys(Export(spark, data_dir))


def test_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score distribution for each test."""
    return grading.test_score_distribution(Export(spark, data_dir))


def student_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's score, rank and percentile within a test."""
    return grading.student_rankings(Export(spark, data_dir))


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's results over time, relative to other students."""
    return grading.student_progress(Export(spark, data_dir))


def regrade_after_key_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores that would change under the incoming answer key corrections."""
    export = Export(spark, data_dir)
    return grading.regrade_after_key_change(
        export, ExportedLanding(export).read(CHOICE)
    )


def choice_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each choice was selected and how well the students who chose it scored."""
    return grading.choice_distribution(Export(spark, data_dir))


def suspect_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions where higher-scoring students agree on a choice that is not in the answer key."""
    return grading.suspect_answer_keys(Export(spark, data_dir))


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item difficulty and discrimination statistics for each question."""
    return grading.question_discrimination(Export(spark, data_dir))


def test_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal consistency of each test."""
    return grading.test_reliability(Export(spark, data_dir))


def expired_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each answer and submission by the time since the latest login."""
    return audits.expired_session_actions(Export(spark, data_dir))


def expired_answer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-attempt score impact of answers accepted on an expired login."""
    return audits.expired_answer_impact(Export(spark, data_dir))


def failed_stores(
    spark: SparkSession, data_dir: str, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Find answers sent before ``last_load`` that are missing or stale in the stored table."""
    return audits.failed_stores(Export(spark, data_dir), last_load)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages opened out of order and tests submitted with unanswered questions."""
    return audits.rule_violations(Export(spark, data_dir))


def answer_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies in stored answers that foreign key checks do not detect."""
    return audits.answer_consistency_audit(Export(spark, data_dir))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in tests, answer keys and student accounts."""
    return audits.catalog_audit(Export(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values for each foreign key."""
    return audits.foreign_key_audit(Export(spark, data_dir))


def topic_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the session log to find lost or duplicated visits."""
    return audits.topic_log_reconciliation(Export(spark, data_dir))


def ingestion_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session log's ingestion lag by hour."""
    return traffic.ingestion_lag_hourly(Export(spark, data_dir))


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which visits ended but nothing was written to the log."""
    return traffic.ingestion_outages(Export(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently open pages per hour."""
    return traffic.peak_concurrency(Export(spark, data_dir))


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with multiple pages open concurrently."""
    return traffic.overlapping_visits(Export(spark, data_dir))


def rolling_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day and first-time active students."""
    return traffic.rolling_active_students(Export(spark, data_dir))


def answer_copying_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students who give the same incorrect answers at the same time."""
    return copying.answer_copying_pairs(Export(spark, data_dir))


def answer_copying_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into the connected components formed by suspected copying pairs."""
    return copying.answer_copying_groups(Export(spark, data_dir))
