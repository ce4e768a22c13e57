"""Registry of reports that depend only on the stored tables, keyed by output table name."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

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
from examlake.sources.tables import Tables

Report = Callable[[Tables], DataFrame]


def index_by_name(*reports: Report) -> dict[str, Report]:
    """Return a mapping from function name to report."""
    return {report.__name__: report for report in reports}


DAILY_REPORTS: Mapping[str, Report] = index_by_name(
    completion.tests_started,
    completion.tests_completed,
    completion.tests_incomplete,
    completion.test_funnel,
    timelines.overtime_submissions,
    timelines.question_timeline,
    questions.question_stats,
)
ON_DEMAND_REPORTS: Mapping[str, Report] = index_by_name(
    completion.incomplete_reasons,
    completion.unanswered_questions,
    completion.stage_funnel,
    completion.page_dropoff_funnel,
    completion.assignment_cohorts,
    completion.deadline_fit,
    timelines.attempt_time,
    timelines.question_time,
    timelines.visit_timeline,
    timelines.test_stats,
    sessions.session_stats_daily,
    sessions.session_stats_hourly,
    sessions.session_duration_stats,
    sessions.login_session_stats,
    sessions.login_resumes,
    sessions.infer_sessions,
    questions.question_leaderboards,
    questions.distinct_visits,
    questions.question_transitions,
    questions.question_arrivals,
    questions.time_to_answer,
    questions.slowest_questions_per_test,
    questions.approx_question_time_quantiles,
    questions.answer_changes,
    grading.attempt_scores,
    grading.paper_keys,
    grading.test_score_distribution,
    grading.student_rankings,
    grading.student_progress,
    grading.choice_distribution,
    grading.suspect_answer_keys,
    grading.question_discrimination,
    grading.test_reliability,
    audits.expired_session_actions,
    audits.expired_answer_impact,
    audits.rule_violations,
    audits.answer_consistency_audit,
    audits.catalog_audit,
    audits.foreign_key_audit,
    audits.topic_log_reconciliation,
    traffic.ingestion_lag_hourly,
    traffic.ingestion_outages,
    traffic.peak_concurrency,
    traffic.overlapping_visits,
    traffic.rolling_active_students,
    copying.answer_copying_pairs,
    copying.answer_copying_groups,
)
