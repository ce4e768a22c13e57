"""Tests for the main reports against hand-calculated results for the classroom dataset."""

from datetime import date

from examlake.functions.times import clock_hours
from examlake.reports import audits, completion, grading, questions, sessions, timelines
from tests.support import assert_same_rows, utc_timestamp, collect_sorted_rows

MINUTE_IN_HOURS = 1 / 60


def test_completion_kpis(classroom_export):
    assert collect_sorted_rows(completion.tests_started(classroom_export)) == [(2, 6)]
    assert collect_sorted_rows(completion.tests_completed(classroom_export)) == [(2, 3)]
    assert collect_sorted_rows(completion.tests_incomplete(classroom_export)) == [
        (1, 1, 3)
    ]


def test_attempt_time_reports_elapsed_and_boundary_hours(classroom_export):
    attempt_time_df = timelines.attempt_time(classroom_export)
    assert_same_rows(
        attempt_time_df.select(
            "test_id", "student_id", "total_time_taken_in_hrs", "boundary_hours"
        ),
        [
            (1, 1, 18 * MINUTE_IN_HOURS, 0),
            (1, 2, 35 * MINUTE_IN_HOURS, 1),
            (1, 4, 2 * MINUTE_IN_HOURS, 1),
            (1, 5, 50 * MINUTE_IN_HOURS, 0),
            (2, 1, 40 * MINUTE_IN_HOURS, 1),
            (2, 5, 30 * MINUTE_IN_HOURS, 0),
        ],
    )


def test_each_unsubmitted_attempt_has_one_reason(classroom_export):
    reasons_df = completion.incomplete_reasons(classroom_export)
    assert collect_sorted_rows(
        reasons_df.select("assignment_id", "reason", "unanswered")
    ) == [
        (2, "timed_out", 2),
        (3, "not_attempted", 3),
        (4, "unanswered", 3),
        (6, "not_submitted", 0),
    ]


def test_funnels(classroom_export):
    columns = [
        "test_id",
        "total_student_enrolled",
        "attempts_overtime",
        "avg_time_taken_per_student",
    ]
    assert_same_rows(
        completion.test_funnel(classroom_export).select(columns),
        [
            (1, 5, 2, 26.25 * MINUTE_IN_HOURS),
            (2, 2, 0, 35 * MINUTE_IN_HOURS),
            (3, 0, 0, None),
        ],
    )
    assert_same_rows(
        completion.test_funnel(classroom_export, clock_hours).select(columns),
        [(1, 5, 2, 0.5), (2, 2, 0, 0.5), (3, 0, 0, None)],
    )
    stages_df = completion.stage_funnel(classroom_export).select(
        "test_id", "stage_no", "attempts"
    )
    assert [attempts for _, _, attempts in collect_sorted_rows(stages_df)] == [
        5,
        4,
        2,
        2,
        2,
        2,
        2,
        1,
        0,
        0,
        0,
        0,
    ]


def test_ending_exactly_at_time_limit_is_not_overtime(classroom_export):
    overtime_df = timelines.overtime_submissions(classroom_export).filter(
        "student_id = 5"
    )
    assert_same_rows(
        overtime_df.select(
            "total_test_time_in_hrs", "test_id_of_invalid_test_app_error"
        ),
        [
            (20 * MINUTE_IN_HOURS, None),
            (30 * MINUTE_IN_HOURS, None),
            (50 * MINUTE_IN_HOURS, 1),
        ],
    )


def test_cumulative_time_follows_question_id_or_visit_order(classroom_export):
    for in_visit_order, expected_ids in ((False, [21, 22]), (True, [22, 21])):
        result_df = timelines.overtime_submissions(
            classroom_export, in_visit_order=in_visit_order
        )
        assert_same_rows(
            result_df.filter("test_id = 2").select(
                "question_id", "total_test_time_in_hrs"
            ),
            zip(expected_ids, [20 * MINUTE_IN_HOURS, 40 * MINUTE_IN_HOURS]),
        )


def test_revisit_extends_time_spent_on_question(classroom_export):
    timeline_df = timelines.question_timeline(classroom_export).filter(
        "test_id = 1 AND student_id = 1"
    )
    assert_same_rows(
        timeline_df.drop("test_id", "student_id", "cumulative_time_taken_in_test"),
        [
            (
                11,
                12 * MINUTE_IN_HOURS,
                12 * MINUTE_IN_HOURS,
                None,
                12 * MINUTE_IN_HOURS,
            ),
            (
                12,
                4 * MINUTE_IN_HOURS,
                4 * MINUTE_IN_HOURS,
                MINUTE_IN_HOURS,
                16 * MINUTE_IN_HOURS,
            ),
            (
                13,
                7 * MINUTE_IN_HOURS,
                7 * MINUTE_IN_HOURS,
                MINUTE_IN_HOURS,
                23 * MINUTE_IN_HOURS,
            ),
        ],
    )


def test_clock_hours_counts_only_hour_boundaries_crossed(classroom_export):
    timeline_df = timelines.question_timeline(
        classroom_export, clock_hours, in_visit_order=True
    )
    cross_midnight_df = timeline_df.filter("test_id = 2 AND student_id = 1").drop(
        "test_id", "student_id"
    )
    assert_same_rows(
        cross_midnight_df,
        [(22, 1.0, 1.0, None, 1.0, 1.0), (21, 0.0, 0.0, 0.0, 1.0, 1.0)],
    )

    stats_df = questions.question_stats(classroom_export, clock_hours)
    nonzero_time_df = stats_df.filter("max_time_to_answer > 0").select(
        "question_id", "avg_time_spent_question"
    )
    assert_same_rows(nonzero_time_df, [(11, 1 / 3), (22, 0.5)])


def test_session_statistics(classroom_export):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert collect_sorted_rows(sessions.session_stats_daily(classroom_export)) == [
        (day1, day1, 2, 4, 12, 5),
        (day1, day2, 1, 1, 1, 1),
        (day2, day2, 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(sessions.session_stats_hourly(classroom_export)) == [
        (0, 1, 1, 1, 1),
        (9, 1, 1, 2, 2),
        (10, 1, 3, 6, 3),
        (12, 1, 1, 1, 1),
        (14, 1, 1, 3, 3),
        (23, 1, 1, 1, 1),
    ]


def test_question_statistics(classroom_export):
    stats_df = questions.question_stats(classroom_export).select(
        "question_id",
        "avg_time_spent_question",
        "no_correct_ans",
        "no_incorrect_ans",
        "avg_time_correct_ans",
        "number_of_times_visited",
        "revisit_count",
    )
    assert_same_rows(
        stats_df,
        [
            (11, 52 / 3 * MINUTE_IN_HOURS, 3, 0, 52 / 3 * MINUTE_IN_HOURS, 2, 1),
            (12, 7 * MINUTE_IN_HOURS, 1, 1, 4 * MINUTE_IN_HOURS, 3, 0),
            (13, 13.5 * MINUTE_IN_HOURS, 1, 1, 20 * MINUTE_IN_HOURS, 2, 0),
            (21, 20 * MINUTE_IN_HOURS, 1, 1, 20 * MINUTE_IN_HOURS, 2, 0),
            (22, 15 * MINUTE_IN_HOURS, 1, 1, 20 * MINUTE_IN_HOURS, 1, 0),
            (31, None, 0, 0, None, 0, 0),
        ],
    )


def test_wide_table_keeps_unstarted_attempts_and_unassigned_tests(classroom_export):
    counts_df = timelines.test_stats(classroom_export, clock_hours).selectExpr(
        "count(*)",
        "count(student_id)",
        "count(total_time_spend_per_student_per_question_to_answer)",
        "count(correct_answer)",
        "sum(total_time_spend_per_student_per_question)",
    )
    assert collect_sorted_rows(counts_df) == [(16, 14, 11, 8, 3.0)]


def test_flags_actions_after_session_expiry(classroom_export):
    actions_df = audits.expired_session_actions(classroom_export).filter(
        "minutes_since_login >= 30"
    )
    assert collect_sorted_rows(
        actions_df.select("action_id", "verdict", "minutes_since_login")
    ) == [
        ("1-2-21", "bug_window", 40.0),
        ("5", "bug_window", 41.0),
        ("5-1-12", "ok", 30.0),
        ("5-1-13", "beyond", 50.0),
        ("5-2-21", "ok", 30.0),
        ("7", "beyond", 51.0),
    ]
    assert collect_sorted_rows(audits.expired_answer_impact(classroom_export)) == [
        (1, 5, 1, 2, 1),
        (2, 1, 1, 1, 1),
    ]


def test_missing_answer_is_reported_only_after_load_is_due(classroom_export):
    assert collect_sorted_rows(
        audits.failed_stores(classroom_export, utc_timestamp("12:00"))
    ) == [(1, 4, 11, "missing", 112, utc_timestamp("11:01"), None, None)]
    assert audits.failed_stores(classroom_export, utc_timestamp("11:01:05")).isEmpty()


def test_second_login_resumes_attempt(classroom_export):
    resumes_df = sessions.login_resumes(classroom_export)
    assert collect_sorted_rows(resumes_df) == [(3, 1, 2, 11, 12, 50.0, "next_page")]


def test_ties_share_a_rank(classroom_export):
    assert collect_sorted_rows(
        grading.student_rankings(classroom_export).drop("name")
    ) == [
        (1, 1, 2, 1, 100.0),
        (1, 5, 2, 1, 100.0),
        (2, 1, 1, 1, 100.0),
    ]
