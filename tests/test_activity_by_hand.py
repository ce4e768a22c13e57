"""Test session, question and completion reports against hand-computed classroom results."""

import pytest

from examlake.reports import completion, questions, sessions, timelines
from tests import classroom
from tests.support import assert_same_rows, utc_timestamp

# One attempt revisits its first question; the other spans two sessions.
REVISIT_ATTEMPT_FILTER = "test_id = 1 AND student_id = 1"
TWO_SESSION_ATTEMPT_FILTER = "test_id = 1 AND student_id = 2"


@pytest.fixture
def with_retry(export_of):
    """Return the classroom export with its first visit (five minutes) logged and sent twice."""
    session_log = classroom.TABLES["session_log"]
    messages = classroom.TABLES["session_messages"]
    tables_with_duplicate = {
        "session_log": [*session_log, (*session_log[0][:-1], utc_timestamp("10:30"))],
        "session_messages": [*messages, (99, *messages[0][1:])],
    }
    return export_of(**classroom.TABLES | tables_with_duplicate)


def test_time_per_question_counts_raw_rows(with_retry):
    assert_same_rows(
        timelines.question_time(with_retry).filter(REVISIT_ATTEMPT_FILTER),
        [
            (
                1,
                1,
                11,
                2,
                utc_timestamp("10:00"),
                utc_timestamp("10:12"),
                12 / 60,
                12 / 60,
            ),
            (
                1,
                1,
                12,
                1,
                utc_timestamp("10:06"),
                utc_timestamp("10:10"),
                4 / 60,
                4 / 60,
            ),
            (
                1,
                1,
                13,
                1,
                utc_timestamp("10:13"),
                utc_timestamp("10:20"),
                7 / 60,
                7 / 60,
            ),
        ],
    )


def test_duration_stats_handle_visit_spanning_midnight(with_retry):
    stats_df = sessions.session_duration_stats(with_retry)
    assert_same_rows(
        stats_df.filter("student_id = 1 AND question_id IN (11, 22)"),
        [
            (1, 1, 11, 2, 12 / 60, 4 / 60, 10, 10),
            (2, 1, 22, 1, 20 / 60, 20 / 60, 23, 0),
        ],
    )


def test_timeline_deduplicates_retried_events(with_retry):
    assert_same_rows(
        timelines.visit_timeline(with_retry).filter(REVISIT_ATTEMPT_FILTER),
        [
            (1, 1, 1, 1, 11, utc_timestamp("10:00"), 5 / 60, None, 5 / 60),
            (1, 1, 2, 2, 12, utc_timestamp("10:06"), 4 / 60, 1 / 60, 10 / 60),
            (1, 1, 3, 3, 11, utc_timestamp("10:10"), 2 / 60, 0.0, 12 / 60),
            (1, 1, 4, 4, 13, utc_timestamp("10:13"), 7 / 60, 1 / 60, 20 / 60),
        ],
    )


def test_visits_are_attributed_to_latest_login(with_retry):
    logins_df = sessions.login_session_stats(with_retry).drop("session_timestamp")
    assert_same_rows(
        logins_df,
        [
            (1, 1, 1, 4, 3, 18 / 60, 0, 13),
            (2, 1, 2, 1, 1, 20 / 60, 0, 11),
            (3, 1, 2, 1, 1, 15 / 60, 0, 12),
            (4, 1, 4, 1, 1, 2 / 60, 0, 11),
            (5, 2, 1, 2, 2, 40 / 60, 1, 21),
            (6, 2, 5, 2, 2, 30 / 60, 0, 21),
            (7, 1, 5, 3, 3, 50 / 60, 1, 13),
        ],
    )


def test_inactivity_gap_starts_new_session(with_retry):
    assert_same_rows(
        sessions.infer_sessions(with_retry).filter(
            f"{REVISIT_ATTEMPT_FILTER} OR {TWO_SESSION_ATTEMPT_FILTER}"
        ),
        [
            (1, 1, 1, utc_timestamp("10:00"), utc_timestamp("10:20"), 4, 3, 18 / 60),
            (1, 2, 1, utc_timestamp("10:50"), utc_timestamp("11:10"), 1, 1, 20 / 60),
            (1, 2, 2, utc_timestamp("12:00"), utc_timestamp("12:15"), 1, 1, 15 / 60),
        ],
    )


def test_student_question_transitions_span_tests(with_retry):
    start_times = {22: "09:00", 21: "09:10", 11: "14:00", 12: "14:20", 13: "14:30"}
    visits_df = questions.distinct_visits(with_retry)
    assert visits_df.count() == 14
    assert_same_rows(
        visits_df.filter("student_id = 5"),
        [(q, 5, utc_timestamp(t)) for q, t in start_times.items()],
    )
    assert_same_rows(
        questions.question_transitions(with_retry).filter(
            "student_id = 5 AND row_num <= 3"
        ),
        [
            (5, 1, 22, utc_timestamp("09:00"), None, "No changed"),
            (5, 2, 21, utc_timestamp("09:10"), 22, "Question visited"),
            (5, 3, 11, utc_timestamp("14:00"), 21, "Question visited"),
        ],
    )


def test_counts_arrivals_and_revisits_per_question(with_retry):
    expected = [(11, 2, 1), (12, 3, 0), (13, 2, 0), (21, 2, 0), (22, 1, 0)]
    assert_same_rows(questions.question_arrivals(with_retry), expected)


def test_time_to_answer_is_measured_from_first_visit(with_retry):
    assert_same_rows(
        questions.time_to_answer(with_retry).filter(REVISIT_ATTEMPT_FILTER),
        [
            (
                1,
                1,
                11,
                111,
                True,
                utc_timestamp("10:00"),
                utc_timestamp("10:12"),
                12 / 60,
                12 / 60,
            ),
            (
                1,
                1,
                12,
                121,
                True,
                utc_timestamp("10:06"),
                utc_timestamp("10:10"),
                4 / 60,
                4 / 60,
            ),
            (
                1,
                1,
                13,
                132,
                False,
                utc_timestamp("10:13"),
                utc_timestamp("10:20"),
                7 / 60,
                7 / 60,
            ),
        ],
    )


def test_leaderboards_break_ties_by_id_and_exclude_zeros(with_retry):
    assert_same_rows(
        questions.question_leaderboards(with_retry, k=2),
        [
            *[
                ("time_spent", 1, 21, 20 / 60),
                ("time_spent", 2, 11, (12 + 20 + 20) / 3 / 60),
            ],
            *[("right", 1, 11, 3.0), ("right", 2, 12, 1.0)],
            *[("wrong", 1, 12, 1.0), ("wrong", 2, 13, 1.0)],
            ("revisited", 1, 11, 1.0),
        ],
    )


def test_slowest_questions_are_ranked_by_median_time(with_retry):
    """Question 11 (2, 7, 20 and 20 minutes) has the same median as question 13 (7 and 20)."""
    assert_same_rows(
        questions.slowest_questions_per_test(with_retry),
        [
            *[
                (1, 1, 11, 4, 13.5 / 60),
                (1, 2, 13, 2, 13.5 / 60),
                (1, 3, 12, 3, 10 / 60),
            ],
            *[(2, 1, 21, 2, 20 / 60), (2, 2, 22, 2, 15 / 60)],
        ],
    )


def test_counts_answer_changed_from_incorrect_to_correct(with_retry):
    unchanged_rows = [(question_id, 2, 0, 0, 0, 0) for question_id in (12, 13, 21, 22)]
    assert_same_rows(
        questions.answer_changes(with_retry), [(11, 4, 1, 1, 1, 0), *unchanged_rows]
    )


def test_unanswered_questions_are_flagged_if_visited(with_retry):
    assert_same_rows(
        completion.unanswered_questions(with_retry),
        [
            *[(1, 2, 12, 2, True), (1, 2, 13, 3, False)],
            *[(1, 3, 11, 1, False), (1, 3, 12, 2, False), (1, 3, 13, 3, False)],
            *[(1, 4, 11, 1, True), (1, 4, 12, 2, False), (1, 4, 13, 3, False)],
        ],
    )


def test_funnel_reports_dropoff_per_page(with_retry):
    assert_same_rows(
        completion.page_dropoff_funnel(with_retry),
        [
            *[
                (11, 1, 1, 4, 3, 1, 1 / 4),
                (12, 1, 2, 3, 2, 1, 1 / 3),
                (13, 1, 3, 2, 2, 0, 0.0),
            ],
            *[
                (22, 2, 1, 2, 2, 0, 0.0),
                (21, 2, 2, 2, 2, 1, 1 / 2),
                (31, 3, 1, 0, 0, 0, None),
            ],
        ],
    )


def test_suggested_deadlines(with_retry):
    """The submitted attempts took 18 and 50 minutes in test 1, and 40 in test 2."""
    expected = [(1, 0.5, 2, 18 / 60, 0.5, 1.0), (2, 1.0, 1, 40 / 60, 0.0, 0.75)]
    assert_same_rows(completion.deadline_fit(with_retry), expected)
