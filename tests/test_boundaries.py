"""Tests for boundary conditions that randomly generated data is unlikely to cover."""

from datetime import date

import pytest

from examlake.operators import ordered
from examlake.reports import completion, questions, traffic
from examlake.rules import answer_id
from tests.support import (
    assert_matches_sql_definition,
    utc_timestamp,
    collect_sorted_rows,
)


def test_one_day_submission_window_is_inclusive(export_of):
    submission_times = [utc_timestamp("08:00", 1), utc_timestamp("08:00:00.000001", 1)]
    assignments = [
        (i, 1, i, utc_timestamp("08:00"), submitted_at)
        for i, submitted_at in enumerate(submission_times)
    ]
    cohorts_df = completion.assignment_cohorts(export_of(test_assignment=assignments))
    assert collect_sorted_rows(cohorts_df) == [(date(2024, 1, 1), 2, 0, 2, 1, None)]


def test_total_duration_equal_to_time_limit_is_not_a_timeout(export_of):
    """Summing three 0.1-hour durations as doubles would exceed 0.3 due to floating-point error."""
    visit = (
        1,
        1,
        1,
        1,
        utc_timestamp("10:00"),
        utc_timestamp("10:06"),
        utc_timestamp("10:07"),
    )
    export = export_of(
        test=[(1, 1, 0.3, 1)],
        test_assignment=[(1, 1, 1, None, None)],
        session_log=[visit] * 3,
    )
    assert collect_sorted_rows(completion.incomplete_reasons(export)) == [
        (1, 1, 1, "not_submitted", 0.3, 0)
    ]


def test_rolling_seven_day_window_excludes_student_on_eighth_day(export_of):
    student_days = [(1, 0), (2, 6), (2, 7)]
    log_rows = [
        (
            1,
            1,
            student_id,
            1,
            utc_timestamp("10:00", day),
            None,
            utc_timestamp("10:00", day),
        )
        for student_id, day in student_days
    ]
    result_df = traffic.rolling_active_students(export_of(session_log=log_rows))
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (1, 1, 1),
        (1, 2, 1),
        (1, 1, 0),
    ]


def test_row_with_null_start_extends_page_time_but_is_not_counted_as_visit(export_of):
    page_views = [
        *[(1, 1, 1, utc_timestamp("10:00"), utc_timestamp("10:15"))] * 2,
        (1, 1, 1, utc_timestamp("10:00"), None),
        (1, 1, 2, utc_timestamp("10:15"), utc_timestamp("10:30")),
        (1, 1, 1, utc_timestamp("11:00"), utc_timestamp("11:15")),
        (None, 1, 2, utc_timestamp("11:15"), utc_timestamp("11:30")),
        (1, 1, None, utc_timestamp("11:20"), utc_timestamp("11:30")),
        (1, None, 2, utc_timestamp("11:25"), utc_timestamp("11:30")),
        (1, 1, 1, utc_timestamp("11:30"), utc_timestamp("11:45")),
        (1, 1, 1, None, utc_timestamp("12:00")),
        (1, 1, 2, None, None),
    ]
    export = export_of(
        question=[(question_id, 1, None, question_id) for question_id in (1, 2, 3)],
        choice=[(1, 1, None, 1)],
        answer=[("1-1-1", 1, 1, 1, 1, utc_timestamp("10:30"))] * 2,
        session_log=[
            (1, *page_view, utc_timestamp("12:00")) for page_view in page_views
        ],
    )
    assert sorted(collect_sorted_rows(questions.question_stats(export))) == [
        (1, 2.0, 2.0, 0.5, 0.5, 2, 0, 0.5, 0.5, 2, 1),
        (2, None, None, None, None, 0, 0, None, None, 2, 0),
        (3, None, None, None, None, 0, 0, None, None, 0, 0),
    ]


@pytest.mark.parametrize("part_rows", [1, 3])
def test_question_stats_are_independent_of_partition_boundaries(
    disorderly_export, monkeypatch, part_rows
):
    monkeypatch.setattr(ordered, "PART_ROWS", part_rows)
    stats_df = questions.question_stats(disorderly_export)
    assert_matches_sql_definition(stats_df, "question_stats", disorderly_export.folder)


def test_answer_ids_with_same_digits_do_not_collide(spark):
    keys_df = spark.sql(
        "VALUES (1, 23, 4), (12, 3, 4) AS t(student_id, test_id, question_id)"
    )
    assert collect_sorted_rows(keys_df.select(answer_id())) == [
        ("1-23-4",),
        ("12-3-4",),
    ]
