"""Tests for scores and item statistics against hand-calculated results for small datasets."""

from math import sqrt

import pytest

from examlake.reports import grading
from examlake.schema import CHOICE
from tests.support import assert_same_rows, utc_timestamp, create_df

# For question q, choice 10q + 1 is correct and choice 10q + 2 is incorrect.
CHOICE_ROWS = [(10 * q + k, q, "", int(k == 1)) for q in (1, 2, 3) for k in (1, 2)]
# One character per question: R = right, W = wrong, - = unanswered.
MARKS_BY_STUDENT = {1: "RRR", 2: "RRW", 3: "RWR", 4: "RW-", 5: "WWW"}


def make_answer_rows(marks_by_student: dict[int, str], test_id: int = 1) -> list[tuple]:
    return [
        (
            f"{student_id}-{test_id}-{q}",
            test_id,
            student_id,
            q,
            10 * q + (1 if mark == "R" else 2),
            None,
        )
        for student_id, marks in marks_by_student.items()
        for q, mark in enumerate(marks, start=1)
        if mark != "-"
    ]


@pytest.fixture
def sheet(export_of):
    """Build an export with five submitted attempts and a sixth student reassigned after submitting."""
    submitted_assignments = [
        (student_id, 1, student_id, None, utc_timestamp("12:00"))
        for student_id in range(1, 7)
    ]
    return export_of(
        student=[(1, "Ada", None)],
        question=[(q, 1, "", 4 - q) for q in (1, 2, 3)],
        choice=CHOICE_ROWS,
        test_assignment=[*submitted_assignments, (7, 1, 6, None, None)],
        answer=make_answer_rows(MARKS_BY_STUDENT),
    )


def test_attempt_scores(sheet):
    assert_same_rows(
        grading.attempt_scores(sheet),
        [
            (1, 1, True, 3, 3, 3, 1.0),
            (1, 2, True, 3, 3, 2, 2 / 3),
            (1, 3, True, 3, 3, 2, 2 / 3),
            (1, 4, True, 3, 2, 1, 1 / 3),
            (1, 5, True, 3, 3, 0, 0.0),
            (1, 6, False, 3, 0, 0, 0.0),
        ],
    )


def test_answer_keys(sheet):
    assert_same_rows(
        grading.paper_keys(sheet), [(1, 1, 3, 11), (1, 2, 2, 21), (1, 3, 1, 31)]
    )


def test_score_distribution(sheet):
    expected = (1, 5, 1.6, sqrt(1.3), 0, 1.0, 2.0, 2.0, 3)
    assert_same_rows(grading.test_score_distribution(sheet), [expected])


def test_tied_students_share_a_rank_and_leave_a_gap(sheet):
    assert_same_rows(
        grading.student_rankings(sheet),
        [
            (1, 1, "Ada", 3, 1, 100.0),
            (1, 2, None, 2, 2, 80.0),
            (1, 3, None, 2, 2, 80.0),
            (1, 4, None, 1, 4, 40.0),
            (1, 5, None, 0, 5, 20.0),
        ],
    )


def test_choice_distribution(sheet):
    assert_same_rows(
        grading.choice_distribution(sheet),
        [
            (11, 1, 1, 4, 0.8, 2.0),
            (12, 1, 0, 1, 0.2, 0.0),
            (21, 2, 1, 2, 0.4, 2.5),
            (22, 2, 0, 3, 0.6, 1.0),
            (31, 3, 1, 2, 0.5, 2.5),
            (32, 3, 0, 2, 0.5, 1.0),
        ],
    )


def test_discrimination_is_item_rest_correlation(sheet):
    assert_same_rows(
        grading.question_discrimination(sheet),
        [
            (1, 1, 5, 0.8, 0.16 / sqrt(0.16 * 0.56)),
            (1, 2, 5, 0.4, 0.12 / sqrt(0.24 * 0.56)),
            (1, 3, 4, 0.5, 0.125 / sqrt(0.25 * 0.6875)),
        ],
    )


def test_reliability_counts_unanswered_question_as_incorrect(sheet):
    assert_same_rows(
        grading.test_reliability(sheet), [(1, 5, 3, 1.04, 1.5 * (1 - 0.64 / 1.04))]
    )


def test_regrade_applies_only_corrections_that_pass_load_validation(spark, sheet):
    swapped_key_rows = [(21, 2, "", 0), (22, 2, "", 1)]
    conflicting_rows = [(12, 1, "a", 1), (12, 1, "b", 1)]
    corrections_df = create_df(
        spark, CHOICE.schema, swapped_key_rows + conflicting_rows
    )
    regraded_df = grading.regrade_after_key_change(sheet, corrections_df)
    decreased_scores = [(1, 1, 3, 2, 0, 1), (1, 2, 2, 1, 0, 1)]
    increased_scores = [(1, 3, 2, 3, 1, 0), (1, 4, 1, 2, 1, 0), (1, 5, 0, 1, 1, 0)]
    assert_same_rows(regraded_df, decreased_scores + increased_scores)


def test_progress_skips_test_where_all_scores_are_zero(export_of):
    marks_by_test = {4: "RW", 3: "RR", 2: "WW", 1: "RW"}
    export = export_of(
        choice=CHOICE_ROWS,
        answer=[
            row
            for test_id, marks in marks_by_test.items()
            for row in make_answer_rows(dict(enumerate(marks)), test_id)
        ],
        test_assignment=[
            (2 * t + s, t, s, None, utc_timestamp("12:00", -t))
            for t in marks_by_test
            for s in (0, 1)
        ],
    )
    assert_same_rows(
        grading.student_progress(export)
        .filter("student_id = 0")
        .drop("submission_date"),
        [
            (0, 4, 1, 1, 2.0, None, 2.0),
            (0, 3, 2, 1, 1.0, 2.0, 1.5),
            (0, 2, 3, 0, None, 1.0, 1.5),
            (0, 1, 4, 1, 2.0, None, 1.5),
        ],
    )


@pytest.mark.parametrize(
    ("many", "few", "expected"),
    [("WR", "RW", [(1, 12, 5, 1.0, 2, 0.0)]), ("WW", "RR", [])],
)
def test_answer_key_is_flagged_only_if_higher_scoring_students_disagree(
    export_of, many, few, expected
):
    export = export_of(
        choice=CHOICE_ROWS,
        answer=make_answer_rows(dict(enumerate([many] * 5 + [few] * 2))),
    )
    assert_same_rows(grading.suspect_answer_keys(export), expected)
