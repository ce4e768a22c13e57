"""Tests that answer-copying detection returns the same pairs as a brute-force comparison."""

import random
from datetime import timedelta

import pytest

from examlake.definitions import get_definition_sql
from examlake.reports import copying
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    utc_timestamp,
    collect_sorted_rows,
    run_sql,
)

CHOICE_ROWS = [(10 * q + k, q, "", int(k == 0)) for q in range(9) for k in range(3)]


def answer(student_id, question_id, choice_index, offset_seconds, test=1):
    answered_at = (
        None
        if offset_seconds is None
        else utc_timestamp("10:00") + timedelta(seconds=offset_seconds)
    )
    return (
        f"{student_id}-{test}-{question_id}",
        test,
        student_id,
        question_id,
        10 * question_id + choice_index,
        answered_at,
    )


@pytest.fixture
def crowded_hall(export_of):
    """Build a skewed export in which all students give the same two wrong answers simultaneously.

    The remaining questions are answered at around the same time.
    """
    rng, answers = random.Random(0), []
    for student_id in range(60):
        answers += [answer(student_id, question_id, 1, 0) for question_id in (0, 1)]
        for question_id in range(2, 6):
            offset_seconds = rng.choice([None, *range(-600, 600, 30)])
            answers.append(
                answer(student_id, question_id, rng.randrange(3), offset_seconds)
            )
    return export_of(answer=answers, choice=CHOICE_ROWS)


@pytest.mark.parametrize("crowd", [2, 20, 1000])
def test_pairs_are_independent_of_skew_threshold(crowded_hall, crowd):
    expected = run_sql(crowded_hall.folder, get_definition_sql("answer_copying_pairs"))
    assert expected.num_rows > 100
    assert_same_rows(
        copying.suspicious_pairs(crowded_hall, crowd), expected.select(range(4))
    )


def test_groups_match_sql_definition_on_skewed_data(crowded_hall):
    groups_df = copying.answer_copying_groups(crowded_hall)
    assert_matches_sql_definition(
        groups_df, "answer_copying_groups", crowded_hall.folder
    )


def test_groups_link_students_within_one_minute_transitively_across_tests(export_of):
    offset_by_student = {1: 59, 2: 119, 3: 179, 4: 239.000001}
    answers = [
        answer(s, q, 1, offset_seconds)
        for s, offset_seconds in offset_by_student.items()
        for q in range(3)
    ]
    answers += [answer(s, q, 2, 0, test=2) for s in (3, 9) for q in range(3, 6)]
    answers += [answer(s, q, 0, 0) for s in (20, 21) for q in range(5)]
    groups_df = copying.answer_copying_groups(
        export_of(answer=answers, choice=CHOICE_ROWS)
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 1, 4, 1),
        (2, 1, 4, 2),
        (3, 1, 4, 2),
        (9, 1, 4, 1),
    ]


def test_skewed_buckets_on_three_questions_are_regrouped_instead_of_paired(
    export_of, monkeypatch
):
    """Each bucket contains 900 students, but no two students share all three buckets."""
    answers = [
        answer(s, q, 1, 300 * (s // 30**q % 30))
        for s in range(27_000)
        for q in range(3)
    ]
    materialized_counts, pair_counts = [], []

    def record_row_counts(transform, row_counts):
        def wrapper(df):
            row_counts.append((result_df := transform(df)).count())
            return result_df

        return wrapper

    monkeypatch.setattr(
        copying,
        "materialize",
        record_row_counts(copying.materialize, materialized_counts),
    )
    monkeypatch.setattr(
        copying, "_pair_up", record_row_counts(copying._pair_up, pair_counts)
    )
    assert copying.answer_copying_pairs(
        export_of(answer=answers, choice=CHOICE_ROWS)
    ).isEmpty()
    assert sum(pair_counts) == 0 and max(materialized_counts) <= len(answers)


def test_scales_to_input_too_large_for_all_pairs_comparison(export_of):
    """A naive self-join on the two common wrong answers would need ten billion comparisons."""
    answers = [
        answer(student_id, q, 1, 0) for student_id in range(100_000) for q in (0, 1)
    ]
    answers += [
        answer(student_id, 2, 1, 61 * student_id) for student_id in range(100_000)
    ]
    answers += [answer(student_id, 3, 2, 0) for student_id in (5, 99_999)]
    pairs_df = copying.answer_copying_pairs(
        export_of(answer=answers, choice=CHOICE_ROWS)
    )
    assert collect_sorted_rows(pairs_df) == [(1, 5, 99_999, 3, 4, 4)]
