"""Test aggregations over tiled answers against a plain Python reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sin

from examlake.models import tiling
from tests.support import assert_same_rows, collect_records


def grade(picks):
    """Filter out negative question IDs and mark choice 1 as correct."""
    return picks.filter("question_id >= 0").withColumn(
        "is_right", expr("choice_id <=> 1")
    )


def assign_answer_ids(answers: list[tuple]) -> list[tuple]:
    return [(str(i), *answer, None) for i, answer in enumerate(answers)]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiling, "ANSWERS_PER_TILE", 200)
    monkeypatch.setattr(tiling, "PARAMETERS_PER_SHARD", 20)
    monkeypatch.setattr(tiling, "ANSWERS_PER_PART", 20)
    monkeypatch.setattr(tiling, "QUESTIONS_PER_SECTION", 8)


def test_tiled_sums_match_reference_implementation(export_of, small_tiles):
    def compute_loss_terms(ability, difficulty, label):
        error = ability - difficulty - label
        return error**4, 4 * error**3, 12 * error**2

    random_choice = random.Random(1).choice
    # Consecutive IDs this large collide when cast to double. Student and question IDs overlap.
    ids = [*range(-3, 20), *range(2**62, 2**62 + 20)]
    answers = [
        (
            random_choice([1, 1, 2, 3, None]),
            random_choice([None, *ids]),
            random_choice(ids),
            random_choice([1, 2, None]),
        )
        for _ in range(1000)
    ]
    answers += [(1, 5, 5, 1)] * 300
    with tiling.tiled(
        export_of(answer=assign_answer_ids(answers)).answer, grade
    ) as tiles:
        params_df = tiles.roster.withColumn(
            "value", sin(F.hash("is_student", "row_id"))
        )
        params = {
            (row["is_student"], row["row_id"]): row["value"]
            for row in collect_records(params_df)
        }
        actual = tiles.sums(params_df, compute_loss_terms).toArrow()

    expected_sums = defaultdict(lambda: np.zeros(4, object))
    expected_loss = 0.0
    for _, student_id, question_id, choice_id in answers:
        if question_id >= 0:
            terms = compute_loss_terms(
                params[True, student_id], params[False, question_id], choice_id == 1
            )
            loss, gradient, curvature = (0.0, 0.0, 0.0) if student_id is None else terms
            expected_sums[True, student_id] += np.array(
                [1, choice_id == 1, gradient, curvature], object
            )
            expected_sums[False, question_id] += np.array(
                [1, choice_id == 1, -gradient, curvature], object
            )
            expected_loss += loss
    columns = [
        "is_student",
        "row_id",
        "answers",
        "right_answers",
        "gradient",
        "curvature",
    ]
    assert_same_rows(
        actual.select(columns),
        [(*key, *totals) for key, totals in expected_sums.items()],
    )
    assert sum(actual["loss"].to_pylist()) == pytest.approx(expected_loss)


def test_tiles_without_graded_answers_are_dropped(export_of):
    with tiling.tiled(
        export_of(answer=assign_answer_ids([(1, 1, -1, 1)])).answer, grade
    ) as tiles:
        assert tiles.roster.isEmpty()


def test_tile_size_is_bounded_with_skewed_keys_and_duplicate_answers(
    export_of, small_tiles, monkeypatch
):
    monkeypatch.setattr(tiling, "PARAMETERS_PER_SHARD", 1000)
    skewed_test_rows = [(1, i, 1, 1) for i in range(700)]
    skewed_attempt_rows = [(2, 1, i, 1) for i in range(700)]
    answers = assign_answer_ids(
        skewed_test_rows + skewed_attempt_rows + [(3, 1, 1, 1)] * 700
    )
    with tiling.tiled(export_of(answer=answers).answer, grade) as tiles:
        tiles_df = tiles._tiles.rows
        tile_sizes = [len(tile["marks"]) for tile in collect_records(tiles_df)]
    assert sum(tile_sizes) == 1401 and max(tile_sizes) < 2 * tiling.ANSWERS_PER_TILE
    assert not tiles_df.storageLevel.useDisk
