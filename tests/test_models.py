"""Tests that check the models against exact single-machine solutions and on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from examlake.definitions import get_definition_sql
from examlake.models import behaviour, forecast, navigation, rasch
from examlake.plans import models
from examlake.plans.sandbox import TRAINING_CUTOFF
from examlake.sources.tables import Export
from tests import disorder
from tests.support import (
    PLAN_BUILDERS,
    assert_same_rows,
    utc_timestamp,
    collect_sorted_rows,
    run_sql,
    get_sample_export_path,
)

MODEL_PLANS = [
    name for name, plan in PLAN_BUILDERS.items() if plan.__module__ == models.__name__
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.fixture(params=["sample", "disorderly"])
def small_export(request, spark) -> Export:
    if request.param == "sample":
        return Export(spark, get_sample_export_path("sf0.001"))
    return request.getfixturevalue("disorderly_export")


@pytest.mark.parametrize("name", MODEL_PLANS)
def test_empty_tables(spark, empty_export, name):
    expected_rows = 168 if name == "forecast_hourly_load" else 0
    assert (
        len(collect_sorted_rows(PLAN_BUILDERS[name](spark, empty_export.folder)))
        == expected_rows
    )


def test_calibration_matches_newtons_method_optimum(small_export):
    answers = collect_sorted_rows(
        run_sql(
            small_export.folder,
            f"SELECT student_id, question_id, is_right FROM ({get_definition_sql('graded_answers')})"
            " WHERE question_id IN (SELECT question_id FROM choice WHERE is_correct = 1)",
        )
    )
    actual = collect_sorted_rows(rasch.calibrate_ability_difficulty(small_export))
    param_index = {row[:2]: i for i, row in enumerate(actual)}
    design = np.zeros((len(answers), len(actual)))
    labels = np.array([a[2] for a in answers])
    for row, (student, question, _) in zip(design, answers):
        row[param_index["student", student]], row[param_index["question", question]] = (
            1,
            -1,
        )

    optimum = np.zeros(len(actual))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ optimum))
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(len(actual))
        optimum -= np.linalg.solve(hessian, design.T @ (probs - labels) + optimum)
    answer_counts, correct_counts, odds = np.array([row[2:] for row in actual]).T
    assert (answer_counts == abs(design).sum(axis=0)).all() and answer_counts.min() > 0
    assert (correct_counts == labels @ abs(design)).all()
    assert np.abs(odds / np.exp(optimum) - 1).max() <= 0.02


def test_calibration_recovers_from_overshooting_step(classroom_export, monkeypatch):
    expected = collect_sorted_rows(
        rasch.calibrate_ability_difficulty(classroom_export, tolerance=0.001)
    )
    original_move = rasch._move
    step_multipliers = iter([10])
    monkeypatch.setattr(
        rasch, "_move", lambda *args: original_move(*args) * next(step_multipliers, 1)
    )
    actual = collect_sorted_rows(
        rasch.calibrate_ability_difficulty(classroom_export, tolerance=0.001)
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.002
    )


def test_calibration_raises_when_not_converged(classroom_export):
    with pytest.raises(RuntimeError, match="did not converge"):
        rasch.calibrate_ability_difficulty(classroom_export, max_passes=1)


def compute_expected_probabilities(data_dir: str) -> list[tuple]:
    paths = run_sql(
        data_dir,
        "SELECT test_id, submission_date IS NOT NULL, list(question_id"
        " ORDER BY session_start_time, session_id, session_end_time, question_id)"
        f" FROM ({get_definition_sql('visits')}) LEFT JOIN ({get_definition_sql('attempts')})"
        " USING (test_id, student_id) GROUP BY test_id, student_id, submission_date",
    )
    transitions_by_test = defaultdict(Counter)
    expected = []
    for test, submitted, path in collect_sorted_rows(paths):
        transitions_by_test[test].update(
            zip(path, [*path[1:], "submitted" if submitted else "stopped"])
        )
    for test, transitions in transitions_by_test.items():
        pages = sorted({page for page, _ in transitions})
        counts = np.array(
            [
                [transitions[src, dst] for dst in (*pages, "submitted", "stopped")]
                for src in pages
            ]
        )
        visits = counts.sum(axis=1)
        fundamental_matrix = np.linalg.inv(
            np.eye(len(pages)) - counts[:, :-2] / visits[:, None]
        )
        metrics = (
            visits,
            fundamental_matrix @ (counts[:, -2] / visits),
            fundamental_matrix.sum(axis=1),
        )
        expected += [(test, *row) for row in zip(pages, *(v.tolist() for v in metrics))]
    return expected


def test_completion_probabilities_match_exact_markov_chain_solution(small_export):
    actual = collect_sorted_rows(navigation.page_completion_chance(small_export))
    expected = compute_expected_probabilities(small_export.folder)
    assert_same_rows(actual, expected)
    zero_probability_pages = {row[:2] for row in expected if abs(row[3]) < 1e-12}
    assert {row[:2] for row in actual if row[3] == 0} == zero_probability_pages


def make_navigation_log_rows(paths: dict[tuple, list]) -> list[tuple]:
    """Build session log rows in which each attempt follows its path at one page per second."""
    return [
        (step, *attempt, page, *[utc_timestamp("10:00") + timedelta(seconds=step)] * 3)
        for attempt, path in paths.items()
        for step, page in enumerate(path)
    ]


def test_solves_markov_chain_with_heavily_overlapping_blocks(export_of):
    rng = random.Random(0)
    paths = {(1, s): rng.choices(range(1200), k=1500) for s in range(3)} | {
        (1, 9): [-1, -2, -1]
    }
    export = export_of(
        session_log=make_navigation_log_rows(paths),
        test_assignment=[(1, 1, 0, None, utc_timestamp("12:00"))],
    )
    actual = collect_sorted_rows(navigation.page_completion_chance(export))
    assert_same_rows(actual, compute_expected_probabilities(export.folder))
    assert [row[1] for row in actual if row[3] == 0] == [-2, -1]


def test_solves_markov_chain_too_large_for_one_task(export_of):
    paths = {(1, s): [1, 2, 1, 3][: 2 + s % 3] for s in range(900)} | {(2, 0): [7, 7]}
    paths |= {(1, -s): [100 + s, 200 + s, 1] for s in range(1, 20)} | {
        (1, -99): [1, 99, 3]
    }
    submitted_assignments = [
        (s, 1, s, None, utc_timestamp("12:00")) for s in range(-9, 500)
    ]
    export = export_of(
        session_log=make_navigation_log_rows(paths),
        test_assignment=submitted_assignments,
    )
    actual_df = navigation.page_completion_chance(export, block_pages=4)
    assert_same_rows(actual_df, compute_expected_probabilities(export.folder))


def test_solves_very_long_path_in_blocks(export_of):
    """The chain has over ten times ``MAX_PAGES_PER_SOLVE`` pages, so it cannot fit in one task."""
    path = random.Random(0).sample(range(10**12), 100_000)
    export = export_of(
        session_log=make_navigation_log_rows({(1, 1): path}),
        test_assignment=[(1, 1, 1, None, utc_timestamp("12:00"))],
    )
    expected = [
        (1, page, 1, 1.0, float(len(path) - step)) for step, page in enumerate(path)
    ]
    assert collect_sorted_rows(navigation.page_completion_chance(export)) == sorted(
        expected
    )


def test_solver_raises_when_error_exceeds_tolerance(classroom_export, monkeypatch):
    monkeypatch.setattr(navigation, "TOLERANCE", -1)
    with pytest.raises(Exception, match="not solved exactly"):
        navigation.page_completion_chance(classroom_export).collect()


def test_answer_predictions_beat_random_baseline(spark):
    predictions = to_pandas(
        models.predict_answer_correctness(spark, get_sample_export_path("sf0.01"))
    )
    assert predictions.chance_right.between(0, 1).all()
    assert compute_roc_auc(predictions.is_right, predictions.chance_right) >= 0.62
    assert predictions.chance_right.mean() == pytest.approx(
        predictions.is_right.mean(), abs=0.05
    )


@pytest.mark.parametrize(("sample", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.68)])
def test_non_submission_predictions_beat_random_baseline(spark, sample, least_area):
    predictions = to_pandas(
        models.predict_non_submission(spark, get_sample_export_path(sample))
    )
    assert predictions.risk.between(0, 1).all()
    assert compute_roc_auc(predictions.unsubmitted, predictions.risk) >= least_area


def test_attempt_time_predictions_beat_median_baseline(spark):
    data_dir = get_sample_export_path("sf0.01")
    durations = run_sql(
        data_dir,
        "SELECT test_id, student_id, sum(length_us) / 3.6e9 AS hrs, submission_date"
        f" FROM ({get_definition_sql('visits')}) JOIN ({get_definition_sql('attempts')})"
        " USING (test_id, student_id) WHERE submission_date IS NOT NULL GROUP BY ALL",
    ).to_pandas()
    is_train = durations.pop("submission_date") < TRAINING_CUTOFF
    predictions = to_pandas(models.predict_attempt_time(spark, data_dir))
    mae = (
        (predictions.pop("predicted_hrs") - predictions.active_hrs)
        .abs()
        .mean(skipna=False)
    )
    assert (
        mae
        <= 0.75
        * (durations.hrs[is_train].median() - predictions.active_hrs).abs().mean()
    )
    assert_same_rows(
        predictions.itertuples(index=False),
        durations[~is_train].itertuples(index=False),
    )


def test_forecast_beats_mean_baseline(spark):
    data_dir = get_sample_export_path("sf0.1")
    processed_times = (
        run_sql(data_dir, "SELECT processed_time AS t FROM session_log").to_pandas().t
    )
    hourly_counts = processed_times.dt.floor("h").value_counts()
    predictions = to_pandas(models.forecast_hourly_load(spark, data_dir)).set_index(
        "hour_start"
    )
    assert sorted(predictions.index) == list(
        pd.date_range("2025-03-27", periods=168, freq="h", tz="UTC")
    )
    assert (
        predictions.actual_rows
        == hourly_counts.reindex(predictions.index, fill_value=0)
    ).all()

    mean_load = (processed_times < predictions.index.min()).sum() / (26 * 24)
    mae = (predictions.forecast_rows - predictions.actual_rows).abs().mean(skipna=False)
    assert mae <= 0.9 * (mean_load - predictions.actual_rows).abs().mean()


@pytest.mark.parametrize(
    ("busy_days", "quiet_days", "expected"),
    [(3, 0, 1.0), (20, 0, 1.0), (14, 35, 3 / 127)],
)
def test_forecast_uses_full_history(export_of, busy_days, quiet_days, expected):
    """With a weekly decay of 0.5, two busy weeks before five idle ones have weight (1 + 2) / 127."""
    log_rows = [
        {"processed_time": utc_timestamp("00:30") + timedelta(hours=n)}
        for n in range(24 * busy_days)
    ]
    forecast_start = date(2024, 1, 1) + timedelta(busy_days + quiet_days)
    forecast_df = forecast.forecast_hourly_load(
        export_of(session_log=log_rows), forecast_start, decay=0.5
    )
    assert_same_rows(forecast_df.select("forecast_rows"), [(expected,)] * 168)


def _change_choices_after_cutoff(tables):
    return {
        "answer": [
            (
                (*row[:4], row[4] + 1, row[5])
                if row[5] and row[5] >= TRAINING_CUTOFF
                else row
            )
            for row in tables["answer"]
        ]
    }


def _flip_scored_submissions(tables, scored_attempts):
    return {
        "test_assignment": [
            (
                (*row[:4], None if row[4] else TRAINING_CUTOFF)
                if row[1:3] in scored_attempts
                else row
            )
            for row in tables["test_assignment"]
        ]
    }


def _add_later_visits(tables, scored_attempts):
    start = disorder.DAY_BOUNDARIES[-1] + timedelta(hours=9)
    later_visits = [
        (-1, *attempt, 1, start, start + timedelta(hours=1), start)
        for attempt in scored_attempts
    ]
    return {"session_log": tables["session_log"] + later_visits}


@pytest.mark.parametrize(
    ("name", "outcome"),
    [
        ("predict_answer_correctness", "is_right"),
        ("predict_attempt_time", "active_hrs"),
        ("predict_non_submission", "unsubmitted"),
        ("forecast_hourly_load", "actual_rows"),
    ],
)
def test_predictions_have_no_target_leakage(spark, export_of, name, outcome):
    tables = disorder.tables(1)
    before = PLAN_BUILDERS[name](spark, export_of(**tables).folder).toArrow()
    scored_attempts = (
        {row[:2] for row in collect_sorted_rows(before)}
        if name.startswith("predict")
        else {(1, 1)}
    )
    tables |= _change_choices_after_cutoff(tables) | _add_later_visits(
        tables, scored_attempts
    )
    if outcome == "unsubmitted":
        tables |= _flip_scored_submissions(tables, scored_attempts)
    after = PLAN_BUILDERS[name](spark, export_of(**tables).folder).toArrow()

    assert collect_sorted_rows(after.select([outcome])) != collect_sorted_rows(
        before.select([outcome])
    )
    assert_same_rows(after.drop_columns(outcome), before.drop_columns(outcome))
    predictions = np.array([row[-1] for row in collect_sorted_rows(after)], dtype=float)
    assert np.isfinite(predictions).all() and predictions.min() >= 0


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_clustering_uses_expected_features_and_yields_compact_clusters(spark, sample):
    students = to_pandas(
        models.cluster_student_behaviour(spark, get_sample_export_path(sample))
    )
    cluster_ids = students.pop("cluster_id").to_numpy()
    expected = run_sql(
        get_sample_export_path(sample), get_definition_sql("student_traits")
    )
    assert_same_rows(students.itertuples(index=False), expected)

    features = students[behaviour.TRAITS].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((features - centroids[cluster_ids]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_injected_anomalies_rank_highest(export_of):
    """Students and tests differ widely in pace, so the rushed attempt is not simply the fastest."""
    rng = random.Random(0)
    log_rows = []
    answers = []
    logins = []
    pace_anomaly = (4, 19)
    navigation_anomaly = (2, 5)
    login_anomaly = (3, 7)
    for attempt in ((test, student) for test in range(5) for student in range(20)):
        test, student = attempt
        mean_visit_seconds = (
            10 * (1 + test) * (1 + student / 4) / (12 if attempt == pace_anomaly else 1)
        )
        pages = [10 * test + n for n in range(6)]
        for page in (
            pages * (4 if attempt == navigation_anomaly else 1)
            + pages[: rng.randrange(2)]
        ):
            end = utc_timestamp("10:00") + timedelta(
                seconds=mean_visit_seconds * rng.uniform(0.8, 1.2)
            )
            log_rows.append(
                (len(log_rows), *attempt, page, utc_timestamp("10:00"), end, end)
            )
        for page in pages:
            answers.append(
                (str(len(answers)), *attempt, page, rng.choice([page, -1]), None)
            )
        for n in range(12 if attempt == login_anomaly else 1):
            logins.append(
                (len(logins), *attempt, utc_timestamp("09:00") + timedelta(minutes=n))
            )
    # Neither a single short visit nor minute-resolution timestamps should count as a pace anomaly.
    log_rows.append(
        (
            len(log_rows),
            0,
            99,
            0,
            utc_timestamp("10:00"),
            utc_timestamp("10:00:05"),
            utc_timestamp("10:01"),
        )
    )
    for page in range(6):
        log_rows.append(
            (
                len(log_rows),
                0,
                98,
                page,
                utc_timestamp("10:00"),
                utc_timestamp(f"10:0{page % 2}"),
                utc_timestamp("10:01"),
            )
        )
    logins.append((len(logins), 0, 98, utc_timestamp("09:00")))
    correct_choices = [(page, page, "", 1) for page in range(50)]
    export = export_of(
        session_log=log_rows,
        answer=answers,
        user_session_log=logins,
        choice=correct_choices,
    )

    ranked_df = behaviour.detect_unusual_attempts(export)
    actual = collect_sorted_rows(
        ranked_df.select("review_rank", "test_id", "student_id", "main_signal")
    )
    assert [row[0] for row in actual] == list(range(1, 103))
    assert {row[1:] for row in actual[:3]} == {
        (*pace_anomaly, "pace"),
        (*navigation_anomaly, "navigation"),
        (*login_anomaly, "logins"),
    }
