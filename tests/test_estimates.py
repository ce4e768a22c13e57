"""Tests that approximate distinct counts and quantiles stay within their error bounds."""

import math
from datetime import date
from types import SimpleNamespace

import pytest

from examlake.definitions import get_definition_sql
from examlake.gold import activity
from examlake.reports import questions
from tests.support import (
    PLAN_BUILDERS,
    collect_sorted_rows,
    run_sql,
    get_sample_export_path,
)


def is_near(estimate: int, true_count: int) -> bool:
    return abs(estimate - true_count) <= max(3, 0.05 * true_count)


@pytest.fixture(params=["sample", "disorderly", "empty"])
def data_dir(request) -> str:
    if request.param == "sample":
        return get_sample_export_path("sf0.1")
    return request.getfixturevalue(f"{request.param}_export").folder


@pytest.mark.parametrize(
    ("plan", "exact", "exact_columns"),
    [
        ("approx_activity_rollup", "exact_activity_rollup", 3),
        ("stream_hourly_activity", "exact_hourly_activity", 2),
    ],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, data_dir, plan, exact, exact_columns
):
    approx_rows = collect_sorted_rows(PLAN_BUILDERS[plan](spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows,
        collect_sorted_rows(run_sql(data_dir, get_definition_sql(exact))),
        strict=True,
    ):
        assert approx_row[:exact_columns] == exact_row[:exact_columns]
        assert all(map(is_near, approx_row[exact_columns:], exact_row[exact_columns:]))


def test_daily_sketches_stay_small_and_support_date_range_queries(spark, lake):
    log_df = spark.range(600_000).selectExpr(
        "id % 7 AS test_id",
        "id % 250000 AS student_id",
        "timestamp_seconds(id div 200000 * 86400) AS session_start_time",
    )
    summaries_df = activity.publish_daily_activity(log_df, lake.gold)
    assert (
        max(
            len(sketch)
            for row in collect_sorted_rows(summaries_df)
            for sketch in row[2:]
        )
        < 17_000
    )

    two_day_range_df = activity.activity_between(
        summaries_df, date(1970, 1, 2), date(1970, 1, 3)
    )
    assert all(
        map(
            is_near,
            *collect_sorted_rows(two_day_range_df),
            (400_000, 7, 250_000, 400_000),
        )
    )
    empty_range_df = activity.activity_between(
        summaries_df, date(1980, 1, 1), date(1980, 1, 9)
    )
    assert collect_sorted_rows(empty_range_df) == [(0, 0, 0, 0)]


def test_visit_duration_quantiles_are_within_rank_error(spark, data_dir):
    durations_by_question = dict(
        collect_sorted_rows(
            run_sql(
                data_dir,
                f"SELECT question_id, list(length_us / 1e6 ORDER BY length_us)"
                f" FROM ({get_definition_sql('timed_log')})"
                " WHERE question_id IS NOT NULL AND length_us >= 0 GROUP BY ALL",
            )
        )
    )
    approx_rows = collect_sorted_rows(
        PLAN_BUILDERS["approx_question_time_quantiles"](spark, data_dir)
    )
    assert [row[:2] for row in approx_rows] == [
        (question_id, len(durations))
        for question_id, durations in durations_by_question.items()
    ]
    for question_id, visit_count, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * visit_count))
            max_rank = min(visit_count, math.ceil((quantile + 0.005) * visit_count))
            assert (
                durations_by_question[question_id][min_rank - 1]
                <= estimate
                <= durations_by_question[question_id][max_rank - 1]
            )


def test_hot_key_quantiles_stay_accurate_when_merged_across_partitions(spark):
    num_rows = 400_000
    log_df = spark.range(0, num_rows, numPartitions=40).selectExpr(
        "1L AS question_id",
        "timestamp_seconds(0) AS session_start_time",
        f"timestamp_seconds(id * 7919 % {num_rows}) AS session_end_time",
    )
    (row,) = collect_sorted_rows(
        questions.approx_question_time_quantiles(SimpleNamespace(session_log=log_df))
    )
    assert row[:2] == (1, num_rows)
    assert row[2:] == pytest.approx(
        (0.5 * num_rows, 0.9 * num_rows, 0.99 * num_rows), abs=0.005 * num_rows
    )
