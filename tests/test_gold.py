"""Tests for publishing and refreshing the gold tables used by the dashboard."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from examlake.functions.times import clock_hours
from examlake.gold import activity, backfill, daily, session_stats
from examlake.gold.session_stats import DAILY_STATS, HOURLY_STATS, refresh_session_stats
from examlake.ingest.compaction import compact_session_log
from examlake.reports import completion
from examlake.reports.index import DAILY_REPORTS
from examlake.schema import SESSION_LOG
from examlake.sources.batches import BatchId
from examlake.sources.dated_log import (
    DATED_SESSION_LOG,
    with_event_date,
    filter_logged_since,
)
from tests import disorder
from tests.support import (
    assert_matches_sql_definition,
    utc_timestamp,
    create_df,
    fail_on_evaluation,
    collect_sorted_rows,
    unreadable,
)


def test_failed_report_keeps_previous_version(lake, classroom_export, empty_export):
    report_builders = {
        "started": completion.tests_started,
        "completed": completion.tests_completed,
    }
    row_counts_df = daily.publish_reports(classroom_export, lake.gold, report_builders)
    assert collect_sorted_rows(row_counts_df) == [("completed", 1), ("started", 1)]

    report_builders["started"] = lambda tables: fail_on_evaluation(
        completion.tests_started(tables)
    )
    with pytest.raises(Exception, match="made to fail"):
        daily.publish_reports(empty_export, lake.gold, report_builders)
    assert collect_sorted_rows(lake.gold.published("started")) == [(2, 6)]
    assert collect_sorted_rows(lake.gold.published("completed")) == [(0, 0)]


def test_reports_published_together_match_their_sql_definitions(
    lake, disorderly_export
):
    row_counts_df = daily.publish_reports(disorderly_export, lake.gold)
    published_dfs = {name: lake.gold.published(name) for name in DAILY_REPORTS}
    assert dict(collect_sorted_rows(row_counts_df)) == {
        name: df.count() for name, df in published_dfs.items()
    }
    for name, df in published_dfs.items():
        assert_matches_sql_definition(df, name, disorderly_export.folder)


def test_shared_aggregates_preserve_null_students_duplicates_and_per_timer_results(
    lake, export_of
):
    timestamps = utc_timestamp("10:45"), utc_timestamp("11:00"), utc_timestamp("11:01")
    attempts = [(1, 1), (1, 1), (2, None), (None, 3)]
    export = export_of(
        test=[(1, 1, 1.0, 1)],
        test_assignment=[(1, 1, 1, None, None)],
        session_log=[(1, *attempt, 1, *timestamps) for attempt in attempts],
    )
    report_builders = {
        "started": completion.tests_started,
        "exact": completion.tests_incomplete,
        "by_clock": partial(completion.tests_incomplete, timer=clock_hours),
    }
    daily.publish_reports(export, lake.gold, report_builders)
    assert collect_sorted_rows(lake.gold.published("started")) == [(2, 1)]
    assert collect_sorted_rows(lake.gold.published("exact")) == [(0, 0, 0)]
    assert collect_sorted_rows(lake.gold.published("by_clock")) == [(1, 0, 0)]


def test_incremental_refresh_matches_full_recompute_after_failure(
    lake, disorderly_export, monkeypatch
):
    log_df, (cutoff1, cutoff2, cutoff3) = (
        disorderly_export.session_log,
        disorder.DAY_BOUNDARIES,
    )

    def filter_processed_before(cutoff):
        return log_df.filter(col("processed_time") < lit(cutoff))

    refresh_session_stats(filter_processed_before(cutoff1), lake.gold)
    refresh_session_stats(filter_processed_before(cutoff2), lake.gold, since=cutoff1)
    original_totals = session_stats._totals
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(
            session_stats,
            "_totals",
            lambda *args: fail_on_evaluation(original_totals(*args)),
        )
        refresh_session_stats(
            filter_processed_before(cutoff3), lake.gold, since=cutoff2
        )
    for _ in range(2):
        refresh_session_stats(log_df, lake.gold, since=cutoff2)
        for spec in (DAILY_STATS, HOURLY_STATS):
            assert_matches_sql_definition(
                lake.gold.read(spec), spec.name, disorderly_export.folder
            )


def test_incremental_refresh_requires_only_new_rows(lake, disorderly_export):
    log_df, (cutoff1, cutoff2, _) = (
        disorderly_export.session_log,
        disorder.DAY_BOUNDARIES,
    )
    processed_time = col("processed_time")
    refresh_session_stats(log_df.filter(processed_time < lit(cutoff1)), lake.gold)
    refresh_session_stats(
        log_df.filter(processed_time.between(cutoff1, cutoff2)),
        lake.gold,
        since=cutoff1,
    )
    refresh_session_stats(
        filter_logged_since(log_df, cutoff2), lake.gold, since=cutoff2
    )
    for spec in (DAILY_STATS, HOURLY_STATS):
        assert_matches_sql_definition(
            lake.gold.read(spec), spec.name, disorderly_export.folder
        )


def test_daily_jobs_reprocess_affected_days_and_match_full_recompute(
    lake, disorderly_export
):
    log_df = disorderly_export.session_log
    since = disorder.DAY_BOUNDARIES[1]
    for input_df in (log_df.filter(col("processed_time") < lit(since)), log_df, log_df):
        summaries_df = activity.publish_daily_activity(input_df, lake.gold, since)
        compacted_df = compact_session_log(
            input_df, lake.silver, lake.quarantine, since
        )
    rollup_df = activity.activity_rollup(summaries_df)
    assert_matches_sql_definition(
        rollup_df, "exact_activity_rollup", disorderly_export.folder
    )
    assert_matches_sql_definition(
        compacted_df, "compact_session_log", disorderly_export.folder
    )
    valid_row_count = compacted_df.agg(F.sum("copies")).first()[0]
    assert valid_row_count + lake.quarantine.read(SESSION_LOG).count() == log_df.count()


def test_backfill_does_not_read_or_write_other_date_partitions(spark, lake, tmp_path):
    def append_visits(processed_day: int, *event_days: int) -> None:
        visit_times = [
            (
                utc_timestamp("10:00", day),
                utc_timestamp("10:30", day),
                utc_timestamp("12:00", processed_day),
            )
            for day in event_days
        ]
        visits_df = create_df(
            spark,
            SESSION_LOG.schema,
            [(processed_day, 1, 1, 1, *timestamps) for timestamps in visit_times],
        )
        lake.silver.log(DATED_SESSION_LOG).append(
            with_event_date(visits_df), BatchId.fresh()
        )

    append_visits(1, 0, 1)
    backfill.rebuild_activity(lake.silver, lake.gold)
    append_visits(5, 0, 5)
    affected_days = backfill.days_with_new_visits(
        lake.silver, since=utc_timestamp("00:00", 2)
    )
    with unreadable(tmp_path.glob("*/*/*/event_date=2024-01-02/*.parquet")):
        for _ in range(2):
            backfill.rebuild_activity(lake.silver, lake.gold, affected_days)
    assert collect_sorted_rows(lake.gold.read(backfill.ACTIVITY_BY_DATE)) == [
        (date(2024, 1, 1), 1, 2, 1, 1, 1.0),
        (date(2024, 1, 2), 1, 1, 1, 1, 0.5),
        (date(2024, 1, 6), 1, 1, 1, 1, 0.5),
    ]


def test_late_arriving_row_updates_page_dates_and_removes_stale_stats(spark, lake):
    on_time_row = (
        1,
        1,
        1,
        1,
        utc_timestamp("10:00", 5),
        utc_timestamp("10:01", 5),
        utc_timestamp("10:02", 5),
    )
    late_row = (
        2,
        1,
        1,
        1,
        utc_timestamp("10:00", 2),
        utc_timestamp("10:01", 2),
        utc_timestamp("10:00", 9),
    )
    refresh_session_stats(
        create_df(spark, SESSION_LOG.schema, [on_time_row]), lake.gold
    )
    refresh_session_stats(
        create_df(spark, SESSION_LOG.schema, [on_time_row, late_row]),
        lake.gold,
        late_row[-1],
    )
    assert collect_sorted_rows(lake.gold.read(DAILY_STATS)) == [
        (date(2024, 1, 3), date(2024, 1, 6), 1, 1, 2, 1)
    ]
