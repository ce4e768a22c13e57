"""Gold-layer publishing jobs, run on an export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from examlake.gold import activity, backfill, daily, from_topic, session_stats
from examlake.plans.sandbox import LAST_REFRESH, create_sandbox
from examlake.reports import timelines
from examlake.schema import CATALOG_TABLES, SESSION_MESSAGES
from examlake.sources.batches import BatchId
from examlake.sources.dated_log import (
    DATED_SESSION_LOG,
    with_event_date,
    filter_logged_since,
)
from examlake.sources.partitions import is_in_partitions
from examlake.sources.streams import replay_table


def publish_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven daily reports as tables and return their row counts."""
    export, lake = create_sandbox(spark, data_dir)
    return daily.publish_reports(export, lake.gold)


def test_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the wide table of test, visit, final answer and correctness."""
    export, lake = create_sandbox(spark, data_dir)
    return lake.gold.publish("test_stats", timelines.test_stats(export))


def refresh_gold_session_stats(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Publish the daily session statistics as of ``last_refresh``, refresh them incrementally with
    the rest of the log, and return each row with its refresh status."""
    export, lake = create_sandbox(spark, data_dir)
    log_df = export.session_log
    initial_log_df = log_df.filter(col("processed_time") < lit(last_refresh))
    session_stats.refresh_session_stats(initial_log_df, lake.gold)
    previous_stats_df = lake.gold.read(session_stats.DAILY_STATS)
    session_stats.refresh_session_stats(log_df, lake.gold, since=last_refresh)
    return session_stats.with_refresh_status(
        previous_stats_df, lake.gold.read(session_stats.DAILY_STATS)
    )


def backfill_activity_by_date(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_REFRESH
) -> DataFrame:
    """Publish each test's daily activity as of ``last_run``, backfill it with the rest of the log,
    and return it with ``rebuilt`` flagging the rows whose date was recomputed."""
    export, lake = create_sandbox(spark, data_dir, stored=())
    events_df = with_event_date(export.session_log)
    log_table = lake.silver.log(DATED_SESSION_LOG)
    log_table.append(
        events_df.filter(col("processed_time") < lit(last_run)), BatchId.fresh()
    )
    backfill.rebuild_activity(lake.silver, lake.gold)
    log_table.append(filter_logged_since(events_df, last_run), BatchId.fresh())
    affected_dates = backfill.days_with_new_visits(lake.silver, last_run)
    backfill.rebuild_activity(lake.silver, lake.gold, affected_dates)
    report_df = lake.gold.read(backfill.ACTIVITY_BY_DATE)
    return report_df.withColumn(
        "rebuilt", is_in_partitions(col("event_date"), affected_dates)
    )


def approx_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate test, student and attempt counts by day, by week and overall from daily sketches."""
    export, lake = create_sandbox(spark, data_dir)
    summaries_df = activity.publish_daily_activity(export.session_log, lake.gold)
    return activity.activity_rollup(summaries_df)


def topic_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-test summary from the topic alone, starting with an empty log and no answers."""
    export, lake = create_sandbox(spark, data_dir, stored=CATALOG_TABLES)
    messages_df = replay_table(export, SESSION_MESSAGES)
    return from_topic.topic_to_gold(messages_df, lake)
