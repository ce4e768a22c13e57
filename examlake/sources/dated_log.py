"""The date-partitioned session log, for incremental jobs that recompute only the affected dates."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from examlake.functions.times import utc_date
from examlake.schema import DATE, SESSION_LOG, START_TIME
from examlake.sources.partitions import Partitions, filter_partitions, partitions_of

# The stored session log is partitioned by visit start date.
DATED_SESSION_LOG = replace(
    SESSION_LOG.with_columns(event_date=DATE), partition_by="event_date"
)


def with_event_date(log_df: DataFrame) -> DataFrame:
    """Derive ``event_date``, unless partition discovery has already provided the column."""
    return (
        log_df
        if "event_date" in log_df.columns
        else log_df.withColumn("event_date", utc_date(START_TIME))
    )


def filter_logged_since(log_df: DataFrame, since: datetime | None) -> DataFrame:
    """Drop rows processed before ``since``, keeping nulls. Parquet statistics prune older files."""
    processed_time = col("processed_time")
    return (
        log_df.filter((processed_time >= lit(since)) | processed_time.isNull())
        if since
        else log_df
    )


def get_event_dates(log_df: DataFrame) -> Partitions:
    """Return the distinct visit start dates in ``log_df``."""
    return partitions_of(with_event_date(log_df), DATED_SESSION_LOG)


def filter_by_dates(log_df: DataFrame, dates: Partitions) -> DataFrame:
    """Return the rows for the given dates, including the ``event_date`` column."""
    return filter_partitions(with_event_date(log_df), DATED_SESSION_LOG, dates)


def filter_dates_updated_since(log_df: DataFrame, since: datetime | None) -> DataFrame:
    """Return all rows of every date partition updated at or after ``since`` (all dates if None)."""
    return filter_by_dates(
        log_df, get_event_dates(filter_logged_since(log_df, since)) if since else None
    )
