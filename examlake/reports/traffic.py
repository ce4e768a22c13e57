"""Service traffic reports: ingestion lag, concurrency and active students."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from examlake.functions.integers import floor_div
from examlake.functions.times import (
    HOUR,
    MINUTE,
    elapsed,
    hour_start,
    micros_to_hours,
    time_bucket,
    micros_to_seconds,
    sum_durations,
    utc_date,
    visit_duration_micros,
)
from examlake.operators import ordered
from examlake.operators.quantiles import nearest_rank, values_at_positions
from examlake.reports import blocks
from examlake.rules import MAX_DELAY
from examlake.schema import END_TIME, START_TIME
from examlake.sources.tables import Tables

TRAILING_DAYS = 7
# A row is delayed if its ingestion lag exceeds NORMAL_LAG. A delayed row is part of a backlog if
# it was processed within CATCH_UP_WINDOW after ingestion resumed.
NORMAL_LAG = 5 * MINUTE
CATCH_UP_WINDOW = 15 * MINUTE


def ingestion_lag_hourly(tables: Tables) -> DataFrame:
    """Return ingestion lag statistics, with exact percentiles, for each processing hour.

    Late rows have a lag over 45 minutes. Early rows have a negative lag due to client clock skew.
    """
    lag = col("lag_us")
    lag_df = tables.session_log.select(
        hour_start("processed_time").alias("processed_hour"),
        elapsed(END_TIME, "processed_time").alias("lag_us"),
    )
    hourly_stats = lag_df.groupBy("processed_hour").agg(
        count("*").alias("log_rows"),
        count_if(lag > MAX_DELAY).alias("late_rows"),
        count_if(lag < 0).alias("early_rows"),
        F.max(lag).alias("max"),
    )
    positions = {"median": nearest_rank(50), "p95": nearest_rank(95)}
    percentiles = values_at_positions(lag_df, ["processed_hour"], "lag_us", positions)
    return hourly_stats.join(percentiles, "processed_hour", "left").select(
        "processed_hour",
        "log_rows",
        "late_rows",
        "early_rows",
        *(
            micros_to_seconds(stat).alias(f"{stat}_lag_s")
            for stat in ("median", "p95", "max")
        ),
    )


def _open_intervals(tables: Tables) -> DataFrame:
    """Return the visits with a positive duration."""
    return blocks.visits(tables.session_log).filter(col(END_TIME) > col(START_TIME))


def _cumulative_peak(window: WindowSpec) -> Column:
    """Offset each row's ``peak`` by the net ``change`` of the preceding rows in the window."""
    return F.sum("change").over(window) - col("change") + col("peak")


def _combine_peaks(intervals: DataFrame, bucket_width: int) -> DataFrame:
    """Roll up time intervals into buckets of ``bucket_width``.

    Each interval holds the net ``change`` in open pages, and the ``peak`` and ``peak_time`` of that
    count relative to the interval's start, so it can be computed independently of earlier ones.
    """
    peak = _cumulative_peak(Window.partitionBy("period").orderBy("peak_time"))
    return (
        intervals.withColumn("period", time_bucket("peak_time", bucket_width))
        .withColumn("peak", peak)
        .groupBy("period")
        .agg(
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            min_by("peak_time", struct(-col("peak"), "peak_time")).alias("peak_time"),
            bool_or("has_start").alias("has_start"),
        )
    )


def peak_concurrency(tables: Tables) -> DataFrame:
    """Return peak concurrent visits and the peak's earliest time for each hour with a visit start."""

    def make_event(timestamp: Column, change: int) -> Column:
        return struct(timestamp.alias("peak_time"), lit(change).alias("change"))

    # The zero-change event samples the start of the hour, where carried-over visits may be the peak.
    events = array(
        make_event(col(START_TIME), 1),
        make_event(col(END_TIME), -1),
        make_event(hour_start(START_TIME), 0),
    )
    net_changes = (
        _open_intervals(tables)
        .select(inline(events))
        .groupBy("peak_time")
        .agg(
            F.sum("change").alias("change"),
            bool_or(col("change") > 0).alias("has_start"),
        )
        .withColumn("peak", col("change"))
    )
    # Only the final window is unpartitioned, and its input is just one row per hour.
    hourly_peaks = _combine_peaks(_combine_peaks(net_changes, MINUTE), HOUR)
    return (
        hourly_peaks.withColumn(
            "peak_visits", _cumulative_peak(Window.orderBy("peak_time"))
        )
        .filter("has_start")
        .select(hour_start("peak_time").alias("hour_start"), "peak_visits", "peak_time")
    )


def overlapping_visits(tables: Tables) -> DataFrame:
    """Return students with overlapping visits, with their summed and wall-clock time on pages."""
    windowed_visits = ordered.apply_chunked_window(
        _open_intervals(tables),
        ["student_id"],
        [START_TIME, END_TIME],
        covered_until=ordered.max_before(END_TIME),
        next_start=ordered.lead(START_TIME),
    )
    is_overlapping = (col(START_TIME) < col("covered_until")) | (
        col("next_start") < col(END_TIME)
    )
    newly_covered_us = greatest(
        elapsed(greatest(START_TIME, "covered_until"), END_TIME), lit(0)
    )
    student_stats = windowed_visits.groupBy("student_id").agg(
        count("*").alias("visits"),
        count_if(is_overlapping).alias("overlapping_visits"),
        micros_to_hours(sum_durations(visit_duration_micros())).alias("summed_hrs"),
        micros_to_hours(sum_durations(newly_covered_us)).alias("covered_hrs"),
    )
    return student_stats.filter(col("overlapping_visits") > 0)


def rolling_active_students(tables: Tables) -> DataFrame:
    """Return exact daily, trailing seven-day and new active student counts per day with activity."""
    active_days = (
        tables.session_log.select("student_id", utc_date(START_TIME).alias("day"))
        .dropna()
        .distinct()
    )
    # An active day contributes to the trailing count only until the student's next active day, so
    # each student is counted once per day and no distinct count is needed.
    window = Window.partitionBy("student_id").orderBy("day")
    days_until_next = date_diff(lead("day").over(window), "day")
    activity_spans = active_days.select(
        "day",
        least(days_until_next, lit(TRAILING_DAYS)).alias("span"),
        F.lag("day").over(window).isNull().alias("is_first"),
    )
    cohorts = activity_spans.groupBy("day", "span").agg(
        count("*").alias("students"), count_if("is_first").alias("new")
    )
    is_same_day = col("days_later") == 0
    return (
        cohorts.withColumn("days_later", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("day", "days_later").alias("activity_date"))
        .agg(
            F.sum(when(is_same_day, col("students"))).alias("active_students"),
            F.sum("students").alias("active_students_7d"),
            F.sum(when(is_same_day, col("new"))).alias("new_students"),
        )
        .filter(col("active_students").isNotNull())
    )


def _find_log_gaps(log_df: DataFrame, min_minutes: int) -> DataFrame:
    """Find gaps of at least ``min_minutes`` empty clock minutes between two minutes with rows."""
    minute = col("minute")
    active_minutes = (
        log_df.select(time_bucket("processed_time", MINUTE).alias("minute"))
        .dropna()
        .distinct()
    )
    day = floor_div(minute, 24 * 60)
    gaps = ordered.apply_chunked_window(
        active_minutes, [], ["minute"], day, next_busy=ordered.lead("minute")
    ).select(
        timestamp_micros((minute + 1) * MINUTE).alias("outage_start"),
        timestamp_micros(col("next_busy") * MINUTE).alias("outage_end"),
        (col("next_busy") - minute - 1).alias("minutes"),
    )
    return gaps.filter(col("minutes") >= min_minutes)


def ingestion_outages(
    tables: Tables, min_minutes: int = 15, min_students: int = 3
) -> DataFrame:
    """Detect gaps of at least ``min_minutes`` in which visits ended but no rows were ingested.

    ``delayed_rows`` counts visits that ended in the gap and lagged by over five minutes.
    ``backlog_rows`` counts those processed within 15 minutes of the gap's end, and ``students``
    counts the distinct students in that backlog. A gap is an outage only if the backlog contains
    most of the delayed rows and at least ``min_students`` students. Otherwise it is treated as an
    idle period with late-arriving client data.
    """
    delayed_counts = (
        tables.session_log.filter(elapsed(END_TIME, "processed_time") > NORMAL_LAG)
        .groupBy(END_TIME, "processed_time", "student_id")
        .count()
    )
    gaps = _find_log_gaps(tables.session_log, min_minutes)
    in_backlog = elapsed("outage_end", "processed_time") < CATCH_UP_WINDOW
    return (
        ordered.as_of_join(delayed_counts, gaps, [], END_TIME, "outage_start")
        .filter(col(END_TIME) < col("outage_end"))
        .groupBy(*gaps.columns)
        .agg(
            F.sum("count").alias("delayed_rows"),
            F.sum(when(in_backlog, col("count"))).alias("backlog_rows"),
            count_distinct(when(in_backlog, col("student_id"))).alias("students"),
        )
        .filter(col("students") >= min_students)
        .filter(2 * col("backlog_rows") > col("delayed_rows"))
    )
