"""Daily activity per test, maintained by overwriting selected date partitions."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import count, count_distinct

from examlake.functions.times import (
    micros_to_hours,
    sum_durations,
    visit_duration_micros,
)
from examlake.reports import blocks
from examlake.rules import is_valid_visit
from examlake.schema import BIGINT, DATE, DOUBLE, TableSpec, columns
from examlake.sources.dated_log import (
    with_event_date,
    get_event_dates,
    filter_logged_since,
    filter_by_dates,
)
from examlake.sources.partitions import Partitions
from examlake.sources.warehouse import Warehouse

ACTIVITY_BY_DATE = TableSpec(
    "activity_by_date",
    columns(
        event_date=DATE,
        test_id=BIGINT,
        visits=BIGINT,
        students=BIGINT,
        questions=BIGINT,
        active_hrs=DOUBLE,
    ),
    partition_by="event_date",
)


def days_between(first_day: date, last_day: date) -> Partitions:
    """Return the date partitions in an inclusive range."""
    return {
        str(first_day + timedelta(offset))
        for offset in range((last_day - first_day).days + 1)
    }


def days_with_new_visits(silver: Warehouse, since: datetime) -> Partitions:
    """Return the event dates of valid visits logged at or after ``since``.

    Includes duplicates and late-arriving visits, however old their event date.
    """
    return get_event_dates(
        filter_logged_since(silver.dated_session_log, since).filter(is_valid_visit())
    )


def rebuild_activity(
    silver: Warehouse, gold: Warehouse, days: Partitions = None
) -> None:
    """Recompute the activity for ``days``. Other partitions are neither read nor written.

    Visits are deduplicated and attributed entirely to their start date. If ``days`` is None, all
    partitions are rebuilt.
    """
    visits_df = with_event_date(
        blocks.visits(filter_by_dates(silver.dated_session_log, days))
    )
    activity_df = visits_df.groupBy("event_date", "test_id").agg(
        count("*").alias("visits"),
        count_distinct("student_id").alias("students"),
        count_distinct("question_id").alias("questions"),
        micros_to_hours(sum_durations(visit_duration_micros())).alias("active_hrs"),
    )
    gold.table(ACTIVITY_BY_DATE).replace_partitions(activity_df)
