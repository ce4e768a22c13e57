"""Business rules of the exam service, shared by the batch reports and the streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from examlake.functions.nulls import all_not_null
from examlake.functions.times import MINUTE, elapsed, micros_to_hours
from examlake.schema import END_TIME, START_TIME, VISIT_COLUMNS

# A login is valid for 30 minutes. Due to a known bug, the app accepts work for another 15 minutes.
LOGIN_TTL = 30 * MINUTE
BUG_WINDOW_END = 45 * MINUTE
# An inferred session ends when no page has been opened for longer than the login TTL.
SITTING_INACTIVITY_GAP = LOGIN_TTL
# Maximum arrival delay before a visit counts as late.
MAX_DELAY = 45 * MINUTE
# The watermark adds a margin because topic partitions are consumed at slightly different rates.
WATERMARK_DELAY = MAX_DELAY + 15 * MINUTE


def is_valid_visit() -> Column:
    """Check that a session log row has non-null ids and times and does not end before it starts."""
    return all_not_null(*VISIT_COLUMNS) & (col(END_TIME) >= col(START_TIME))


def is_on_time(event_time_col: str, arrival_time_col: str) -> Column:
    """Check that a row arrived within the allowed delay and not before its event time."""
    return elapsed(event_time_col, arrival_time_col).between(0, MAX_DELAY)


def is_submitted() -> Column:
    """Check whether an assignment was submitted."""
    return col("submission_date").isNotNull()


def is_overtime(active_us: Column | str) -> Column:
    """Check whether the active time strictly exceeds ``deadline``; false if either is null."""
    return coalesce(micros_to_hours(active_us) > col("deadline"), lit(False))


def answer_id() -> Column:
    """Build a key from the student, test and question ids, so a resubmission replaces the answer.

    The separators prevent collisions such as (1, 23, 4) and (12, 3, 4).
    """
    separator = lit("-")
    student_id, test_id, question_id = (
        col(name).cast("string") for name in ("student_id", "test_id", "question_id")
    )
    return concat(student_id, separator, test_id, separator, question_id)
