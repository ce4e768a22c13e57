"""Approximate distinct tests, students and attempts for any date range, from daily summaries.

Exact distinct counts are not additive across days. HyperLogLog sketches are mergeable, so the log
is scanned once and later queries read only the small daily summaries.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    xxhash64,
)

from examlake.functions.nulls import all_not_null
from examlake.functions.sketches import hll_sketch
from examlake.schema import (
    ATTEMPT_KEY,
    BIGINT,
    BINARY,
    DATE,
    START_TIME,
    TableSpec,
    columns,
)
from examlake.sources.dated_log import filter_dates_updated_since
from examlake.sources.warehouse import Warehouse

DAILY_ACTIVITY = TableSpec(
    "daily_activity",
    columns(day=DATE, log_rows=BIGINT, tests=BINARY, students=BINARY, attempts=BINARY),
    key=("day",),
)
_SKETCH_COLUMNS = ["tests", "students", "attempts"]


def publish_daily_activity(
    log_df: DataFrame, gold: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Upsert one summary row per visit start date and return the updated table.

    Args:
        since: Time of the previous run. Only dates with rows logged since then are recomputed.
    """
    table = gold.table(DAILY_ACTIVITY)
    sketch_inputs = {
        "tests": "test_id",
        "students": "student_id",
        "attempts": xxhash64(*ATTEMPT_KEY),
    }
    summaries_df = (
        filter_dates_updated_since(
            log_df.filter(all_not_null(*ATTEMPT_KEY, START_TIME)),
            since if table.exists() else None,
        )
        .groupBy(col("event_date").alias("day"))
        .agg(
            count("*").alias("log_rows"),
            *(hll_sketch(id_col).alias(name) for name, id_col in sketch_inputs.items()),
        )
    )
    table.upsert(summaries_df)
    table.compact()
    return table.read()


def _merged_activity_aggs() -> list[Column]:
    return [
        coalesce(F.sum("log_rows"), lit(0)).alias("log_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    ]


def activity_between(
    summaries_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate the daily summaries in an inclusive date range into one row."""
    return summaries_df.filter(col("day").between(first_day, last_day)).agg(
        *_merged_activity_aggs()
    )


def activity_rollup(summaries_df: DataFrame) -> DataFrame:
    """Roll up the summaries to the ``day``, ``week`` (starting Monday) and ``all`` grains."""
    period_starts = {"day": col("day"), "week": trunc("day", "week"), "all": lit(None)}
    period_structs = (
        struct(lit(grain).alias("grain"), start.cast("date").alias("start"))
        for grain, start in period_starts.items()
    )
    return (
        summaries_df.select("*", inline(array(*period_structs)))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("day")).alias("period_start"),
            *_merged_activity_aggs(),
        )
        .drop("start")
    )
