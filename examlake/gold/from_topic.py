"""End-to-end job that processes visit messages through bronze, silver and gold in one run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from examlake.functions.times import micros_to_hours, sum_durations
from examlake.reports import blocks
from examlake.schema import ANSWER, SESSION_MESSAGES
from examlake.sources.lake import Lake
from examlake.sources.tables import Tables
from examlake.streaming import ingest
from examlake.streaming.runner import Runner


def test_activity(tables: Tables) -> DataFrame:
    """Aggregate logged visits, students, active hours, answers and correct answers per test."""
    visit_stats_df = (
        blocks.attempt_totals(tables.stays)
        .groupBy("test_id")
        .agg(
            F.sum("log_rows").alias("visits"),
            count("*").alias("students"),
            micros_to_hours(sum_durations("active_us")).alias("active_hrs"),
        )
    )
    answer_stats_df = (
        blocks.grade_answers(tables.answer, tables.choice)
        .groupBy("test_id")
        .agg(count("*").alias("answers"), count_if("is_right").alias("right_answers"))
    )
    test_ids_df = tables.test.select("test_id")
    return (
        test_ids_df.join(visit_stats_df, "test_id", "left")
        .join(answer_stats_df, "test_id", "left")
        .fillna(0)
    )


def topic_to_gold(
    messages_df: DataFrame,
    lake: Lake,
    processed_time_mode: ingest.ProcessedTimeMode = "clock",
) -> DataFrame:
    """Process all available messages and return the newly published ``test_activity`` table.

    Each stage reads the previous stage's output and has its own checkpoint, so the run can be
    interrupted at any point and resumed.
    """
    landing_runner, visits_runner, answers_runner = (
        Runner(f"{lake.checkpoints}/{stage}") for stage in ("land", "visits", "answers")
    )
    bronze, silver = lake.bronze, lake.silver
    ingest.land_messages(messages_df, bronze, landing_runner).awaitTermination()
    ingest.ingest_visits(
        bronze.stream(SESSION_MESSAGES), lake, visits_runner, processed_time_mode
    ).awaitTermination()
    ingest.load_answers(
        bronze.stream(ANSWER), silver, lake.quarantine, answers_runner
    ).awaitTermination()
    return lake.gold.publish("test_activity", test_activity(silver))
