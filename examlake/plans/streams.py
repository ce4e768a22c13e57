"""Entry points for streaming jobs that replay an export's logs to completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from examlake.operators.joins import semi_join
from examlake.operators.keyed import effective_changes
from examlake.plans.sandbox import create_sandbox
from examlake.schema import (
    ANSWER,
    END_TIME,
    PAGE_KEY,
    SESSION_LOG,
    SESSION_MESSAGES,
    START_TIME,
    TOPIC_ORDER,
    USER_SESSION_LOG,
)
from examlake.sources.lake import Lake
from examlake.sources.landing import ExportedLanding
from examlake.sources.streams import replay_table, replay_in_order
from examlake.streaming import activity, alerts, dedup, ingest, scoreboard, sittings
from examlake.streaming.runner import Runner


def _create_one_off_runner(lake: Lake) -> Runner:
    """Create a runner with one state partition per current core, as its checkpoint is never resumed."""
    num_cores = lake.silver.spark.sparkContext.defaultParallelism
    return Runner(lake.checkpoints, state_partitions=num_cores)


def stream_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into an empty lake and return the rows in the session log and answer sinks."""
    export, lake = create_sandbox(spark, data_dir, stored=())
    runner = _create_one_off_runner(lake)
    messages = replay_table(export, SESSION_MESSAGES)
    ingest.ingest_visits(messages, lake, runner).awaitTermination()
    visits_df = lake.silver.session_log.withColumn("sink", lit(SESSION_LOG.name))
    answers_df = lake.bronze.read(ANSWER).withColumn("sink", lit(ANSWER.name))
    id_cols = ["session_id", "answer_id", *PAGE_KEY, "choice_id"]
    time_cols = [START_TIME, END_TIME, "answer_timestamp", "processed_time"]
    return visits_df.unionByName(answers_df, allowMissingColumns=True).select(
        "sink", *id_cols, *time_cols
    )


def stream_replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the visits added to the session log, with their arrival times."""
    export, lake = create_sandbox(spark, data_dir)
    messages = replay_in_order(export, SESSION_MESSAGES, TOPIC_ORDER)
    ingest.replay_topic(
        messages, lake.silver, _create_one_off_runner(lake)
    ).awaitTermination()
    return lake.silver.log(SESSION_LOG).read()


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages and return them with their error reasons."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    messages = replay_table(export, SESSION_MESSAGES)
    ingest.quarantine_messages(messages, lake.quarantine, runner).awaitTermination()
    quarantined_df = lake.quarantine.read(SESSION_MESSAGES)
    return quarantined_df.select(
        "msg_partition", "msg_offset", "msg_time", "error_reason"
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream answers from the landing files into silver and return the inserted or updated rows."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    landing_stream = ExportedLanding(export).stream(ANSWER)
    ingest.load_answers(
        landing_stream, lake.silver, lake.quarantine, runner
    ).awaitTermination()
    landing_keys_df = (
        ExportedLanding(export).read(ANSWER).select(*ANSWER.key).distinct()
    )
    merged_df = semi_join(lake.silver.answer, landing_keys_df, ANSWER.key)
    return effective_changes(export.answer, merged_df, ANSWER)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's deduplicated events, excluding late arrivals."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    messages = replay_in_order(export, SESSION_MESSAGES, TOPIC_ORDER)
    dedup.deduplicate_visits(messages, lake.gold, runner).awaitTermination()
    return lake.gold.log(dedup.UNIQUE_VISITS).read()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming counts of visits, tests, students and questions per clock hour."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    session_log = replay_in_order(export, SESSION_LOG, ["processed_time"])
    activity.track_hourly_activity(session_log, lake.gold, runner).awaitTermination()
    return lake.gold.read(activity.HOURLY_ACTIVITY)


def stream_attempt_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each attempt's progress from the session log stream and return the resulting table."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    session_log = replay_table(export, SESSION_LOG)
    activity.track_attempt_progress(
        session_log, export, lake.gold, runner
    ).awaitTermination()
    return lake.gold.read(activity.ATTEMPT_PROGRESS)


def stream_infer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log stream and return closed sessions plus those still open at end of input."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    session_log = replay_in_order(export, SESSION_LOG, ["processed_time"])
    sittings.track_sittings(session_log, lake.gold, runner).awaitTermination()
    closed_sessions_df = lake.gold.log(sittings.SITTINGS).read()
    return closed_sessions_df.unionByName(sittings.read_open_sittings(spark, runner))


def stream_expired_session_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for answers without a valid login, whether emitted or pending at end of input."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    messages = replay_in_order(export, SESSION_MESSAGES, TOPIC_ORDER)
    logins = replay_in_order(export, USER_SESSION_LOG, ["session_timestamp"])
    alerts.emit_login_alerts(messages, logins, lake.gold, runner).awaitTermination()
    emitted_alerts_df = lake.gold.log(alerts.LOGIN_ALERTS).read()
    return emitted_alerts_df.unionByName(alerts.pending_alerts(lake.gold))


def stream_question_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming counts of current and correct answers per question."""
    export, lake = create_sandbox(spark, data_dir)
    runner = _create_one_off_runner(lake)
    messages = replay_table(export, SESSION_MESSAGES)
    scoreboard.track_scoreboard(messages, export, lake.gold, runner).awaitTermination()
    return lake.gold.read(scoreboard.SCOREBOARD)
