"""End-to-end CLI tests for the daily pipeline, starting from raw files in the landing zone."""

import pytest
from pyspark.sql.streaming import DataStreamReader

from examlake import cli, schema
from examlake.sources.landing import entity_name
from examlake.streaming import activity, alerts, dedup, scoreboard, sittings
from tests import classroom
from tests.support import utc_timestamp, collect_sorted_rows, write_rows


@pytest.fixture
def examlake(spark, tmp_path):
    def run_cli(*args: str) -> None:
        cli.run(spark, cli.build_parser().parse_args(["--root", str(tmp_path), *args]))

    return run_cli


@pytest.fixture
def topic(classroom_export) -> tuple[str, str]:
    return "--message-files", classroom_export.location("session_messages")


def write_bronze_tables(tmp_path, *specs) -> None:
    for spec in specs:
        path = tmp_path / "bronze" / entity_name(spec) / "batch.parquet"
        write_rows(path, spec.schema, classroom.TABLES[spec.name])


def test_stream_then_load_then_publish(examlake, topic, lake, tmp_path):
    write_bronze_tables(tmp_path, *schema.CATALOG_TABLES, schema.TEST_ASSIGNMENT)
    examlake(
        "stream", "visits", "--once", *topic, "--processed-time", "2024-01-05T06:00"
    )
    examlake("load")
    examlake("publish", "--reports", "tests_incomplete", "test_funnel", "--clock-hours")
    examlake("refresh-sessions", "--since", "2024-01-01T12:00")

    assert (
        collect_sorted_rows(lake.silver.session_log.select("processed_time"))
        == [(utc_timestamp("06:00", 4),)] * 14
    )
    assert lake.silver.answer.count() == 12
    assert collect_sorted_rows(lake.gold.published("tests_incomplete")) == [(1, 1, 3)]
    avg_time_df = lake.gold.published("test_funnel").select(
        "avg_time_taken_per_student"
    )
    assert collect_sorted_rows(avg_time_df) == [(None,), (0.5,), (0.5,)]
    assert lake.gold.published("session_stats_hourly").count() == 6
    assert not (tmp_path / "errors").exists()


def test_all_streaming_jobs_run(
    examlake, topic, classroom_lake, tmp_path, classroom_export
):
    lake = classroom_lake
    write_bronze_tables(tmp_path, schema.USER_SESSION_LOG)
    stream_args = "--once", "--processed-time", "arrival", "--state-partitions", "2"
    for job in cli.STREAMS:
        examlake("--seed", classroom_export.folder, "stream", job, *topic, *stream_args)

    assert lake.silver.log(schema.SESSION_LOG).read().count() == 14
    assert lake.silver.session_messages.count() == 14
    assert lake.silver.answer.count() == 12
    assert lake.gold.log(dedup.UNIQUE_VISITS).read().count() == 14
    assert lake.gold.read(activity.ATTEMPT_PROGRESS).filter("overtime").count() == 2
    assert lake.gold.read(scoreboard.SCOREBOARD).count() == 5
    assert collect_sorted_rows(
        lake.gold.log(alerts.LOGIN_ALERTS).read().select("msg_offset")
    ) == [(14,)]
    hourly_rows = collect_sorted_rows(lake.gold.read(activity.HOURLY_ACTIVITY))
    assert {start.hour: count for start, count, *_ in hourly_rows} == {
        9: 2,
        10: 4,
        11: 2,
        12: 1,
        14: 3,
        0: 2,
    }
    assert lake.gold.log(sittings.SITTINGS).read().count() == 6


def test_kafka_options_are_passed_to_reader(examlake, monkeypatch):
    def failing_load(reader, **options):
        raise ConnectionRefusedError(options)

    monkeypatch.setattr(DataStreamReader, "load", failing_load)
    source_args = (
        "--brokers",
        "broker.example:9092",
        "--starting-offsets",
        '{"visits":{"0":7}}',
    )
    with pytest.raises(ConnectionRefusedError) as exc_info:
        examlake(
            "stream", "replay", *source_args, "--kafka-option", "maxOffsetsPerTrigger=5"
        )
    assert exc_info.value.args[0] == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "visits",
        "startingOffsets": '{"visits":{"0":7}}',
        "maxOffsetsPerTrigger": "5",
    }


def test_retry_loads_quarantined_child_rows_after_parent_arrives(
    examlake, lake, tmp_path
):
    quarantine_args = (
        "--errors",
        str(tmp_path / "elsewhere"),
        "--run-date",
        "2024-02-03",
    )
    write_bronze_tables(tmp_path, schema.QUESTION)
    examlake(*quarantine_args, "check")
    assert (tmp_path / "elsewhere/20240203/question_errors.parquet").is_dir()

    write_bronze_tables(tmp_path, schema.TEST)
    examlake("load-as-new", "test")
    examlake(*quarantine_args, "retry", "--tables", "question")
    examlake("compact")
    assert lake.silver.question.count() == 6


def test_correction_is_previewed_then_applied_by_next_load(examlake, lake, tmp_path):
    write_bronze_tables(tmp_path, *schema.CATALOG_TABLES, schema.ANSWER)
    examlake("load")
    correction = (111, 11, "Choice 1", 0)
    write_rows(
        tmp_path / "bronze/choice/next_day.parquet", schema.CHOICE.schema, [correction]
    )
    examlake("publish", "--reports", "regrade_after_key_change")
    regraded_df = lake.gold.published("regrade_after_key_change")
    assert collect_sorted_rows(regraded_df.select("student_id", "lost")) == [
        (1, 1),
        (2, 1),
        (5, 1),
    ]

    examlake("load")
    assert collect_sorted_rows(lake.silver.choice.filter("choice_id = 111")) == [
        correction
    ]
    assert not (tmp_path / "errors").exists()


def test_maintenance_commands(
    examlake, topic, classroom_export, lake, tmp_path, capsys
):
    seed_args = "--seed", classroom_export.folder
    examlake(*seed_args, "stream", "land", "--once", *topic)
    examlake(
        *seed_args, "publish", "--reports", "failed_stores", "--last-load", "2024-01-03"
    )
    assert lake.gold.published("failed_stores").count() == 1

    examlake(*seed_args, "repair", "--last-load", "2024-01-03")
    examlake(
        *seed_args, "publish", "--reports", "failed_stores", "--last-load", "2024-01-03"
    )
    assert lake.gold.published("failed_stores").isEmpty()

    examlake(*seed_args, "compact-log")
    examlake(*seed_args, "summarise-activity")
    examlake(*seed_args, "backfill-activity", "--days", "2024-01-02", "2024-01-09")
    assert lake.gold.published("activity_by_date").count() == 1
    assert lake.silver.published("session_log_compacted").count() == 14
    assert lake.gold.published("activity_rollup").count() == 4

    capsys.readouterr()
    examlake("list-unused")
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/silver/answer/changes=1",
        f"{tmp_path}/gold/failed_stores/snapshot=1",
    ]


def test_error_message_names_missing_option(examlake):
    with pytest.raises(SystemExit, match="failed_stores needs --last-load"):
        examlake("publish", "--reports", "failed_stores")
    with pytest.raises(SystemExit, match="--brokers"):
        examlake("stream", "visits")
