"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from examlake import schema
from examlake.definitions import get_definition_sql
from examlake.gold.from_topic import topic_to_gold
from examlake.plans.streams import stream_session_ingest
from examlake.schema import (
    ANSWER,
    SESSION_LOG,
    SESSION_MESSAGES,
    TOPIC_ORDER,
    USER_SESSION_LOG,
)
from examlake.sources.files import TemporaryFolder
from examlake.sources.lake import open_lake
from examlake.sources.landing import ExportedLanding, LandingFolders
from examlake.sources.parquet import ParquetLog
from examlake.sources.streams import replay_in_order
from examlake.streaming import activity, alerts, dedup, ingest, scoreboard, sittings
from examlake.streaming.runner import Runner
from tests import classroom
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    utc_timestamp,
    make_event_json,
    create_df,
    collect_records,
    collect_sorted_rows,
    run_sql,
    write_rows,
)


class CrashingRunner(Runner):
    """Runner that fails after writing a micro-batch, before Spark commits it to the checkpoint."""

    def start(self, stream_df, sink, *args):
        def write_and_crash(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise OSError("made to crash")

        return super().start(stream_df, write_and_crash, *args)


class StreamingHarness:
    """Provide a lake seeded with an export's catalog tables, and input folders for streams."""

    def __init__(self, export, folder: Path, stored=schema.CATALOG_TABLES):
        self.export = export
        self.lake = open_lake(export.spark, str(folder), seeds=export.locations(stored))
        self.runner = Runner(self.lake.checkpoints)
        self.stream = LandingFolders(export.spark, str(folder / "input")).stream
        self._folder, self._files = folder / "input", 0

    def feed(self, spec, rows) -> None:
        self._files += 1
        write_rows(
            self._folder / spec.name / f"{self._files}.parquet", spec.schema, rows
        )

    def in_order(self, spec, *order_cols):
        return collect_records(self.export.read(spec).orderBy(*order_cols))

    def shuffled(self, df):
        records = collect_records(df)
        return random.Random(0).sample(records, len(records))

    def run_in_thirds(self, start_query, *inputs) -> None:
        """Restart the query for each third of the input, injecting one crash on the second."""
        for chunk_index in range(3):
            for spec, rows in inputs:
                self.feed(
                    spec,
                    rows[
                        len(rows)
                        * chunk_index
                        // 3 : len(rows)
                        * (chunk_index + 1)
                        // 3
                    ],
                )
            if chunk_index == 1:
                with pytest.raises(StreamingQueryException, match="made to crash"):
                    start_query(
                        CrashingRunner(self.runner.checkpoint)
                    ).awaitTermination()
            start_query(self.runner).awaitTermination()

    def check(self, result_df, definition_name: str) -> None:
        assert_matches_sql_definition(result_df, definition_name, self.export.folder)


@pytest.fixture
def rig(disorderly_export, tmp_path) -> StreamingHarness:
    return StreamingHarness(disorderly_export, tmp_path)


def compute_expected_sink_rows(data_dir: str):
    events_subquery = f"({get_definition_sql('visit_events')})"
    answer_columns = (
        "concat_ws('-', student_id, test_id, question_id),"
        " test_id, student_id, question_id, choice_id, session_end_time"
    )
    return (
        run_sql(
            data_dir, f"SELECT {', '.join(schema.VISIT_COLUMNS)} FROM {events_subquery}"
        ),
        run_sql(
            data_dir,
            f"SELECT {answer_columns} FROM {events_subquery} WHERE choice_id IS NOT NULL",
        ),
    )


def test_ingest_visits_writes_to_all_three_sinks_exactly_once(rig):
    rig.run_in_thirds(
        lambda runner: ingest.ingest_visits(
            rig.stream(SESSION_MESSAGES), rig.lake, runner
        ),
        (SESSION_MESSAGES, rig.shuffled(rig.export.session_messages)),
    )
    expected_visits, expected_answers = compute_expected_sink_rows(rig.export.folder)
    assert_same_rows(
        rig.lake.silver.session_log.dropna().select(schema.VISIT_COLUMNS),
        expected_visits,
    )
    assert_same_rows(rig.lake.bronze.read(ANSWER), expected_answers)

    quarantined_df = rig.lake.quarantine.read(SESSION_MESSAGES)
    errors_df = quarantined_df.select(
        "msg_partition", "msg_offset", "msg_time", "error_reason"
    )
    rig.check(errors_df, "stream_quarantine_messages")
    assert (
        quarantined_df.drop("error_reason")
        .exceptAll(rig.export.session_messages)
        .isEmpty()
    )


def test_stream_session_ingest_returns_rows_from_both_sinks(spark, disorderly_export):
    result_df = stream_session_ingest(spark, disorderly_export.folder)
    expected_visits, expected_answers = compute_expected_sink_rows(
        disorderly_export.folder
    )
    session_log_df = result_df.filter(
        "sink = 'session_log' AND processed_time IS NOT NULL"
    )
    assert_same_rows(session_log_df.select(schema.VISIT_COLUMNS), expected_visits)
    assert_same_rows(
        result_df.filter("sink = 'answer'").select(ANSWER.columns), expected_answers
    )


def test_answer_upserts_are_order_independent(disorderly_export, tmp_path):
    rig = StreamingHarness(disorderly_export, tmp_path, schema.BATCH_TABLES)
    silver = rig.lake.silver
    quarantine = rig.lake.quarantine
    rig.run_in_thirds(
        lambda runner: ingest.load_answers(
            rig.stream(ANSWER), silver, quarantine, runner
        ),
        (ANSWER, rig.shuffled(ExportedLanding(rig.export).read(ANSWER))),
    )
    rig.check(silver.answer, "ingest_answer")
    assert not quarantine.read(ANSWER).isEmpty()


def test_tie_breaking_ignores_micro_batch_order_after_compaction(
    classroom_export, tmp_path
):
    rig = StreamingHarness(classroom_export, tmp_path)
    silver = rig.lake.silver
    quarantine = rig.lake.quarantine
    for student_id in (1, 3, 2):
        rig.feed(ANSWER, [("same", 1, student_id, 11, 111, utc_timestamp("10:00"))])
        ingest.load_answers(
            rig.stream(ANSWER), silver, quarantine, rig.runner
        ).awaitTermination()
        silver.table(ANSWER).compact()
    assert collect_sorted_rows(silver.answer.select("student_id")) == [(3,)]


def test_topic_replay_recovers_missing_visits_exactly_once(disorderly_export, tmp_path):
    rig = StreamingHarness(disorderly_export, tmp_path, [SESSION_LOG])
    silver = rig.lake.silver
    rig.run_in_thirds(
        lambda runner: ingest.replay_topic(
            rig.stream(SESSION_MESSAGES), silver, runner
        ),
        (SESSION_MESSAGES, rig.in_order(SESSION_MESSAGES, *TOPIC_ORDER)),
    )
    fresh_runner = Runner(str(tmp_path / "again"))
    ingest.replay_topic(
        rig.stream(SESSION_MESSAGES), silver, fresh_runner
    ).awaitTermination()
    recovered_df = silver.log(SESSION_LOG).read()
    assert not recovered_df.isEmpty()
    rig.check(recovered_df, "stream_replay_topic")


def test_retries_are_deduplicated_across_restarts(rig):
    gold = rig.lake.gold
    rig.run_in_thirds(
        lambda runner: dedup.deduplicate_visits(
            rig.stream(SESSION_MESSAGES), gold, runner
        ),
        (SESSION_MESSAGES, rig.in_order(SESSION_MESSAGES, *TOPIC_ORDER)),
    )
    rig.check(gold.log(dedup.UNIQUE_VISITS).read(), "stream_dedup")


def test_dedup_emits_events_immediately_and_evicts_expired_state(rig):
    unique_visits_log = rig.lake.gold.log(dedup.UNIQUE_VISITS)
    runner = Runner(rig.runner.checkpoint, every="100 milliseconds")
    query = dedup.deduplicate_visits(
        rig.stream(SESSION_MESSAGES), rig.lake.gold, runner
    )
    # Each dropped retry extends the deduplication window for the next arrival.
    expected_by_arrival_time = {
        "09:59": [0],
        "10:00": [0],
        "10:45": [0],
        "11:30": [0],
        "12:15:01": [0, 4],
        "20:00": [0, 4, 5],
    }
    try:
        for offset, (arrival_time, expected) in enumerate(
            expected_by_arrival_time.items()
        ):
            payload = make_event_json(
                1,
                1,
                1,
                1,
                None,
                utc_timestamp(arrival_time),
                utc_timestamp(arrival_time),
            )
            rig.feed(
                SESSION_MESSAGES, [(offset, 0, utc_timestamp(arrival_time), payload)]
            )
            query.processAllAvailable()
            assert [
                n
                for (n,) in collect_sorted_rows(
                    unique_visits_log.read().select("msg_offset")
                )
            ] == expected
    finally:
        query.stop()
    assert runner.state(rig.export.spark, operator=0).count() == 2


def test_attempt_progress_handles_out_of_order_rows(rig):
    gold = rig.lake.gold
    rig.run_in_thirds(
        lambda runner: activity.track_attempt_progress(
            rig.stream(SESSION_LOG), rig.export, gold, runner
        ),
        (SESSION_LOG, rig.shuffled(rig.export.session_log)),
    )
    rig.check(gold.read(activity.ATTEMPT_PROGRESS), "stream_attempt_progress")


def test_hourly_activity_is_counted_exactly_once(rig):
    gold = rig.lake.gold
    rig.run_in_thirds(
        lambda runner: activity.track_hourly_activity(
            rig.stream(SESSION_LOG), gold, runner
        ),
        (SESSION_LOG, rig.in_order(SESSION_LOG, "processed_time")),
    )
    # Distinct-count sketches are exact at cardinalities this low.
    rig.check(gold.read(activity.HOURLY_ACTIVITY), "exact_hourly_activity")


def test_closed_and_open_sittings_match_sql_definition(rig):
    gold = rig.lake.gold
    assert sittings.read_open_sittings(gold.spark, rig.runner).isEmpty()
    rig.run_in_thirds(
        lambda runner: sittings.track_sittings(rig.stream(SESSION_LOG), gold, runner),
        (SESSION_LOG, rig.in_order(SESSION_LOG, "processed_time")),
    )
    closed_df = gold.log(sittings.SITTINGS).read()
    open_df = sittings.read_open_sittings(gold.spark, rig.runner)
    assert closed_df.count() > open_df.count() > 0
    rig.check(closed_df.unionByName(open_df), "stream_infer_sessions")


def test_emitted_and_pending_alerts_match_sql_definition(rig):
    gold = rig.lake.gold
    rig.run_in_thirds(
        lambda runner: alerts.emit_login_alerts(
            rig.stream(SESSION_MESSAGES), rig.stream(USER_SESSION_LOG), gold, runner
        ),
        (SESSION_MESSAGES, rig.in_order(SESSION_MESSAGES, *TOPIC_ORDER)),
        (USER_SESSION_LOG, rig.in_order(USER_SESSION_LOG, "session_timestamp")),
    )
    emitted_df = gold.log(alerts.LOGIN_ALERTS).read()
    pending_df = alerts.pending_alerts(gold)
    assert emitted_df.count() > pending_df.count() > 0
    rig.check(emitted_df.unionByName(pending_df), "stream_expired_session_alerts")


def feed_with_alternating_lag(rig):
    """Feed messages and logins in three steps, with each stream lagging in turn."""

    def make_answer_message(offset: int, event_time: str, arrival_time: str) -> tuple:
        return (
            offset,
            0,
            utc_timestamp(arrival_time),
            make_event_json(
                offset, 1, 1, 1, 1, utc_timestamp(event_time), utc_timestamp(event_time)
            ),
        )

    steps = [
        (
            [
                make_answer_message(1, "08:00", "08:00"),
                make_answer_message(2, "12:00", "12:00"),
            ],
            [(1, 1, 2, utc_timestamp("01:00"))],
        ),
        # The login for the first answer arrives late, then the login stream moves far ahead.
        ([], [(2, 1, 1, utc_timestamp("07:30")), (3, 1, 2, utc_timestamp("23:00"))]),
        (
            [
                make_answer_message(3, "11:15", "12:00"),
                make_answer_message(4, "20:00", "20:00"),
            ],
            [],
        ),
    ]
    for messages, logins in steps:
        rig.feed(SESSION_MESSAGES, messages)
        rig.feed(USER_SESSION_LOG, logins)
        yield


def start_login_alert_stream(rig, runner):
    streams = rig.stream(SESSION_MESSAGES), rig.stream(USER_SESSION_LOG)
    return alerts.emit_login_alerts(*streams, rig.lake.gold, runner)


def test_alerts_wait_for_lagging_stream(rig):
    query = start_login_alert_stream(
        rig, Runner(rig.runner.checkpoint, every="100 milliseconds")
    )
    try:
        for _ in feed_with_alternating_lag(rig):
            query.processAllAvailable()
    finally:
        query.stop()
    emitted_df = rig.lake.gold.log(alerts.LOGIN_ALERTS).read()
    assert collect_sorted_rows(emitted_df.select("msg_offset")) == [(2,), (3,)]


def test_alerts_are_emitted_when_one_stream_is_idle_after_restart(rig):
    for _ in feed_with_alternating_lag(rig):
        start_login_alert_stream(rig, rig.runner).awaitTermination()
    emitted_df = rig.lake.gold.log(alerts.LOGIN_ALERTS).read()
    assert collect_sorted_rows(emitted_df.select("msg_offset")) == [(2,), (3,)]
    assert collect_sorted_rows(
        alerts.pending_alerts(rig.lake.gold).select("msg_offset")
    ) == [(4,)]
    assert rig.lake.gold.read(alerts.RECENT_EVENTS).count() == 2


def test_state_partition_count_is_configurable_per_job(rig):
    rig.feed(SESSION_LOG, classroom.TABLES["session_log"])
    runner = Runner(rig.runner.checkpoint, state_partitions=5)
    query = activity.track_hourly_activity(
        rig.stream(SESSION_LOG), rig.lake.gold, runner
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5


def test_scoreboard_regrades_existing_answers_after_answer_key_correction(
    spark, classroom_export, tmp_path
):
    rig = StreamingHarness(classroom_export, tmp_path)
    silver, gold = rig.lake.silver, rig.lake.gold
    for student_id, expected_correct in ((1, 0), (2, 2)):
        payload = make_event_json(
            student_id,
            1,
            student_id,
            11,
            112,
            utc_timestamp("10:00"),
            utc_timestamp("10:01"),
        )
        rig.feed(SESSION_MESSAGES, [(student_id, 0, utc_timestamp("10:01"), payload)])
        messages_df = rig.stream(SESSION_MESSAGES)
        scoreboard.track_scoreboard(
            messages_df, silver, gold, rig.runner
        ).awaitTermination()
        scoreboard_df = gold.read(scoreboard.SCOREBOARD)
        assert collect_sorted_rows(scoreboard_df) == [
            (1, 11, student_id, expected_correct, utc_timestamp("10:01"))
        ]
        silver.table(schema.CHOICE).upsert(
            create_df(spark, schema.CHOICE.schema, [(112, 11, "", 1)])
        )


def test_scoreboard_retracts_superseded_answers(rig):
    gold = rig.lake.gold
    rig.run_in_thirds(
        lambda runner: scoreboard.track_scoreboard(
            rig.stream(SESSION_MESSAGES), rig.export, gold, runner
        ),
        (SESSION_MESSAGES, rig.shuffled(rig.export.session_messages)),
    )
    rig.check(gold.read(scoreboard.SCOREBOARD), "stream_question_scoreboard")


def test_topic_to_gold_recovers_from_failure_between_sink_writes(rig, monkeypatch):
    messages = rig.shuffled(rig.export.session_messages)
    original_append = ParquetLog.append

    def fail_on_answer_append(log, df, batch_id):
        if log.spec is ANSWER:
            raise OSError("made to crash")
        original_append(log, df, batch_id)

    rig.feed(SESSION_MESSAGES, messages[:100])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetLog, "append", fail_on_answer_append)
        topic_to_gold(rig.stream(SESSION_MESSAGES), rig.lake)
    rig.feed(SESSION_MESSAGES, messages[100:])
    rig.check(
        topic_to_gold(rig.stream(SESSION_MESSAGES), rig.lake), "topic_to_gold_run"
    )
    assert_same_rows(rig.lake.silver.session_messages, rig.export.session_messages)


def test_ordered_replay_delivers_all_rows_oldest_first(classroom_export, tmp_path):
    batches = []
    stream_df = replay_in_order(
        classroom_export, SESSION_LOG, ["processed_time"], min_batches=4
    )
    Runner(str(tmp_path)).start(
        stream_df,
        lambda df, _: batches.append(collect_sorted_rows(df.select("processed_time"))),
    ).awaitTermination()
    assert len(batches) == 4
    assert sum(batches, []) == sorted(
        row[-1:] for row in classroom.TABLES["session_log"]
    )


def test_replay_falls_back_to_single_batch_when_files_cannot_be_ordered(
    classroom_export, tmp_path, monkeypatch
):
    monkeypatch.setattr(TemporaryFolder, "date_files", lambda folder, names: False)
    batch_sizes = []
    stream_df = replay_in_order(classroom_export, SESSION_LOG, ["processed_time"])
    Runner(str(tmp_path)).start(
        stream_df, lambda df, _: batch_sizes.append(df.count())
    ).awaitTermination()
    assert batch_sizes == [14]


def test_stream_leaves_session_conf_unchanged(spark, rig):
    original_conf, stream_conf = spark.conf.getAll, {}
    rig.feed(SESSION_LOG, classroom.TABLES["session_log"])
    rig.runner.start(
        rig.stream(SESSION_LOG),
        lambda df, _: stream_conf.update(df.sparkSession.conf.getAll),
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
    assert "RocksDB" in stream_conf["spark.sql.streaming.stateStore.providerClass"]
    assert (
        stream_conf["spark.sql.shuffle.partitions"]
        == original_conf["spark.sql.shuffle.partitions"]
    )
