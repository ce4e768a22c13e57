"""Test tables, append-only logs, the quarantine and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, ParseException

from examlake.ingest.load import load_table
from examlake.schema import (
    ANSWER,
    BIGINT,
    SESSION_MESSAGES,
    STRING,
    TEST,
    TableSpec,
    columns,
)
from examlake.sources import parquet, scratch
from examlake.sources.batches import BatchId
from examlake.sources.delta import build_merge_statement
from examlake.sources.files import Folder
from examlake.sources.quarantine import Quarantine
from examlake.sources.streams import to_messages
from examlake.sources.warehouse import Warehouse
from examlake.streaming.runner import Runner
from tests import classroom
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    contents,
    create_df,
    fail_on_evaluation,
    collect_sorted_rows,
    unreadable,
)

UNVERSIONED_SPEC = TableSpec("plain", columns(key=BIGINT, value=BIGINT), key=("key",))
VERSIONED_SPEC = TableSpec(
    "versioned", UNVERSIONED_SPEC.schema, key=("key",), recency=("value",)
)


def create_key_value_df(spark, *rows):
    return create_df(spark, UNVERSIONED_SPEC.schema, rows)


@pytest.mark.parametrize(
    "spec", [UNVERSIONED_SPEC, VERSIONED_SPEC], ids=lambda spec: spec.name
)
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(
        st.dictionaries(st.none() | st.integers(0, 4), st.integers(0, 9), min_size=2),
        min_size=4,
        max_size=5,
    ),
    compact_after=st.integers(0, 4),
)
def test_upserts_match_dict_update_semantics(
    spark, tmp_path_factory, spec, batches, compact_after
):
    table = Warehouse(spark, str(tmp_path_factory.mktemp("tables"))).table(spec)
    expected = {}
    for batch_index, batch in enumerate(batches):
        table.upsert(create_key_value_df(spark, *batch.items()))
        if batch_index == compact_after:
            table.compact()
        for key, value in batch.items():
            expected[key] = (
                max(value, expected.get(key, value)) if spec.recency else value
            )
    assert_same_rows(table.read(), expected.items())


def test_missing_table_reads_as_empty_with_schema(lake):
    assert not lake.silver.table(ANSWER).exists()
    assert lake.silver.answer.schema == ANSWER.schema
    assert lake.silver.answer.isEmpty() and lake.silver.session_log.isEmpty()


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_raises_and_leaves_files_unchanged(spark, lake, tmp_path, write):
    table = lake.silver.table(UNVERSIONED_SPEC)
    table.replace(create_key_value_df(spark, (1, 1)))
    files_before = contents(tmp_path)
    with pytest.raises(Exception, match="made to fail"):
        getattr(table, write)(fail_on_evaluation(create_key_value_df(spark, (1, 2))))
    assert contents(tmp_path) == files_before
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_reads_are_snapshot_isolated(spark, lake):
    table = lake.silver.table(UNVERSIONED_SPEC)
    table.replace(create_key_value_df(spark, (1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", snapshot_df.value + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [(1, 2)],
    )


def test_small_upsert_does_not_rewrite_large_table(spark, lake, monkeypatch):
    monkeypatch.setattr(parquet, "MAX_CHANGE_SETS", 2)
    table = lake.silver.table(UNVERSIONED_SPEC)
    table.replace(spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    table.upsert(create_key_value_df(spark, (1, 0)))
    table.compact_if_due()
    assert table.root.names() == ["changes=2", "snapshot=1"]

    table.upsert(create_key_value_df(spark, (-1, 0)))
    table.compact_if_due()
    assert all("snapshot=3" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.read().filter("value = 0")) == [(-1, 0), (1, 0)]

    table.upsert(create_key_value_df(spark, (2, 0)))
    unused_folders = [Path(folder).name for folder in lake.silver.unused_folders()]
    assert unused_folders == ["changes=2", "changes=3", "snapshot=1"]


def test_load_reads_and_rewrites_only_affected_partitions(
    spark, classroom_lake, tmp_path
):
    silver = classroom_lake.silver
    table = classroom_lake.silver.table(ANSWER)
    unaffected_rows = [
        (f"1-{test_id}-1", test_id, 1, 1, 1, None) for test_id in (5000, 9000)
    ]
    table.replace(
        create_df(
            spark, ANSWER.schema, [("1-1-11", 1, 1, 11, 111, None), *unaffected_rows]
        )
    )
    unaffected_files = {
        path: data
        for path, data in contents(tmp_path).items()
        if "range=0" not in str(path)
    }
    with unreadable(path for path in unaffected_files if path.suffix == ".parquet"):
        for answer_time in ("10:00", "11:00"):
            updated_row = ("1-1-11", 1, 1, 11, 112, utc_timestamp(answer_time))
            batch_df = create_df(spark, ANSWER.schema, [updated_row])
            load_table(batch_df, ANSWER, silver, classroom_lake.quarantine)

    assert_same_rows(silver.answer, [updated_row, *unaffected_rows])
    assert (table.root / "partitions=3").names() == ["test_range=0"]
    assert [folder.partition("answer/")[2] for folder in silver.unused_folders()] == [
        "changes=2",
        "changes=3",
        "partitions=2/test_range=0",
        "snapshot=1/test_range=0",
    ]


def test_seed_data_is_never_modified(spark, classroom_export, classroom_lake, lake):
    files_before = contents(Path(classroom_export.folder))
    table = classroom_lake.silver.table(TEST)
    table.upsert(create_df(spark, TEST.schema, [(4, 1, 1.0, 1)]))
    with pytest.raises(FileNotFoundError, match="seed"):
        lake.silver.read(TEST)

    table.compact_if_due()
    assert_same_rows(lake.silver.test, [*classroom.TABLES["test"], (4, 1, 1.0, 1)])
    assert contents(Path(classroom_export.folder)) == files_before


def test_folder_listing_skips_hidden_entries_and_handles_special_characters(
    spark, tmp_path
):
    folder = tmp_path / "a, b}"
    for name in ("x,y", "z é", "_staging", ".hidden"):
        (folder / name).mkdir(parents=True)
    assert Folder(spark, str(folder)).names() == ["x,y", "z é"]
    assert Folder(spark, str(folder / "x,y")).names() == []
    assert Folder(spark, str(folder / "absent")).names() == []


def test_log_append_is_idempotent_per_batch_id(spark, lake):
    log = lake.silver.log(UNVERSIONED_SPEC)
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("b", 0),
    ):
        log.append(create_key_value_df(spark, (1, batch_id.number)), batch_id)
    assert collect_sorted_rows(log.read()) == [(1, 0), (1, 0), (1, 1)]


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_log_compaction_preserves_rows_and_reduces_file_count(
    spark, lake, tmp_path, partition_by
):
    log = lake.silver.log(
        TableSpec("log", UNVERSIONED_SPEC.schema, partition_by=partition_by)
    )
    expected = []

    def append_batches(writer: str, *batch_numbers: int) -> None:
        for batch_number in batch_numbers:
            expected.append((1, len(expected)))
            log.append(
                create_key_value_df(spark, expected[-1]).coalesce(1),
                BatchId(writer, batch_number),
            )

    log.compact()
    append_batches("a-1", 8, 9, 10)
    append_batches("b", 0)
    log.compact()
    assert len(log.read().inputFiles()) == 2
    log.append(create_key_value_df(spark, (1, -1)), BatchId("a-1", 10))
    append_batches("a-1", 11, 12)
    log.append(create_key_value_df(spark), BatchId("a-1", 13))
    append_batches("b", 1)
    assert_same_rows(log.read(), expected)
    for _ in range(2):
        log.compact()
        assert_same_rows(log.read(), expected)
        assert len(log.read().inputFiles()) == 3

    sink_log = lake.gold.log(UNVERSIONED_SPEC)
    Runner(str(tmp_path / "checkpoint")).start(
        log.stream(), sink_log.append
    ).awaitTermination()
    assert_same_rows(
        sink_log.read().select("value"), [(value,) for _, value in expected]
    )


def test_batch_replayed_next_day_is_not_quarantined_twice(spark, tmp_path):
    rejected_df = create_df(
        spark,
        UNVERSIONED_SPEC.with_columns(error_reason=STRING).schema,
        [(1, 1, "why")],
    )
    for day, batch_number in ((1, 0), (2, 0), (3, 1)):
        quarantine = Quarantine(spark, str(tmp_path), date(2024, 1, day))
        quarantine.add(UNVERSIONED_SPEC, rejected_df, BatchId("stream", batch_number))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["20240101", "20240103"]
    assert quarantine.read(UNVERSIONED_SPEC).count() == 2


def test_scratch_tables_use_checkpoint_folder_and_are_cleaned_up(spark):
    checkpoint_folder = scratch.get_checkpoint_folder(spark)
    assert checkpoint_folder.uri == spark.conf.get("spark.checkpoint.dir")
    entries_before = checkpoint_folder.names()
    with scratch.staged(spark.range(3)) as staged_df:
        assert all(checkpoint_folder.uri in path for path in staged_df.inputFiles())
    assert checkpoint_folder.names() == entries_before

    store = scratch.IterationStore(spark)
    state_df = spark.range(3)
    for _ in range(3):
        state_df = store.advance(state_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(state_df) == [(3,), (4,), (5,)]
    assert len(checkpoint_folder.names()) == len(entries_before) + 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("spec", [TEST, ANSWER], ids=lambda spec: spec.name)
def test_delta_merge_statement_is_valid_spark_sql(spark, spec):
    statement = build_merge_statement("no_such_table", "no_such_batch", spec)
    assert ("struct(landed.answer_timestamp, landed.choice_id) >" in statement) == (
        spec is ANSWER
    )
    with pytest.raises(AnalysisException, match="no_such_table") as exc_info:
        spark.sql(statement)
    assert not isinstance(exc_info.value, ParseException)


def test_to_messages_maps_kafka_records_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT X'00' AS key, X'7B7D' AS value, 'visits' AS topic, 3 AS partition,"
        " 9L AS offset, timestamp_seconds(0) AS timestamp, 0 AS timestampType"
    )
    messages_df = to_messages(kafka_df)
    assert messages_df.schema.simpleString() == SESSION_MESSAGES.schema.simpleString()
    assert collect_sorted_rows(messages_df.drop("msg_time")) == [(9, 3, b"{}")]
