"""Tests for batch load validation, output files, idempotency and failure recovery."""

import pytest

from examlake import schema
from examlake.ingest import compaction, load, orphans, recovery
from examlake.ingest.checks import foreign_key_error
from examlake.ingest.load import LoadResult
from examlake.schema import (
    ANSWER,
    CHOICE,
    QUESTION,
    SESSION_VISIT,
    STUDENT,
    TEST,
    TEST_ASSIGNMENT,
)
from examlake.sources.lake import open_lake
from examlake.sources.landing import ExportedLanding
from tests import classroom
from tests.support import (
    assert_matches_sql_definition,
    assert_same_rows,
    utc_timestamp,
    create_df,
    fail_on_evaluation,
    collect_sorted_rows,
    write_rows,
)


def load_rows(lake, spec, *rows) -> LoadResult:
    source_df = create_df(lake.silver.spark, spec.schema, rows)
    return load.load_table(source_df, spec, lake.silver, lake.quarantine)


def get_quarantine_reasons(lake, spec) -> list[tuple]:
    return collect_sorted_rows(
        lake.quarantine.read(spec).select(*spec.key, "error_reason")
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(classroom_lake, tmp_path):
    batch = [(1, None, 0.5, 0), (2, 2, 1.0, 1), (4, 1, 1.0, 1), (4, 1, 1.0, 1)]
    assert load_rows(classroom_lake, TEST, *batch) == LoadResult("test", 4, 0, 1, 1)
    assert load_rows(classroom_lake, TEST, *batch) == LoadResult("test", 4, 0, 0, 0)
    assert_same_rows(classroom_lake.silver.test, [*batch[:3], (3, 1, 1.0, 0)])
    assert not (tmp_path / "errors").exists()


def test_orphan_does_not_conflict_with_valid_row_of_same_key(classroom_lake, tmp_path):
    batch = [(41, 99, "a", 1), (41, 3, "b", 2), (42, None, "c", 1), (None, 3, "d", 1)]
    conflicting_rows = [(11, 1, "e", 1), (11, 1, "E", 1)]
    result = load_rows(classroom_lake, QUESTION, *batch, *conflicting_rows)

    assert result == LoadResult("question", 6, 5, 1, 0)
    assert_same_rows(
        classroom_lake.silver.question, [*classroom.TABLES["question"], batch[1]]
    )
    assert get_quarantine_reasons(classroom_lake, QUESTION) == [
        (None, "Null primary key in ['question_id']"),
        (11, "Conflicting versions of one primary key in ['question_id']"),
        (11, "Conflicting versions of one primary key in ['question_id']"),
        (41, "Foreign key constraint violation with test in ['test_id']"),
        (42, "Foreign key constraint violation with test in ['test_id']"),
    ]
    assert (tmp_path / "errors/20240102/question_errors.parquet").is_dir()


def test_answer_must_satisfy_all_foreign_keys(classroom_lake):
    load_rows(
        classroom_lake,
        ANSWER,
        ("3-1-11", 1, 3, 11, 999, utc_timestamp("15:00")),
        ("99-1-11", 1, 99, 11, 999, utc_timestamp("15:00")),
    )
    assert_same_rows(classroom_lake.silver.answer, classroom.TABLES["answer"])
    assert get_quarantine_reasons(classroom_lake, ANSWER) == [
        ("3-1-11", foreign_key_error(CHOICE)),
        ("99-1-11", foreign_key_error(CHOICE)),
        ("99-1-11", foreign_key_error(STUDENT)),
    ]


def test_older_answer_does_not_overwrite_newer_answer(classroom_lake):
    result = load_rows(
        classroom_lake,
        ANSWER,
        ("1-1-11", 1, 1, 11, 112, utc_timestamp("10:05")),
        ("1-1-11", 1, 1, 11, 112, None),
        ("1-1-12", 1, 1, 12, 122, utc_timestamp("10:10")),
        ("1-1-13", 2, 5, 13, 132, utc_timestamp("10:20")),
    )
    assert result == LoadResult("answer", 4, 0, 0, 1)
    attempt_answers_df = classroom_lake.silver.answer.filter(
        "test_id = 1 AND student_id = 1"
    )
    assert collect_sorted_rows(attempt_answers_df.select("choice_id")) == [
        (111,),
        (122,),
        (132,),
    ]


def test_visit_load_is_independent_of_batching(spark, tmp_path, disorderly_export):
    lake = open_lake(
        spark, str(tmp_path), seeds=disorderly_export.locations(schema.CATALOG_TABLES)
    )
    log_rows = collect_sorted_rows(disorderly_export.session_log)
    for batch in (log_rows[1::2], log_rows[::2], log_rows[::3]):
        load_rows(lake, SESSION_VISIT, *batch)
    loaded_df = lake.silver.read(SESSION_VISIT)
    assert_matches_sql_definition(
        loaded_df, "ingest_session_log", disorderly_export.folder
    )


def test_failed_load_can_be_rerun(spark, tmp_path, disorderly_export):
    landing = ExportedLanding(disorderly_export)
    seeds = disorderly_export.locations(schema.CATALOG_TABLES)
    interrupted_lake, baseline_lake = (
        open_lake(spark, str(tmp_path / name), seeds=seeds) for name in "ab"
    )
    specs = [TEST, QUESTION, CHOICE]

    class FailingLanding:
        def read(self, spec):
            return (
                fail_on_evaluation(landing.read(spec))
                if spec is QUESTION
                else landing.read(spec)
            )

    with pytest.raises(Exception, match="made to fail"):
        load.load_all(
            FailingLanding(),
            interrupted_lake.silver,
            interrupted_lake.quarantine,
            specs,
        )
    assert_same_rows(interrupted_lake.silver.question, disorderly_export.question)

    for lake in (interrupted_lake, baseline_lake):
        load.load_all(landing, lake.silver, lake.quarantine, specs)
    for spec in specs:
        assert_same_rows(
            interrupted_lake.silver.read(spec), baseline_lake.silver.read(spec)
        )


def test_creates_missing_tables_without_overwriting_existing_ones(
    spark, lake, tmp_path
):
    partial_schema = schema.columns(
        test_id=schema.INT, status=schema.INT, remark=schema.STRING
    )
    write_rows(
        tmp_path / "bronze/test/first.parquet", partial_schema, [(1, 1, "extra")]
    )
    load.create_missing_tables(lake.bronze, lake.silver, lake.quarantine)
    for spec in schema.CATALOG_TABLES:
        assert (
            spark.read.parquet(f"{tmp_path}/silver/{spec.name}/*").schema == spec.schema
        )

    write_rows(tmp_path / "bronze/test/second.parquet", TEST.schema, [(2, 1, 1.0, 1)])
    assert load.create_missing_tables(lake.bronze, lake.silver, lake.quarantine) == []
    assert collect_sorted_rows(lake.silver.test) == [(1, None, None, 1)]


def test_initial_load_of_valid_rows_avoids_redundant_scans(lake, tmp_path, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a needless pass over the rows")

    write_rows(tmp_path / "bronze/test/a.parquet", TEST.schema, [(1, 1, 1.0, 1)] * 2)
    monkeypatch.setattr(load, "partitions_of", fail_if_called)
    monkeypatch.setattr(lake.quarantine, "add", fail_if_called)
    monkeypatch.setattr(lake.silver, "read", fail_if_called)
    results = load.load_all(lake.bronze, lake.silver, lake.quarantine, [TEST])
    assert results == [LoadResult("test", 2, 0, 1, 0)]


def test_dry_run_writes_quarantine_files_only_for_tables_with_orphans(
    classroom_lake, tmp_path
):
    lake = classroom_lake
    orphan = (8, 1, 99, utc_timestamp("00:00"), None)
    write_rows(
        tmp_path / "bronze/assignment/a.parquet",
        TEST_ASSIGNMENT.schema,
        [orphan, orphan],
    )
    write_rows(
        tmp_path / "bronze/question/a.parquet", QUESTION.schema, [(41, 1, "fine", 4)]
    )
    report_df = orphans.quarantine_orphans(lake.bronze, lake.silver, lake.quarantine)

    assert collect_sorted_rows(report_df) == [
        ("test_assignment", "8", 99, foreign_key_error(STUDENT))
    ]
    (quarantine_dir,) = (tmp_path / "errors/20240102").iterdir()
    assert quarantine_dir.name == "test_assignment_errors.parquet"
    quarantined_df = lake.silver.spark.read.parquet(str(quarantine_dir)).drop("batch")
    assert collect_sorted_rows(quarantined_df) == [
        (*orphan, foreign_key_error(STUDENT))
    ]
    assert not (tmp_path / "silver").exists()


def test_surrogate_keys_start_at_one_and_continue_from_max_key(spark, lake):
    source_df = create_df(
        spark, STUDENT.schema, [(7, "a", None), (7, "a", None), (None, None, None)]
    )
    for previous_max in (0, 3):
        keyed_df = load.with_surrogate_keys(source_df, STUDENT, lake.silver)
        assert_same_rows(
            keyed_df.select("landed_student_id", "name", "email"), source_df
        )
        assert collect_sorted_rows(keyed_df.select("student_id", "previous_max")) == [
            (previous_max + n, previous_max) for n in (1, 2, 3)
        ]
        load.load_table(keyed_df, STUDENT, lake.silver, lake.quarantine)
    assert lake.silver.student.count() == 6


def test_retry_loads_resolved_orphans_without_overwriting_newer_rows(classroom_lake):
    lake = classroom_lake
    load_rows(
        lake, QUESTION, (41, 4, "early", 1), (42, 4, "old", 2), (43, 99, "lost", 1)
    )
    load_rows(lake, TEST, (4, 2, 1.0, 1))
    load_rows(lake, QUESTION, (42, 4, "new", 2))
    recovery.retry_orphans(QUESTION, lake.silver, lake.quarantine)

    inserted_df = lake.silver.question.filter("question_id > 40")
    assert collect_sorted_rows(inserted_df) == [(41, 4, "early", 1), (42, 4, "new", 2)]
    assert len(get_quarantine_reasons(lake, QUESTION)) == 3


def test_compaction_reconciles_row_counts_and_partitions_by_date(
    lake, tmp_path, disorderly_export
):
    log_df = disorderly_export.session_log
    compacted_df = compaction.compact_session_log(log_df, lake.silver, lake.quarantine)
    quarantined_df = lake.quarantine.read(schema.SESSION_LOG)
    assert (
        sum(n for (n,) in collect_sorted_rows(compacted_df.select("copies")))
        + quarantined_df.count()
        == log_df.count()
    )

    (partition_dir,) = tmp_path.glob(
        "silver/session_log_compacted/*/event_date=2025-04-01"
    )
    partition_df = compacted_df.filter("event_date = '2025-04-01'").drop("event_date")
    assert_same_rows(lake.silver.spark.read.parquet(str(partition_dir)), partition_df)
