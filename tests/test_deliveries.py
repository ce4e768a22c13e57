"""Tests that incremental loads process each landed file exactly once."""

import os
from dataclasses import replace
from datetime import date

import pytest

from examlake.ingest import deliveries, load
from examlake.ingest.load import LoadResult
from examlake.schema import QUESTION, STUDENT, TEST
from examlake.sources.quarantine import Quarantine
from tests.support import contents, create_df, collect_sorted_rows, write_rows


@pytest.fixture
def land(tmp_path):
    def write_bronze_file(spec, filename: str, *rows):
        write_rows(
            path := tmp_path / "bronze" / spec.name / filename, spec.schema, rows
        )
        os.utime(path, (0, 0))

    return write_bronze_file


def add_post_merge_hook(monkeypatch, hook) -> None:
    original_load_table = load.load_table
    monkeypatch.setattr(
        load, "load_table", lambda *args: (original_load_table(*args), hook(args[1]))[0]
    )


def test_file_arriving_mid_run_is_loaded_by_next_run(lake, land, tmp_path, monkeypatch):
    land(TEST, "day=1/a.parquet", (1, 3, 0.5, 1), (None, 1, 1.0, 1))
    with monkeypatch.context() as patch:
        add_post_merge_hook(
            patch, lambda _: land(TEST, "odd [1] {a,b} 5%.parquet", (1, 3, 0.5, 0))
        )
        assert deliveries.load_new_files(lake, [TEST]) == [
            LoadResult("test", 2, 1, 1, 0)
        ]
    assert collect_sorted_rows(deliveries.get_pending_files(lake).read(TEST)) == [
        (1, 3, 0.5, 0)
    ]
    assert deliveries.load_new_files(lake, [TEST]) == [LoadResult("test", 1, 0, 0, 1)]

    folders = [tmp_path / name for name in ("bronze", "silver/test", "errors")]
    contents_before = list(map(contents, folders))
    assert deliveries.load_new_files(lake, [TEST]) == [LoadResult("test", 0, 0, 0, 0)]
    assert list(map(contents, folders)) == contents_before
    assert collect_sorted_rows(lake.silver.test) == [(1, 3, 0.5, 0)]


def make_failure_hook(target_spec):
    def fail_on_target(spec) -> None:
        if spec is target_spec:
            raise OSError("made to crash")

    return fail_on_target


def test_interrupted_run_is_completed_before_loading_newer_files(
    spark, lake, land, monkeypatch
):
    land(TEST, "1.parquet", (1, 1, 1.0, 1))
    land(QUESTION, "1.parquet", (11, 1, "first", 1), (12, 99, "orphan", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to crash"):
        add_post_merge_hook(patch, make_failure_hook(QUESTION))
        deliveries.load_new_files(lake, [TEST, QUESTION])

    land(QUESTION, "2.parquet", (11, 1, "edited", 1))
    next_day_quarantine = Quarantine(spark, lake.quarantine.root.uri, date(2024, 1, 3))
    deliveries.load_new_files(
        replace(lake, quarantine=next_day_quarantine), [TEST, QUESTION]
    )
    assert collect_sorted_rows(lake.silver.question) == [(11, 1, "edited", 1)]
    assert collect_sorted_rows(
        lake.quarantine.read(QUESTION).select("question_id")
    ) == [(12,)]


def test_load_resumes_after_corrupt_file_is_removed(lake, land, tmp_path):
    land(TEST, "1.parquet", (1, 1, 1.0, 1))
    # This file is corrupt on purpose.
    (corrupt_file := tmp_path / "bronze/test/2.parquet").write_text(
        "not Parquet at all"
    )
    with pytest.raises(Exception, match="2.parquet"):
        deliveries.load_new_files(lake, [TEST])
    corrupt_file.unlink()
    deliveries.load_new_files(lake, [TEST])
    assert collect_sorted_rows(lake.silver.test) == [(1, 1, 1.0, 1)]


def test_surrogate_key_assignment_is_idempotent_on_retry(lake, land, monkeypatch):
    land(STUDENT, "1.parquet", (7, "a", None), (7, "b", None))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to crash"):
        add_post_merge_hook(patch, make_failure_hook(STUDENT))
        deliveries.load_as_new(lake, STUDENT)
    land(STUDENT, "2.parquet", (None, "c", None))
    deliveries.load_as_new(lake, STUDENT)
    assert collect_sorted_rows(lake.silver.student.drop("email")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_load_history_counts_edge_case_batches_and_rows_from_other_jobs(
    spark, lake, land
):
    duplicate_rows = [(1, 1, 1.0, 1)] * 2
    conflicting_rows = [(2, 1, 1.0, 1), (2, None, 1.0, 1)]
    land(
        TEST,
        "1.parquet",
        *duplicate_rows,
        *conflicting_rows,
        (None, 1, 1.0, 1),
        (None, 2, 1.0, 1),
    )
    land(QUESTION, "1.parquet", (11, 2, "orphan", 1), (11, None, None, None))
    specs = [TEST, STUDENT, QUESTION]
    deliveries.load_new_files(lake, specs)
    lake.silver.table(TEST).upsert(
        create_df(spark, TEST.schema, [(1, 5, 1.0, 1), (3, 1, 1.0, 1)])
    )
    deliveries.load_new_files(lake, specs)
    assert collect_sorted_rows(
        lake.silver.log(load.LOAD_HISTORY).read().drop("run_date")
    ) == [
        (1, "question", 2, 2, 0, 0, 0),
        (1, "student", 0, 0, 0, 0, 0),
        (1, "test", 6, 4, 1, 0, 1),
        (2, "question", 0, 0, 0, 0, 0),
        (2, "student", 0, 0, 0, 0, 0),
        (2, "test", 0, 0, 0, 0, 2),
    ]
