"""Incremental file ingestion that loads each landed file exactly once, across reruns and failures.

A run first claims unprocessed files by recording them in ``landed_files``, then loads only those
files, and finally appends its counts to ``load_history``. A run with recorded files but no history
was interrupted. The next run replays it with the same files, which is idempotent, then continues.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from examlake.ingest.load import LOAD_HISTORY, LoadResult, load_all
from examlake.operators.numbering import get_max_key, add_sequential_ids
from examlake.schema import (
    BATCH_TABLES,
    BIGINT,
    INT,
    LOADABLE_TABLES,
    STRING,
    TableSpec,
    columns,
)
from examlake.sources.batches import BatchId
from examlake.sources.lake import Lake
from examlake.sources.landing import LandingFolders

LANDED_FILES = TableSpec(
    "landed_files",
    # numbered_after is set for files whose rows get surrogate keys, and holds the previous max key.
    columns(table_name=STRING, path=STRING, run_no=INT, numbered_after=BIGINT),
)


@dataclass(frozen=True)
class FileBatch:
    """A fixed set of landed files, as rows of ``landed_files``, usable as the source of a load."""

    landing: LandingFolders
    files: list[Row]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the files in this batch that belong to the given table."""
        table_files = [file for file in self.files if file.table_name == spec.name]
        df = self.landing.read_paths(spec, [file.path for file in table_files])
        if table_files and table_files[0].numbered_after is not None:
            return add_sequential_ids(
                df.drop(*spec.key), *spec.key, table_files[0].numbered_after
            )
        return df

    def batch(self, run_no: int = 0) -> BatchId:
        """Derive a deterministic id from the file paths, so rejected rows are quarantined only once."""
        paths = "\n".join(sorted(file.path for file in self.files))
        return BatchId(hashlib.sha256(paths.encode()).hexdigest()[:32], run_no)


def _last_finished_run(lake: Lake) -> int:
    return get_max_key(lake.silver.log(LOAD_HISTORY).read(), "run_no")


def _list_unclaimed_files(
    lake: Lake, specs: Sequence[TableSpec], run_no: int
) -> DataFrame:
    # List child tables first, so that a parent file that landed before its child is never missed.
    listed_df = reduce(DataFrame.union, map(lake.bronze.list_files, reversed(specs)))
    claimed_df = lake.silver.log(LANDED_FILES).read().filter(col("run_no") <= run_no)
    # Paths are prefixed with the table's folder, so one scan of landed_files covers all tables.
    return listed_df.join(claimed_df, "path", "left_anti")


def get_pending_files(
    lake: Lake, specs: Sequence[TableSpec] = BATCH_TABLES
) -> FileBatch:
    """Return the files that the next load would process, without claiming them."""
    files_df = _list_unclaimed_files(lake, specs, _last_finished_run(lake))
    return FileBatch(lake.bronze, files_df.to(LANDED_FILES.schema).collect())


def _get_recorded_files(lake: Lake, run_no: int) -> FileBatch:
    files_df = lake.silver.log(LANDED_FILES).read().filter(col("run_no") == run_no)
    return FileBatch(lake.bronze, files_df.collect())


def _prepare_next_run(lake: Lake) -> int:
    """Replay the last run if it was interrupted, and return the next run number."""
    run_no = _last_finished_run(lake) + 1
    interrupted_batch = _get_recorded_files(lake, run_no)
    if not interrupted_batch.files:
        return run_no
    table_names = {file.table_name for file in interrupted_batch.files}
    specs = [spec for spec in LOADABLE_TABLES if spec.name in table_names]
    # An unreadable file may have been removed since the interrupted run.
    existing_files = [
        file
        for file in interrupted_batch.files
        if (lake.bronze.root / file.path).exists()
    ]
    batch_id = interrupted_batch.batch(run_no)
    load_all(
        FileBatch(lake.bronze, existing_files),
        lake.silver,
        lake.quarantine,
        specs,
        batch_id,
    )
    return run_no + 1


def _execute_run(
    lake: Lake,
    specs: Sequence[TableSpec],
    run_no: int,
    numbered_after: int | None = None,
) -> list[LoadResult]:
    run_columns = {
        "run_no": lit(run_no),
        "numbered_after": lit(numbered_after).cast("long"),
    }
    files_df = _list_unclaimed_files(lake, specs, run_no).withColumns(run_columns)
    lake.silver.log(LANDED_FILES).append(files_df.hint("rebalance"), BatchId.fresh())
    file_batch = _get_recorded_files(lake, run_no)
    return load_all(
        file_batch, lake.silver, lake.quarantine, specs, file_batch.batch(run_no)
    )


def load_new_files(
    lake: Lake, specs: Sequence[TableSpec] = BATCH_TABLES
) -> list[LoadResult]:
    """Load all unprocessed files, regardless of age, and leave them in place.

    Files are tracked by path, so a file that is later overwritten is not reloaded.
    """
    return _execute_run(lake, specs, _prepare_next_run(lake)) if specs else []


def load_as_new(lake: Lake, spec: TableSpec) -> list[LoadResult]:
    """Like ``load_new_files`` for one table, but insert every row with a new surrogate key."""
    run_no = _prepare_next_run(lake)
    return _execute_run(
        lake, [spec], run_no, get_max_key(lake.silver.read(spec), *spec.key)
    )
