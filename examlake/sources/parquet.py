"""Tables stored as plain Parquet folders.

Every write goes to a hidden staging folder that is renamed into place on completion. Readers never
see a partial write, a failed write changes nothing, and published folders are immutable. This
requires storage with atomic folder renames and a single writer per keyed table.
"""

import re
from collections.abc import Iterable
from contextlib import suppress
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from examlake.operators.keyed import PROVISIONAL_COLUMN, latest_per_key, merge
from examlake.schema import BIGINT, BOOLEAN, STRING, TableSpec
from examlake.sources.batches import BatchId
from examlake.sources.files import Folder, TemporaryFolder
from examlake.sources.partitions import Partitions, to_storage_schema, filter_partitions
from examlake.sources.streams import file_stream
from examlake.sources.tables import empty_table

# Compaction thresholds: the number of pending change sets, or their size in bytes as a fraction
# of the partitions they modify. Reaching either one triggers compaction.
MAX_CHANGE_SETS = 100
MAX_CHANGED_SHARE = 0.25


def read_files(location: Folder, spec: TableSpec) -> DataFrame:
    """Recursively read Parquet files at a path or glob; return no rows if nothing matches."""
    if not location.matches_anything():
        return empty_table(location.spark, spec)
    return location.spark.read.schema(spec.schema).parquet(
        location.uri, recursiveFileLookup=True
    )


def _write_and_publish(df: DataFrame, spec: TableSpec, root: Folder, name: str) -> None:
    staging = TemporaryFolder(root, "_staging")
    try:
        df.write.parquet(staging.uri, partitionBy=spec.partition_by)
        staging.publish_as(root / name)
    finally:
        staging.discard()


class _Commit(NamedTuple):
    number: int
    kind: str

    def __str__(self) -> str:
        return f"{self.kind}={self.number}"


class _CommitPartition(NamedTuple):
    """One partition's data within a commit. Unpartitioned tables have one partition, named ""."""

    kind: str
    partition: str
    uri: str


def _list_commits(root: Folder) -> list[_Commit]:
    """List a table's commits in order. A compaction reuses the number of its last change set."""
    matches = (
        re.fullmatch(r"(snapshot|partitions|changes)=(\d+)", name)
        for name in root.names()
    )
    return sorted(_Commit(int(match[2]), match[1]) for match in matches if match)


def _list_commit_partitions(
    root: Folder, commits: Iterable[_Commit]
) -> list[_CommitPartition]:
    parts = []
    for commit in commits:
        folder = root / str(commit)
        partition_dirs = [name for name in folder.names() if "=" in name]
        commit_parts = [
            _CommitPartition(
                commit.kind, name.partition("=")[2], f"{folder.uri}/{name}"
            )
            for name in partition_dirs
        ]
        parts += commit_parts or [_CommitPartition(commit.kind, "", folder.uri)]
    return parts


class _TableVersion:
    """The commits that make up the current version of a table.

    Attributes:
        settled: The latest snapshot and any later partition overwrites.
        pending: The uncompacted change sets committed after those.
        base: The latest version of each partition in ``settled``.
    """

    def __init__(self, root: Folder):
        self.settled: list[_Commit] = []
        self.pending: list[_Commit] = []
        for commit in _list_commits(root):
            if commit.kind == "changes":
                self.pending.append(commit)
            else:
                prior_commits = [] if commit.kind == "snapshot" else self.settled
                self.settled = [*prior_commits, commit]
                self.pending = []
        self.base = list(
            {
                part.partition: part
                for part in _list_commit_partitions(root, self.settled)
            }.values()
        )


def list_superseded_folders(root: Folder) -> list[str]:
    """List the table folders that later commits have superseded."""
    version = _TableVersion(root)
    stale_commits = [
        commit
        for commit in _list_commits(root)
        if commit not in (*version.settled, *version.pending)
    ]
    stale_parts = {
        part
        for part in _list_commit_partitions(root, version.settled)
        if part.partition
    } - {*version.base}
    return sorted(
        [
            *(f"{root.uri}/{commit}" for commit in stale_commits),
            *(part.uri for part in stale_parts),
        ]
    )


def _scan(
    root: Folder, parts: list[_CommitPartition], spec: TableSpec | None = None
) -> DataFrame:
    """Read ``parts``, adding each row's commit number as ``_write``."""
    scans = []
    for kind in sorted({part.kind for part in parts}):
        reader = root.spark.read.option("basePath", root.uri)
        if spec:
            reader = reader.schema(spec.with_columns(**{kind: BIGINT}).schema)
        df = reader.parquet(*(part.uri for part in parts if part.kind == kind))
        scans.append(df.withColumnRenamed(kind, "_write"))
    return (
        reduce(DataFrame.unionByName, scans) if scans else empty_table(root.spark, spec)
    )


def read_snapshot(root: Folder) -> DataFrame:
    """Read a table that is only overwritten, in full or by partition, inferring its schema."""
    version = _TableVersion(root)
    if not version.settled:
        raise FileNotFoundError(f"{root.uri} has not been published")
    if version.pending:
        raise ValueError(f"{root.uri} has upserts, so reading it takes its key")
    return _scan(
        root, [part for part in version.base if part.partition] or version.base
    ).drop("_write")


class ParquetTable:
    """A merge-on-read table supporting full and partition overwrites and, given a key, upserts.

    Commits are numbered. ``snapshot=<n>`` holds the full table as of commit ``n``, and
    ``partitions=<n>`` holds a set of complete partitions. ``changes=<n>`` holds the rows of one
    upsert, so an upsert's cost depends only on its batch size. Readers merge these change sets
    until they are compacted.

    Args:
        seed: Existing Parquet data used as the base table until the first snapshot is written.
    """

    def __init__(self, root: Folder, spec: TableSpec, seed: Folder | None = None):
        self.root = root
        self.spec = spec
        self._seed = seed
        self._kept = (
            spec.with_columns(**{PROVISIONAL_COLUMN: BOOLEAN}) if spec.recency else spec
        )
        derived_columns = {spec.partition_by: STRING} if spec.partition_rule else {}
        self._on_disk = self._kept.with_columns(**derived_columns)

    def _has_seed(self) -> bool:
        return bool(self._seed and self._seed.exists())

    def _read(self, version: _TableVersion, partitions: Partitions = None) -> DataFrame:
        spec, column_names = self.spec, self._kept.columns
        base_parts, change_parts = (
            [
                part
                for part in parts
                if partitions is None or part.partition in partitions
            ]
            for parts in (
                version.base,
                _list_commit_partitions(self.root, version.pending),
            )
        )

        def read_parts(parts: Iterable[_CommitPartition]) -> DataFrame:
            return _scan(self.root, list(parts), self._on_disk)

        def apply_changes(base_df: DataFrame) -> DataFrame:
            changes_df = read_parts(change_parts)
            if len(version.pending) > 1 and not spec.recency:
                changes_df = latest_per_key(changes_df, spec.key, ["_write"])
            return merge(
                base_df.select(*column_names), changes_df.select(*column_names), spec
            )

        if not version.settled and self._has_seed():
            seed_df = self.root.spark.read.schema(self._kept.schema).parquet(
                self._seed.uri
            )
            base_df = filter_partitions(seed_df, spec, partitions)
            return apply_changes(base_df) if change_parts else base_df
        if not version.settled and version.pending:
            raise FileNotFoundError(
                f"{self.root.uri} holds changes to a seed that is missing"
            )
        changed_partitions = {part.partition for part in change_parts}
        unchanged_df = read_parts(
            part for part in base_parts if part.partition not in changed_partitions
        ).select(*column_names)
        if not change_parts:
            return unchanged_df
        return unchanged_df.union(
            apply_changes(
                read_parts(
                    part for part in base_parts if part.partition in changed_partitions
                )
            )
        )

    def _write(self, df: DataFrame, kind: str, number: int | None = None) -> None:
        number = (
            number
            or max((commit.number for commit in _list_commits(self.root)), default=0)
            + 1
        )
        output_df = to_storage_schema(df, self.spec)
        if self.spec.partition_by:
            # Rebalance so small partitions get one file each and large ones are split across tasks.
            output_df = output_df.hint("rebalance", self.spec.partition_by)
        _write_and_publish(output_df, self.spec, self.root, str(_Commit(number, kind)))

    def exists(self) -> bool:
        """Return whether the table has a commit or a seed."""
        return bool(_list_commits(self.root)) or self._has_seed()

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current version, isolated from later writes. A missing table reads as empty."""
        return self._read(_TableVersion(self.root), partitions).select(
            *self.spec.columns
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "snapshot")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Use only for partitioned tables that have no seed and are never upserted.
        """
        self._write(df, "partitions" if self.exists() else "snapshot")

    def upsert(self, df: DataFrame, provisional: bool = False) -> None:
        """Upsert ``df``, which must have one row per key, creating the table if needed.

        Args:
            provisional: Prevents these rows from winning a recency tie just because they are
                already stored, which makes such upserts order-independent.
        """
        updates_df = df.withColumn(PROVISIONAL_COLUMN, lit(True)) if provisional else df
        self._write(updates_df, "changes" if self.exists() else "snapshot")

    def compact(self) -> None:
        """Rewrite partitions with pending changes so that reading them no longer needs a join.

        A table that is unpartitioned or still backed by its seed is rewritten in full.
        """
        version = _TableVersion(self.root)
        if not version.pending:
            return
        if self.spec.partition_by and version.settled:
            changed_partitions = {
                part.partition
                for part in _list_commit_partitions(self.root, version.pending)
            }
            self._write(
                self._read(version, changed_partitions),
                "partitions",
                version.pending[-1].number,
            )
        else:
            self._write(self._read(version), "snapshot", version.pending[-1].number)

    def compact_if_due(self) -> None:
        """Compact if the pending change sets have reached the count or size threshold."""

        def total_bytes(parts: Iterable[_CommitPartition]) -> int:
            return sum(Folder(self.root.spark, part.uri).size() for part in parts)

        version = _TableVersion(self.root)
        if not (change_parts := _list_commit_partitions(self.root, version.pending)):
            return
        changed_partitions = {part.partition for part in change_parts}
        affected_parts = (
            part for part in version.base if part.partition in changed_partitions
        )
        rewrite_bytes = (
            total_bytes(affected_parts) if version.settled else self._seed.size()
        )
        if (
            len(version.pending) >= MAX_CHANGE_SETS
            or total_bytes(change_parts) >= MAX_CHANGED_SHARE * rewrite_bytes
        ):
            self.compact()


def _list_batches(folder: Folder) -> list[BatchId]:
    matches = (re.fullmatch(r"batch=(.+)-(\d+)", name) for name in folder.names())
    return sorted(BatchId(match[1], int(match[2])) for match in matches if match)


class ParquetLog:
    """An append-only table with one ``batch=<writer>-<n>`` folder per append.

    Compacted folders in ``_combined`` use the same naming. Each holds the writer's appends since
    its previous compaction, up to and including ``n``, and is read instead of them. Streaming
    reads use only the original appends.
    """

    def __init__(self, root: Folder, spec: TableSpec):
        self.root = root
        self.spec = spec
        self._combined = root / "_combined"

    def _combined_and_single(self) -> tuple[list[BatchId], list[BatchId]]:
        appended = _list_batches(self.root)
        compacted = _list_batches(self._combined)
        last_compacted = dict(compacted)
        return compacted, [
            batch
            for batch in appended
            if batch.number > last_compacted.get(batch.writer, -1)
        ]

    def _rows(self, folder: Folder, batches: list[BatchId] | None = None) -> DataFrame:
        uris = (
            [folder.uri]
            if batches is None
            else [f"{folder.uri}/batch={b}" for b in batches]
        )
        if not uris or not folder.exists():
            return empty_table(folder.spark, self.spec)
        reader = folder.spark.read.schema(self.spec.with_columns(batch=STRING).schema)
        return (
            reader.option("basePath", folder.uri)
            .parquet(*uris)
            .select(*self.spec.columns)
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not self._combined.exists():
            return self._rows(self.root)
        compacted, uncompacted = self._combined_and_single()
        return self._rows(self._combined, compacted).union(
            self._rows(self.root, uncompacted)
        )

    def compact(self) -> None:
        """Copy each writer's new appends into a few large files. Safe while writers are running."""
        # A listing can miss a concurrent append, but never one numbered below a batch seen in an
        # earlier listing.
        last_listed = dict(_list_batches(self.root))
        _, uncompacted = self._combined_and_single()
        for writer, writer_batches in groupby(uncompacted, lambda batch: batch.writer):
            if (
                len(
                    to_compact := [
                        batch
                        for batch in writer_batches
                        if batch.number <= last_listed.get(writer, -1)
                    ]
                )
                > 1
            ):
                df = to_storage_schema(self._rows(self.root, to_compact), self.spec)
                rebalanced_df = df.hint(
                    "rebalance", *filter(None, [self.spec.partition_by])
                )
                _write_and_publish(
                    rebalanced_df, self.spec, self._combined, f"batch={to_compact[-1]}"
                )

    def stream(self) -> DataFrame:
        """Stream all existing rows, followed by each new append."""
        self.root.create()
        return file_stream(self.root, self.spec)

    def append(self, df: DataFrame, batch: BatchId) -> None:
        """Append ``df`` idempotently, skipping a batch that is already committed.

        ``df`` is evaluated even for a duplicate batch, because a stateful stream commits its state
        only when the micro-batch is fully consumed.
        """
        with suppress(FileExistsError):
            _write_and_publish(
                to_storage_schema(df, self.spec), self.spec, self.root, f"batch={batch}"
            )
