"""Landing zone (bronze layer): raw, unvalidated batches awaiting the next load."""

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from examlake.schema import CATALOG_TABLES, STRING, TableSpec, columns
from examlake.sources.files import Folder
from examlake.sources.parquet import ParquetLog, read_files
from examlake.sources.streams import file_stream
from examlake.sources.tables import Export, empty_table

# Entities whose landing folder name differs from their table name.
_ENTITY_NAMES = {"test_assignment": "assignment", "session_visit": "session_log"}
_FILE_LISTING = TableSpec("listing", columns(table_name=STRING, path=STRING))


def entity_name(spec: TableSpec) -> str:
    """Return the table's entity name in the landing zone."""
    return _ENTITY_NAMES.get(spec.name, spec.name)


class LandingSource(Protocol):
    """Interface for a source of raw batches to load."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's landed rows using its declared schema."""


class LandingFolders:
    """One folder of Parquet files per entity: ``test/``, ``answer/``, ``assignment/`` and so on.

    Files may use narrower types than those declared, such as 32-bit ids, and may have extra
    columns. A value of an incompatible type fails the read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all landed rows for a table, including those already loaded."""
        return read_files(self.root / entity_name(spec), spec)

    def list_files(self, spec: TableSpec) -> DataFrame:
        """Return the ``table_name`` and root-relative ``path`` of each of the table's files."""
        spark = self.root.spark
        folder = self.root / entity_name(spec)
        if not folder.exists():
            return empty_table(spark, _FILE_LISTING)
        files_df = spark.read.load(folder.uri, "binaryFile", recursiveFileLookup=True)
        relative_path = substr("path", lit(len(self.root.full_uri()) + 2))
        return files_df.select(
            lit(spec.name).alias("table_name"), relative_path.alias("path")
        )

    def read_paths(self, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
        """Read the files at the given relative paths, as returned by ``list_files``."""
        if not paths:
            return empty_table(self.root.spark, spec)
        escaped_paths = (re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths)
        reader = self.root.spark.read.schema(spec.schema)
        return reader.parquet(*(f"{self.root.uri}/{path}" for path in escaped_paths))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream the entity's files as they arrive, reading each once."""
        return self.sink(spec).stream()

    def sink(self, spec: TableSpec) -> ParquetLog:
        """Return the append-only sink that a stream writes to for a later load."""
        return ParquetLog(self.root / entity_name(spec), spec)


class ExportedLanding:
    """Landing source backed by an export.

    The four catalog entities share ``landing_catalog`` and are distinguished by its ``entity``
    column. Every other entity has its own ``landing_<entity>`` table.
    """

    def __init__(self, export: Export):
        self._export = export

    def _location(self, spec: TableSpec) -> str:
        return self._export.location(f"landing_{entity_name(spec)}")

    def read(self, spec: TableSpec) -> DataFrame:
        reader = self._export.spark.read
        if spec not in CATALOG_TABLES:
            return reader.schema(spec.schema).parquet(self._location(spec))
        catalog_df = reader.schema(spec.with_columns(entity=STRING).schema).parquet(
            self._export.location("landing_catalog")
        )
        return catalog_df.filter(col("entity") == spec.name).drop("entity")

    def stream(self, spec: TableSpec) -> DataFrame:
        """Stream the files of an entity that has its own table, reading each once."""
        return file_stream(Folder(self._export.spark, self._location(spec)), spec)
