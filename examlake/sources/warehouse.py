"""Writable tables under one root folder: the validated (silver) or published (gold) layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from examlake.schema import SESSION_LOG, SESSION_MESSAGES, TableSpec
from examlake.sources.dated_log import DATED_SESSION_LOG, with_event_date
from examlake.sources.delta import DeltaLog, DeltaTable
from examlake.sources.files import Folder
from examlake.sources.parquet import (
    ParquetLog,
    ParquetTable,
    read_files,
    read_snapshot,
    list_superseded_folders,
)
from examlake.sources.tables import Tables

FORMATS = ("parquet", "delta")

Table = ParquetTable | DeltaTable
Log = ParquetLog | DeltaLog


class Warehouse(Tables):
    """Tables stored under ``<root>/<name>``. A table that was never written reads as empty.

    Args:
        seeds: Existing Parquet data used as initial table contents, by table name. Never modified.
        table_format: ``parquet``, or ``delta`` if Delta Lake is installed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, str] | None = None,
        table_format: str = "parquet",
    ):
        if table_format not in FORMATS:
            raise ValueError(
                f"table_format must be one of {FORMATS}, not {table_format!r}"
            )
        super().__init__(spark)
        self.root = Folder(spark, root)
        self._seeds = dict(seeds or {})
        self._is_delta = table_format == "delta"

    def _seed(self, spec: TableSpec) -> Folder | None:
        return (
            Folder(self.spark, self._seeds[spec.name])
            if spec.name in self._seeds
            else None
        )

    def table(self, spec: TableSpec) -> Table:
        """Return a table that supports overwrites and upserts."""
        if not self._is_delta:
            return ParquetTable(self.root / spec.name, spec, self._seed(spec))
        if spec.name in self._seeds:
            raise ValueError(f"the Delta table {spec.name} cannot start from a seed")
        return DeltaTable(self.root / spec.name, spec)

    def log(self, spec: TableSpec) -> Log:
        """Return an append-only table."""
        return (DeltaLog if self._is_delta else ParquetLog)(self.root / spec.name, spec)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the data read back from storage."""
        table = self.table(TableSpec(name, df.schema))
        table.replace(df)
        return table.read()

    def published(self, name: str) -> DataFrame:
        """Read the current version of a table that was written by overwrite."""
        if self._is_delta:
            return self.spark.read.format("delta").load((self.root / name).uri)
        return read_snapshot(self.root / name)

    def unused_folders(self) -> list[str]:
        """List superseded Parquet table folders, which can be deleted once no reader uses them."""
        return [
            folder
            for name in self.root.names()
            for folder in list_superseded_folders(self.root / name)
        ]

    @property
    def dated_session_log(self) -> DataFrame:
        """The session log with an ``event_date`` column for partition pruning."""
        appended_df = self.log(DATED_SESSION_LOG).read()
        seed = self._seed(SESSION_LOG)
        return (
            with_event_date(read_files(seed, SESSION_LOG)).unionByName(appended_df)
            if seed
            else appended_df
        )

    def read(self, spec: TableSpec) -> DataFrame:
        if spec not in (SESSION_LOG, SESSION_MESSAGES):
            return self.table(spec).read()
        appended_df = self.log(spec).read()
        seed = self._seed(spec)
        return read_files(seed, spec).unionByName(appended_df) if seed else appended_df
