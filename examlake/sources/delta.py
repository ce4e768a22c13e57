"""Delta Lake table storage, for clusters with the Delta Spark extension installed.

These classes have the same interface as those in ``examlake.sources.parquet``. Prefer them on
object stores without atomic rename, and for tables with concurrent writers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from examlake.operators.keyed import PROVISIONAL_COLUMN
from examlake.schema import TableSpec
from examlake.sources.batches import BatchId
from examlake.sources.files import Folder
from examlake.sources.partitions import (
    Partitions,
    to_storage_schema,
    is_in_partitions,
    partitions_of,
)
from examlake.sources.scratch import staged
from examlake.sources.tables import empty_table


def _comparison_sql(column_names: Sequence[str], operator: str) -> str:
    column_lists = (
        ", ".join(f"{alias}.{name}" for name in column_names)
        for alias in ("landed", "stored")
    )
    return f" {operator} ".join(
        f"struct({column_list})" for column_list in column_lists
    )


def build_merge_statement(
    target: str, source: str, spec: TableSpec, partitions: Partitions = None
) -> str:
    """Build the MERGE that upserts ``source`` into ``target``.

    If given, ``partitions`` is used to prune the target and must cover every source row.
    """
    merge_conditions = [f"stored.{name} <=> landed.{name}" for name in spec.key]
    if partitions:
        partition_values = ", ".join(f"'{value}'" for value in sorted(partitions))
        merge_conditions.append(
            f"string(stored.{spec.partition_by}) IN ({partition_values})"
        )
    tiebreak_condition = (
        f"stored.{PROVISIONAL_COLUMN} AND {_comparison_sql(spec.recency, '=')}"
        f" AND (NOT landed.{PROVISIONAL_COLUMN} OR {_comparison_sql(spec.columns, '>')})"
    )
    update_condition = (
        f" AND ({_comparison_sql(spec.recency, '>')} OR {tiebreak_condition})"
        if spec.recency
        else ""
    )
    return (
        f"MERGE INTO {target} AS stored USING {source} AS landed ON {' AND '.join(merge_conditions)}"
        f" WHEN MATCHED{update_condition} THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )


class _DeltaBase:
    def __init__(self, root: Folder, spec: TableSpec):
        self.root = root
        self.spec = spec

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool((self.root / "_delta_log").names())

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot with the declared schema; empty if the table does not exist."""
        if not self.exists():
            return empty_table(self.root.spark, self.spec)
        df = self.root.spark.read.format("delta").load(self.root.uri)
        if partitions is not None:
            df = df.filter(is_in_partitions(col(self.spec.partition_by), partitions))
        return df.to(self.spec.schema)

    def compact(self) -> None:
        """Compact small files."""
        if self.exists():
            self.root.spark.sql(f"OPTIMIZE delta.`{self.root.uri}`")

    def _stored(self, df: DataFrame, provisional: bool = False) -> DataFrame:
        flagged_df = (
            df.withColumn(PROVISIONAL_COLUMN, lit(provisional))
            if self.spec.recency
            else df
        )
        return to_storage_schema(flagged_df, self.spec)

    def _writer(self, df: DataFrame, provisional: bool = False) -> DataFrameWriter:
        writer = self._stored(df, provisional).write.format("delta")
        return (
            writer.partitionBy(self.spec.partition_by)
            if self.spec.partition_by
            else writer
        )


class DeltaTable(_DeltaBase):
    """A table that supports full overwrites, partition overwrites and, if it has a key, upserts."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating a new version."""
        self._writer(df).mode("overwrite").save(self.root.uri)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).save(
            self.root.uri, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def upsert(self, df: DataFrame, provisional: bool = False) -> None:
        """Merge ``df``, which must have one row per key, into the table, creating it if needed."""
        if not self.exists():
            self._writer(df, provisional).save(self.root.uri)
            return
        # Stage the source because MERGE reads it twice.
        with staged(self._stored(df, provisional)) as source_df:
            target = f"delta.`{self.root.uri}`"
            affected_partitions = partitions_of(source_df, self.spec)
            statement = build_merge_statement(
                target, "{source}", self.spec, affected_partitions
            )
            source_df.sparkSession.sql(statement, source=source_df)

    def compact_if_due(self) -> None:
        """Do nothing, as a Delta MERGE leaves no changes to be merged on read."""


class DeltaLog(_DeltaBase):
    """An append-only table."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all existing rows followed by new appends."""
        df = self.root.spark.readStream.format("delta").load(self.root.uri)
        return df.to(self.spec.schema)

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append ``df`` idempotently. It is evaluated even if the batch was already committed."""
        with staged(df) as staged_df:
            writer = self._writer(staged_df).options(
                txnAppId=batch_id.writer, txnVersion=batch_id.number
            )
            writer.mode("append").save(self.root.uri)
