"""Partition pruning helpers that let a job process only the partitions its rows belong to."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from examlake.operators.keyed import PROVISIONAL_COLUMN
from examlake.schema import TableSpec

# Partition values as strings. None means the entire table.
Partitions = Collection[str] | None


def _partition_value(spec: TableSpec) -> Column:
    return expr(spec.partition_rule or spec.partition_by)


def is_in_partitions(value: Column, partitions: Collection[str]) -> Column:
    """Return a predicate that checks whether the partition ``value`` is in ``partitions``."""
    return value.cast("string").isin(sorted(partitions))


def partitions_of(df: DataFrame, spec: TableSpec) -> Partitions:
    """Collect the distinct partition values in ``df``: at most one per day or test range."""
    if not spec.partition_by:
        return None
    values_df = (
        df.select(_partition_value(spec).cast("string").alias("value"))
        .dropna()
        .distinct()
    )
    return {value for (value,) in values_df.collect()}


def filter_partitions(
    df: DataFrame, spec: TableSpec, partitions: Partitions
) -> DataFrame:
    """Filter ``df`` to the rows in ``partitions``."""
    return (
        df
        if partitions is None
        else df.filter(is_in_partitions(_partition_value(spec), partitions))
    )


def to_storage_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns plus any provisional flag and derived partition column."""
    column_names = [
        *spec.columns,
        *(name for name in df.columns if name == PROVISIONAL_COLUMN),
    ]
    derived_columns = (
        [_partition_value(spec).alias(spec.partition_by)] if spec.partition_rule else []
    )
    return df.select(*column_names, *derived_columns)
