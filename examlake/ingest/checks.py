"""Data quality checks for landed rows. Each check appends failures to the ``errors`` array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from examlake.functions.nulls import all_not_null
from examlake.operators.joins import skew_join
from examlake.schema import TableSpec
from examlake.sources.tables import Tables

# Message templates for the quarantine's error_reason column.
FOREIGN_KEY_ERROR = "Foreign key constraint violation with {parent} in {columns}"
NULL_KEY_ERROR = "Null primary key in {columns}"
CONFLICT_ERROR = "Conflicting versions of one primary key in {columns}"


def foreign_key_error(parent: TableSpec) -> str:
    """Return the error reason for a row with no match in the ``parent`` table."""
    return FOREIGN_KEY_ERROR.format(parent=parent.name, columns=list(parent.key))


def has_no_errors() -> Column:
    """Return whether a row has passed all checks so far."""
    return size("errors") == 0


def _add_error(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    errors = when(condition, array_append("errors", reason)).otherwise(col("errors"))
    return df.withColumn("errors", errors)


def deduplicate_rows(landed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate identical rows, adding their count as ``copies`` and an empty ``errors`` array."""
    deduplicated_df = landed_df.groupBy(*spec.columns).agg(count("*").alias("copies"))
    return deduplicated_df.withColumn("errors", array().cast("array<string>"))


def check_foreign_keys(
    df: DataFrame, spec: TableSpec, stored_tables: Tables
) -> DataFrame:
    """Add one error per violated foreign key. A null foreign key counts as a violation."""
    for parent in spec.parents:
        parent_keys_df = stored_tables.read(parent).select(
            *parent.key, lit(True).alias("_found")
        )
        joined_df = skew_join(df, parent_keys_df, parent.key)
        df = _add_error(
            joined_df, col("_found").isNull(), foreign_key_error(parent)
        ).drop("_found")
    return df


def check_key_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag rows with a null in any primary key column."""
    return _add_error(
        df, ~all_not_null(*spec.key), NULL_KEY_ERROR.format(columns=list(spec.key))
    )


def check_key_conflicts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag all otherwise valid rows that share a primary key, since there is no tiebreaker."""
    # Both sides of the join use ``copies`` and neither filters null keys before aggregating, so
    # they reuse one scan and one shuffle of the batch.
    valid_copies = when(has_no_errors(), col("copies"))
    keys_df = df.groupBy(*spec.key).agg(
        (F.sum(valid_copies) > F.max(valid_copies)).alias("_disputed")
    )
    conflict_keys_df = keys_df.withColumns(
        {name: when(col("_disputed"), col(name)) for name in spec.key}
    )
    joined_df = skew_join(df, conflict_keys_df.filter("_disputed"), spec.key)
    has_conflict = has_no_errors() & col("_disputed").isNotNull()
    reason = CONFLICT_ERROR.format(columns=list(spec.key))
    return _add_error(joined_df, has_conflict, reason).drop("_disputed")


def check_batch(
    landed_df: DataFrame, spec: TableSpec, stored_tables: Tables
) -> DataFrame:
    """Deduplicate and validate a batch, returning its rows with ``copies`` and ``errors``."""
    df = check_key_not_null(deduplicate_rows(landed_df, spec), spec)
    df = check_foreign_keys(df, spec, stored_tables)
    return df if spec.recency else check_key_conflicts(df, spec)


def accepted_rows(checked_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that passed all checks, with only the table's columns."""
    return checked_df.filter(has_no_errors()).select(*spec.columns)


def rejected_rows(checked_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that failed a check, exploded to one row per ``error_reason``."""
    return checked_df.select(*spec.columns, explode("errors").alias("error_reason"))
