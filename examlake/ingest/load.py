"""Batch load: validate landed rows, quarantine the invalid ones and upsert the rest.

Each table is committed independently and loading a batch is idempotent, so an interrupted run can
simply be restarted.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from examlake.ingest import checks
from examlake.operators.keyed import effective_changes, latest_per_key
from examlake.operators.numbering import get_max_key, add_sequential_ids
from examlake.schema import (
    BATCH_TABLES,
    BIGINT,
    CATALOG_TABLES,
    DATE,
    INT,
    STRING,
    TableSpec,
    columns,
)
from examlake.session import run_concurrently
from examlake.sources.batches import BatchId
from examlake.sources.landing import LandingSource
from examlake.sources.partitions import partitions_of
from examlake.sources.quarantine import Quarantine
from examlake.sources.scratch import staged
from examlake.sources.tables import Tables
from examlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_HISTORY = TableSpec(
    "load_history",
    columns(
        run_date=DATE,
        run_no=INT,
        table_name=STRING,
        landed_rows=BIGINT,
        rejected_rows=BIGINT,
        inserted_rows=BIGINT,
        changed_rows=BIGINT,
        final_rows=BIGINT,
    ),
)


@dataclass(frozen=True)
class LoadResult:
    """Row counts for one table load. Only ``landed_rows`` includes exact duplicates."""

    table_name: str
    landed_rows: int
    rejected_rows: int
    inserted_rows: int
    changed_rows: int


def select_row_per_key(checked_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one accepted row per key from a validated batch."""
    accepted_df = checks.accepted_rows(checked_df, spec)
    return (
        latest_per_key(accepted_df, spec.key, spec.recency)
        if spec.recency
        else accepted_df
    )


def load_table(
    landed: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    quarantine: Quarantine,
    run: BatchId | None = None,
) -> LoadResult:
    """Upsert one batch into its table, creating the table if it does not exist.

    Rows with a null key, a missing parent or a conflicting version are quarantined. Existing rows
    are neither validated nor deleted. If the merge fails, the error propagates and the table is
    unchanged. Only the partitions affected by the batch are read. Passing ``run`` makes the
    quarantine write idempotent.
    """
    table = warehouse.table(spec)
    validation_metrics = Observation()
    merge_metrics = Observation()
    batch_df = checks.check_batch(landed, spec, warehouse).observe(
        validation_metrics,
        coalesce(F.sum("copies"), lit(0)).alias("landed_rows"),
        count_if(~checks.has_no_errors()).alias("rejected_rows"),
    )
    with staged(batch_df) as checked_df:
        table_exists = table.exists()
        if not validation_metrics.get["landed_rows"] and table_exists:
            return LoadResult(spec.name, 0, 0, 0, 0)
        if validation_metrics.get["rejected_rows"]:
            quarantine.add(spec, checks.rejected_rows(checked_df, spec), run)
        affected_partitions = (
            partitions_of(checks.accepted_rows(checked_df, spec), spec)
            if table_exists
            else None
        )
        existing_df = table.read(affected_partitions)
        changes_df = effective_changes(
            existing_df, select_row_per_key(checked_df, spec), spec
        ).observe(
            merge_metrics,
            count_if(col("change_type") == "inserted").alias("inserted_rows"),
            count_if(col("change_type") == "updated").alias("changed_rows"),
        )
        table.upsert(changes_df)
    table.compact_if_due()
    result = LoadResult(spec.name, **validation_metrics.get, **merge_metrics.get)
    logger.info("%s", result)
    return result


def _load_in_dependency_order(
    landing: LandingSource,
    warehouse: Warehouse,
    quarantine: Quarantine,
    specs: Sequence[TableSpec],
    run: BatchId | None = None,
) -> list[LoadResult]:
    """Load tables at the same dependency depth concurrently, and return results in ``specs`` order."""

    def load(spec: TableSpec) -> LoadResult:
        return load_table(landing.read(spec), spec, warehouse, quarantine, run)

    results = {}
    for depth in sorted({spec.depth for spec in specs}):
        specs_at_depth = [spec for spec in specs if spec.depth == depth]
        results.update(
            zip(specs_at_depth, run_concurrently(warehouse.spark, load, specs_at_depth))
        )
    return [results[spec] for spec in specs]


def load_all(
    landing: LandingSource,
    warehouse: Warehouse,
    quarantine: Quarantine,
    specs: Sequence[TableSpec] = BATCH_TABLES,
    run: BatchId | None = None,
) -> list[LoadResult]:
    """Load each of ``specs``, parents first, and record the counts in ``load_history``.

    Foreign keys are checked after this run has updated the parent tables, so a new test can land
    together with its questions, choices and answers. A numbered ``run`` writes its quarantine and
    history rows only once.
    """
    new_table_specs = [spec for spec in specs if not warehouse.table(spec).exists()]
    results = _load_in_dependency_order(landing, warehouse, quarantine, specs, run)

    def build_history_entry(spec: TableSpec, result: LoadResult) -> DataFrame:
        # A new table holds only this run's inserts. Other jobs may have written to an existing one.
        if spec in new_table_specs:
            row_count_df = warehouse.spark.range(1, numPartitions=1).select(
                lit(result.inserted_rows)
            )
        else:
            row_count_df = warehouse.read(spec).agg(count("*"))
        result_columns = {name: lit(value) for name, value in asdict(result).items()}
        return row_count_df.toDF("final_rows").withColumns(result_columns)

    history_df = reduce(
        DataFrame.unionByName, map(build_history_entry, specs, results)
    ).withColumns(
        {
            "run_date": lit(quarantine.run_date),
            "run_no": lit(run.number if run else None),
        }
    )
    warehouse.log(LOAD_HISTORY).append(
        history_df.to(LOAD_HISTORY.schema), run or BatchId.fresh()
    )
    return results


def create_missing_tables(
    landing: LandingSource,
    warehouse: Warehouse,
    quarantine: Quarantine,
    specs: Sequence[TableSpec] = CATALOG_TABLES,
) -> list[LoadResult]:
    """Run the initial load for the tables in ``specs`` that do not exist yet, and skip the rest."""
    missing_specs = [spec for spec in specs if not warehouse.table(spec).exists()]
    return _load_in_dependency_order(landing, warehouse, quarantine, missing_specs)


def with_surrogate_keys(
    landed: DataFrame, spec: TableSpec, stored: Tables
) -> DataFrame:
    """Treat every landed row as new and assign it the table's next sequential surrogate key.

    The source key is renamed to ``landed_<key>``. ``previous_max`` is the highest stored key, or 0
    if the table is empty or missing. The result can be passed directly to ``load_table``.
    """
    (key,) = spec.key
    previous_max = get_max_key(stored.read(spec), key)
    keyed_df = add_sequential_ids(
        landed.withColumnRenamed(key, f"landed_{key}"), key, previous_max
    )
    return keyed_df.withColumn("previous_max", lit(previous_max).cast("long"))
