"""Reprocesses rows that were quarantined or lost before reaching their target table."""

from datetime import datetime

from pyspark.sql.functions import col

from examlake.ingest import checks
from examlake.ingest.load import LoadResult, load_table
from examlake.operators.joins import anti_join
from examlake.reports.audits import failed_stores
from examlake.rules import answer_id
from examlake.schema import ANSWER, PAGE_KEY, TableSpec
from examlake.sources.quarantine import Quarantine
from examlake.sources.warehouse import Warehouse


def retry_orphans(
    spec: TableSpec, warehouse: Warehouse, quarantine: Quarantine
) -> LoadResult:
    """Load the quarantined rows whose missing parents have since been loaded.

    Rows that still fail remain in quarantine and are not added again. An older row never overwrites
    a newer one: for a table without recency columns, only new keys are inserted.
    """
    foreign_key_errors = [checks.foreign_key_error(parent) for parent in spec.parents]
    orphans_df = quarantine.read(spec).filter(
        col("error_reason").isin(foreign_key_errors)
    )
    resolved_df = checks.accepted_rows(
        checks.check_batch(orphans_df, spec, warehouse), spec
    )
    if not spec.recency:
        resolved_df = anti_join(resolved_df, warehouse.read(spec), spec.key)
    return load_table(resolved_df, spec, warehouse, quarantine)


def repair_failed_stores(
    warehouse: Warehouse, quarantine: Quarantine, last_load: datetime
) -> LoadResult:
    """Backfill answers that a failed store call left missing or stale, from the topic's messages.

    They go through the same validation as any landed answer.
    """
    recovered_df = failed_stores(warehouse, last_load).select(
        answer_id().alias("answer_id"),
        *PAGE_KEY,
        col("sent_choice_id").alias("choice_id"),
        col("sent_time").alias("answer_timestamp"),
    )
    return load_table(recovered_df, ANSWER, warehouse, quarantine)
