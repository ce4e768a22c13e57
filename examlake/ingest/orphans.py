"""A dry run of the foreign key checks: find and quarantine orphan rows without loading any data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from examlake.ingest import checks
from examlake.schema import BATCH_TABLES, TableSpec
from examlake.session import run_concurrently
from examlake.sources.batches import BatchId
from examlake.sources.landing import LandingSource
from examlake.sources.quarantine import Quarantine
from examlake.sources.scratch import materialize
from examlake.sources.tables import Tables


def find_orphans(landed: DataFrame, spec: TableSpec, stored: Tables) -> DataFrame:
    """Return each distinct landed row once per foreign key violation, with its ``error_reason``."""
    checked_df = checks.check_foreign_keys(
        checks.deduplicate_rows(landed, spec), spec, stored
    )
    return checks.rejected_rows(checked_df, spec)


def _describe_violations(rejected_df: DataFrame, spec: TableSpec) -> DataFrame:
    missing_ids = (
        when(col("error_reason") == checks.foreign_key_error(parent), col(*parent.key))
        for parent in spec.parents
    )
    return rejected_df.select(
        lit(spec.name).alias("child_table"),
        col(*spec.key).cast("string").alias("row_key"),
        coalesce(*missing_ids).alias("missing_id"),
        "error_reason",
    )


def quarantine_orphans(
    landing: LandingSource,
    stored: Tables,
    quarantine: Quarantine,
    batch_id: BatchId | None = None,
) -> DataFrame:
    """Quarantine orphans from every landed batch, and return each violation with its missing id."""

    def quarantine_and_report(spec: TableSpec) -> DataFrame:
        rejected_df = materialize(find_orphans(landing.read(spec), spec, stored))
        quarantine.add(spec, rejected_df, batch_id)
        return _describe_violations(rejected_df, spec)

    child_specs = [spec for spec in BATCH_TABLES if spec.parents]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(stored.spark, quarantine_and_report, child_specs),
    )
