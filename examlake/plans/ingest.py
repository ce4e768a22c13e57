"""Batch ingestion of an export's landing data into the silver tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from examlake import schema
from examlake.ingest import compaction, deliveries, load, orphans, recovery
from examlake.operators.keyed import effective_changes
from examlake.plans.sandbox import LAST_LOAD, create_sandbox
from examlake.sources.batches import BatchId
from examlake.sources.landing import ExportedLanding


def _load_table(
    spark: SparkSession, data_dir: str, spec: schema.TableSpec
) -> DataFrame:
    export, lake = create_sandbox(spark, data_dir)
    load.load_table(
        ExportedLanding(export).read(spec), spec, lake.silver, lake.quarantine
    )
    return lake.silver.read(spec)


def ingest_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing batch of tests and return the updated table."""
    return _load_table(spark, data_dir, schema.TEST)


def ingest_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing batch of students and return the updated table."""
    return _load_table(spark, data_dir, schema.STUDENT)


def ingest_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming questions that reference an existing test and return the updated table."""
    return _load_table(spark, data_dir, schema.QUESTION)


def ingest_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming choices that reference an existing question and return the updated table."""
    return _load_table(spark, data_dir, schema.CHOICE)


def ingest_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming answers, keeping the latest resubmission, and return the updated table."""
    return _load_table(spark, data_dir, schema.ANSWER)


def ingest_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming enrolments and submissions and return the updated assignment table."""
    return _load_table(spark, data_dir, schema.TEST_ASSIGNMENT)


def ingest_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw session log into a validated table with one row per visit and return it."""
    export, lake = create_sandbox(spark, data_dir)
    load.load_table(
        export.session_log, schema.SESSION_VISIT, lake.silver, lake.quarantine
    )
    return lake.silver.read(schema.SESSION_VISIT)


def batch_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables in dependency order and return the row counts."""
    export, lake = create_sandbox(spark, data_dir)
    load.load_all(ExportedLanding(export), lake.silver, lake.quarantine)
    return lake.silver.log(load.LOAD_HISTORY).read().drop("run_date", "run_no")


def daily_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily incremental loads into an empty lake and return the row counts. The first
    loads the export's stored tables, the second its landing batches, and the third has no new files.
    """
    export, lake = create_sandbox(spark, data_dir, stored=())
    for source in (export, ExportedLanding(export)):
        for spec in schema.BATCH_TABLES:
            lake.bronze.sink(spec).append(source.read(spec), BatchId.fresh())
        deliveries.load_new_files(lake)
    deliveries.load_new_files(lake)
    return lake.silver.log(load.LOAD_HISTORY).read().drop("run_date")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty lake and return the primary key and parent key of each accepted catalog row."""
    export, lake = create_sandbox(spark, data_dir, stored=())
    load.create_missing_tables(ExportedLanding(export), lake.silver, lake.quarantine)

    def select_keys(spec: schema.TableSpec) -> DataFrame:
        parent_id = (
            col(*spec.parents[0].key) if spec.parents else lit(None).cast("long")
        )
        return lake.silver.read(spec).select(
            lit(spec.name).alias("table_name"),
            col(*spec.key).alias("row_id"),
            parent_id.alias("parent_id"),
        )

    return reduce(DataFrame.unionByName, map(select_keys, schema.CATALOG_TABLES))


def quarantine_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the foreign key violations in the landing batches without loading them."""
    export, lake = create_sandbox(spark, data_dir)
    return orphans.quarantine_orphans(ExportedLanding(export), export, lake.quarantine)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming assignments with sequential surrogate keys above the current maximum."""
    export, lake = create_sandbox(spark, data_dir)
    spec = schema.TEST_ASSIGNMENT
    return load.with_surrogate_keys(
        ExportedLanding(export).read(spec), spec, lake.silver
    ).select(
        col("assignment_id").alias("new_assignment_id"),
        "previous_max",
        "landed_assignment_id",
        *spec.columns[1:],
    )


def compact_session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the session log into daily partitions, removing retries, replays and invalid rows."""
    export, lake = create_sandbox(spark, data_dir)
    return compaction.compact_session_log(
        export.session_log, lake.silver, lake.quarantine
    )


def repair_failed_stores(
    spark: SparkSession, data_dir: str, last_load: datetime = LAST_LOAD
) -> DataFrame:
    """Repair missing or stale answers from the topic and return the inserted or updated rows."""
    export, lake = create_sandbox(
        spark, data_dir, stored=(*schema.BATCH_TABLES, schema.SESSION_MESSAGES)
    )
    recovery.repair_failed_stores(lake.silver, lake.quarantine, last_load)
    return effective_changes(export.answer, lake.silver.answer, schema.ANSWER)


def retry_orphan_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry quarantined assignments after loading their parent tables and return the recovered rows."""
    export, lake = create_sandbox(spark, data_dir)
    spec = schema.TEST_ASSIGNMENT
    for table_spec in (spec, *spec.parents):
        load.load_table(
            ExportedLanding(export).read(table_spec),
            table_spec,
            lake.silver,
            lake.quarantine,
        )
    before_retry_df = lake.silver.read(spec)
    recovery.retry_orphans(spec, lake.silver, lake.quarantine)
    return lake.silver.read(spec).join(before_retry_df, list(spec.key), "left_anti")
