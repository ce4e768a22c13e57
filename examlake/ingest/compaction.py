"""Compacts the append-only session log by removing duplicates (retries, replays) and invalid rows."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from examlake.functions.nulls import all_not_null
from examlake.schema import (
    BIGINT,
    DATE,
    END_TIME,
    SESSION_LOG,
    START_TIME,
    VISIT_COLUMNS,
)
from examlake.sources.dated_log import filter_logged_since, filter_dates_updated_since
from examlake.sources.quarantine import Quarantine
from examlake.sources.scratch import staged
from examlake.sources.warehouse import Warehouse

COMPACTED_LOG = replace(
    SESSION_LOG.with_columns(copies=BIGINT, event_date=DATE),
    name="session_log_compacted",
    partition_by="event_date",
)


def compact_session_log(
    log_df: DataFrame,
    warehouse: Warehouse,
    quarantine: Quarantine,
    since: datetime | None = None,
) -> DataFrame:
    """Write deduplicated visits, partitioned by ``event_date``, and return the compacted table.

    Each visit keeps its earliest ``processed_time`` and its row count in ``copies``. Rows that
    contain a null or end before they start are quarantined, unless an earlier run already did so.
    Every input row is therefore accounted for exactly once.

    Args:
        since: The time of the previous run. Only partitions with newer rows are rewritten.
    """
    table = warehouse.table(COMPACTED_LOG)
    since = since if table.exists() else None
    has_null = ~all_not_null(*SESSION_LOG.columns)
    error_reason = when(has_null, "null_field").when(
        col(END_TIME) < col(START_TIME), "ends_before_start"
    )
    invalid_df = log_df.filter(error_reason.isNotNull()).select(
        *SESSION_LOG.columns, error_reason.alias("error_reason")
    )
    with staged(
        filter_logged_since(invalid_df.exceptAll(quarantine.read(SESSION_LOG)), since)
    ) as new_invalid_df:
        quarantine.add(SESSION_LOG, new_invalid_df)

    table.replace_partitions(
        filter_dates_updated_since(log_df.filter(error_reason.isNull()), since)
        .groupBy(*VISIT_COLUMNS, "event_date")
        .agg(
            F.min("processed_time").alias("processed_time"), count("*").alias("copies")
        )
    )
    return table.read()
