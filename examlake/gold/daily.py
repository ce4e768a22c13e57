"""Daily refresh of the dashboard tables.

These reports depend on answers and submissions, which only reach the silver tables in the daily
load, so refreshing more often would not change the results.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from examlake.reports.index import DAILY_REPORTS, Report
from examlake.session import run_concurrently
from examlake.sources.tables import Tables
from examlake.sources.warehouse import Warehouse


def publish_reports(
    tables: Tables, gold: Warehouse, reports: Mapping[str, Report] = DAILY_REPORTS
) -> DataFrame:
    """Overwrite each report's gold table and return the table names with their row counts.

    If a report fails, its table stays at the previous version and the others are still published.
    The daily reports share a single scan of the session log and its per-attempt totals.
    """
    tables = tables.reading_log_once()

    def publish_report(name: str) -> DataFrame:
        observation = Observation()
        gold.publish(
            name, reports[name](tables).observe(observation, count("*").alias("rows"))
        )
        return gold.spark.range(1, numPartitions=1).select(
            lit(name).alias("gold_table"),
            lit(observation.get["rows"]).cast("long").alias("row_count"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(gold.spark, publish_report, reports)
    )
