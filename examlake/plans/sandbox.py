"""Per-run sandbox lake and default dates for plans."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from examlake.schema import STORED_TABLES, TableSpec
from examlake.sources.lake import Lake, open_lake
from examlake.sources.scratch import new_output_folder
from examlake.sources.tables import Export

LAST_LOAD = datetime(2025, 4, 1, tzinfo=timezone.utc)
LAST_REFRESH = datetime(2025, 4, 2, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2025, 3, 22, tzinfo=timezone.utc)
FORECAST_START = date(2025, 3, 27)


def create_sandbox(
    spark: SparkSession, data_dir: str, stored: Sequence[TableSpec] = STORED_TABLES
) -> tuple[Export, Lake]:
    """Return the export and a new lake whose silver layer is seeded with the ``stored`` tables."""
    export = Export(spark, data_dir)
    return export, open_lake(
        spark, new_output_folder(spark), seeds=export.locations(stored)
    )
