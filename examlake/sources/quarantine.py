"""Stores rejected rows in full, with their error reason, so they can be fixed and resubmitted."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from examlake.schema import STRING, TableSpec
from examlake.sources.batches import BatchId
from examlake.sources.files import Folder
from examlake.sources.parquet import ParquetLog, read_files

_DATE_WILDCARD = "*"


def _with_error_reason(spec: TableSpec) -> TableSpec:
    return spec.with_columns(error_reason=STRING)


class Quarantine:
    """Rejected rows stored under ``<root>/<yyyyMMdd>/<table>_errors.parquet``.

    Args:
        run_date: The date to store rows under. Defaults to the UTC date of each write, so a
            stream that runs past midnight rolls over to the next folder.
    """

    def __init__(self, spark: SparkSession, root: str, run_date: date | None = None):
        self.root = Folder(spark, root)
        self._run_date = run_date

    @property
    def run_date(self) -> date:
        """The date under which rows are currently written."""
        return self._run_date or datetime.now(timezone.utc).date()

    def _folder(self, spec: TableSpec, day: str) -> Folder:
        return self.root / f"{day}/{spec.name}_errors.parquet"

    def add(
        self, spec: TableSpec, rejected_df: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Append a table's rejected rows with their ``error_reason``, if there are any.

        A ``batch`` that was already written, under any date, is skipped.
        """
        if rejected_df.isEmpty():
            return
        if (
            batch
            and (
                self._folder(spec, _DATE_WILDCARD) / f"batch={batch}"
            ).matches_anything()
        ):
            return
        log = ParquetLog(
            self._folder(spec, f"{self.run_date:%Y%m%d}"), _with_error_reason(spec)
        )
        log.append(rejected_df, batch or BatchId.fresh())

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's rejected rows across all dates."""
        return read_files(self._folder(spec, _DATE_WILDCARD), _with_error_reason(spec))
