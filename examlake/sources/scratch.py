"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing a result out cuts its lineage and survives the loss of any executor. It also tells the
optimizer the result's true size, so later joins broadcast it only if it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from examlake.sources.files import Folder, TemporaryFolder


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    uri = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not uri:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="examlake-"))
        uri = sc.getCheckpointDir()
    return Folder(spark, uri)


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique location for a job's output tables that outlives the application."""
    return TemporaryFolder(get_checkpoint_folder(spark), "examlake-output").uri


def new_temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Return a unique location for intermediate results."""
    return TemporaryFolder(get_checkpoint_folder(spark), "examlake-scratch")


def _materialize(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and retain the result until the application exits."""
    return IterationStore(rows.sparkSession).advance(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly materialize ``rows`` and delete the result when the ``with`` block exits."""
    folder = new_temporary_folder(rows.sparkSession)
    try:
        yield _materialize(rows, folder)
    finally:
        folder.discard()


class IterationStore:
    """Checkpoints the state of an iterative algorithm, retaining only the latest iteration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._current: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then delete the previous one."""
        folder = new_temporary_folder(self._spark)
        materialized_df = _materialize(rows, folder)
        folder.discard_at_exit()
        if self._current is not None:
            self._current.discard()
        self._current = folder
        return materialized_df
