"""Storage-independent read access to the exam tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from examlake import schema
from examlake.schema import END_TIME, PAGE_KEY, START_TIME, TableSpec
from examlake.sources.scratch import materialize


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in spec.schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def _table_property(spec: TableSpec) -> property:
    return property(
        lambda tables: tables.read(spec), doc=f"The current rows of ``{spec.name}``."
    )


class Tables(ABC):
    """The input to every report: stored tables as DataFrames with their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of a table."""

    test = _table_property(schema.TEST)
    student = _table_property(schema.STUDENT)
    question = _table_property(schema.QUESTION)
    choice = _table_property(schema.CHOICE)
    answer = _table_property(schema.ANSWER)
    test_assignment = _table_property(schema.TEST_ASSIGNMENT)
    session_log = _table_property(schema.SESSION_LOG)
    user_session_log = _table_property(schema.USER_SESSION_LOG)
    session_messages = _table_property(schema.SESSION_MESSAGES)

    @property
    def stays(self) -> DataFrame:
        """Page keys and times from the session log, including nulls, weighted by ``log_rows``."""
        return self.session_log.select(
            *PAGE_KEY, START_TIME, END_TIME, lit(1).cast("long").alias("log_rows")
        )

    def summary(
        self, aggregate_fn: Callable[..., DataFrame], *args: Hashable
    ) -> DataFrame:
        """Return ``aggregate_fn(stays, *args)``, for aggregations shared by several reports."""
        return aggregate_fn(self.stays, *args)

    def reading_log_once(self) -> Tables:
        """Return a caching view of these tables, for jobs that reuse ``stays`` or a ``summary``."""
        return _StayCache(self)


class _StayCache(Tables):
    """Materializes ``stays`` and each ``summary`` on first access and caches the results."""

    def __init__(self, tables: Tables):
        super().__init__(tables.spark)
        self._tables = tables
        self._stays: DataFrame | None = None
        self._lock = Lock()
        self._summaries: dict[Hashable, DataFrame] = {}
        self._summary_lock = Lock()

    def read(self, spec: TableSpec) -> DataFrame:
        return self._tables.read(spec)

    @property
    def stays(self) -> DataFrame:
        with self._lock:
            if self._stays is None:
                grouped = self.session_log.groupBy(*PAGE_KEY, START_TIME, END_TIME)
                self._stays = materialize(grouped.agg(count("*").alias("log_rows")))
            return self._stays

    def summary(
        self, aggregate_fn: Callable[..., DataFrame], *args: Hashable
    ) -> DataFrame:
        with self._summary_lock:
            if (cache_key := (aggregate_fn, args)) not in self._summaries:
                self._summaries[cache_key] = materialize(
                    aggregate_fn(self.stays, *args)
                )
            return self._summaries[cache_key]

    def reading_log_once(self) -> Tables:
        return self


class Export(Tables):
    """A read-only folder that stores each table as a file or folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def location(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def locations(self, specs: Iterable[TableSpec]) -> dict[str, str]:
        """Return the path of each table, keyed by table name."""
        return {spec.name: self.location(spec.name) for spec in specs}

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self.location(spec.name))
