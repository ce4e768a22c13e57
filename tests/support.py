"""Helpers to build small exports and to compare results with their SQL definitions."""

import inspect
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from examlake import schema
from examlake.definitions import get_definition_sql
from examlake.plans import gold, ingest, models, reports, streams

Rows = Iterable[Sequence | Mapping]

PLAN_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, streams, gold, reports, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_CATALOG_COLUMN_TYPES = {
    field.name: field.dataType
    for spec in schema.CATALOG_TABLES
    for field in spec.schema
}
EXPORT_SCHEMAS: dict[str, StructType] = {
    **{
        spec.name: spec.schema
        for spec in (*schema.STORED_TABLES, schema.SESSION_MESSAGES)
    },
    "landing_catalog": schema.columns(entity=schema.STRING, **_CATALOG_COLUMN_TYPES),
    "landing_answer": schema.ANSWER.schema,
    "landing_assignment": schema.TEST_ASSIGNMENT.schema,
}


def get_sample_export_path(name: str) -> str:
    """Return the path of a sample export: ``sf0.001``, ``sf0.01`` or ``sf0.1``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc_timestamp(time_of_day: str, day_offset: int = 0) -> datetime:
    """Return the UTC timestamp at ``time_of_day``, ``day_offset`` days after 1 January 2024."""
    return datetime.fromisoformat(f"2024-01-01T{time_of_day}+00:00") + timedelta(
        day_offset
    )


def make_event_json(
    session_id,
    test_id,
    student_id,
    question_id,
    choice_id,
    start: datetime,
    end: datetime,
) -> bytes:
    """Serialize a visit event as the JSON payload that the app sends."""
    payload = {
        "session_id": session_id,
        "student_id": student_id,
        "test_id": test_id,
        "question_id": question_id,
        "choice_id": choice_id,
        "session_start_time": start.isoformat(),
        "session_end_time": end.isoformat(),
    }
    return json.dumps(payload).encode()


def create_arrow_table(table_schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def write_rows(path: Path, table_schema: StructType, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(create_arrow_table(table_schema, rows), temp_path)
    temp_path.rename(path)


def write_export(folder: Path, **tables: Rows) -> str:
    """Write an export to ``folder``. Omitted tables are written empty."""
    assert tables.keys() <= EXPORT_SCHEMAS.keys()
    for name, table_schema in EXPORT_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", table_schema, tables.get(name, []))
    return str(folder)


def create_df(spark: SparkSession, table_schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_schema, rows), table_schema)


def fail_on_evaluation(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises an error when its rows are evaluated."""
    return df.repartition(2).where(assert_true(rand() < 0, "made to fail").isNull())


def contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt ``files`` so that reading them fails, and restore them on exit."""
    originals = {path: path.read_bytes() for path in files}
    assert originals
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against an export and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXPORT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        float_mask,
        non_float_keys,
        [round(value, 8) for value in row if isinstance(value, float)],
    )


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect ``result`` as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect ``df`` as a list with one dict per row."""
    return df.toArrow().to_pylist()


def _is_same(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns, types and rows of the SQL definition ``name``."""
    expected = run_sql(data_dir, get_definition_sql(name))
    assert df.columns == expected.schema.names
    assert to_arrow_schema(df.schema).types == expected.schema.types
    assert_same_rows(df, expected)
