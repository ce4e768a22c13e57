from datetime import date

import pytest

from examlake.schema import BATCH_TABLES
from examlake.session import build_session
from examlake.sources.lake import Lake, open_lake
from examlake.sources.tables import Export
from tests import classroom, disorder
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny tasks, each of which would otherwise zero a multi-MB page.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.log.level": "OFF",
    }
    session = build_session("examlake-tests", "local[3]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def classroom_export(spark, tmp_path_factory) -> Export:
    """Return an export of seven attempts with hand-computed expected results."""
    return Export(
        spark, write_export(tmp_path_factory.mktemp("classroom"), **classroom.TABLES)
    )


@pytest.fixture(scope="session")
def disorderly_export(spark, tmp_path_factory) -> Export:
    """Return an export of random rows with nulls, duplicates, ties and boundary values."""
    return Export(
        spark, write_export(tmp_path_factory.mktemp("disorder"), **disorder.tables(1))
    )


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory) -> Export:
    return Export(spark, write_export(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def export_of(spark, tmp_path_factory):
    """Return a factory that builds an export from the given rows."""
    return lambda **tables: Export(
        spark, write_export(tmp_path_factory.mktemp("export"), **tables)
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake in ``tmp_path``."""
    return open_lake(spark, str(tmp_path), run_date=date(2024, 1, 2))


@pytest.fixture
def classroom_lake(spark, tmp_path, classroom_export) -> Lake:
    """Return a lake in ``tmp_path`` seeded with the classroom's keyed tables but no session log."""
    seeds = classroom_export.locations(BATCH_TABLES)
    return open_lake(spark, str(tmp_path), seeds=seeds, run_date=date(2024, 1, 2))
