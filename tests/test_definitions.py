"""Tests that every plan with a SQL definition returns the same rows as that definition."""

import pytest

from examlake.definitions import has_definition
from examlake.session import run_concurrently
from tests.support import (
    PLAN_BUILDERS,
    assert_matches_sql_definition,
    get_sample_export_path,
)

PLANS_WITH_SQL_DEFINITION = [name for name in PLAN_BUILDERS if has_definition(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL_DEFINITION)
def test_plan_matches_sql_definition(spark, name, disorderly_export, empty_export):
    def check_plan(data_dir: str) -> None:
        assert_matches_sql_definition(
            PLAN_BUILDERS[name](spark, data_dir), name, data_dir
        )

    data_dirs = [
        get_sample_export_path("sf0.001"),
        disorderly_export.folder,
        empty_export.folder,
    ]
    run_concurrently(spark, check_plan, data_dirs)
