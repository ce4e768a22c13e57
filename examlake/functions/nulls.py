"""Null-check predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit


def all_not_null(*column_names: str) -> Column:
    """Return whether all columns are non-null.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan.
    """
    return reduce(and_, map(isnotnull, column_names), lit(True))
