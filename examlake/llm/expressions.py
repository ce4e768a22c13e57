"""Helpers for operators that process texts and arrays with built-in Spark functions."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    log2,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text`` and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of ``text``, wide enough to avoid collisions among trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a column's expression into a lambda that uses it, where it would be
    re-evaluated for every element. Binding it to a lambda variable prevents that.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative ``values``, depending on ``combine``.

    Each pass doubles the stride, so this takes O(n log n). Appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(bound: Column) -> Column:
        exponents = sequence(lit(0), log2(size(bound) + 1).cast("int"))
        return aggregate(exponents, bound, scan_step)

    return bind_once(values, scan)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small constant DataFrame that executors can evaluate without a Python worker."""
    rows = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))
