"""Exact integer arithmetic with no intermediate conversion to double."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full bigint range."""
    divisor_col = lit(divisor).cast("long")
    return call_function("div", value - pmod(value, divisor_col), divisor_col)
