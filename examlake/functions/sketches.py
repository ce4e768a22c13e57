"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14


def hll_sketch(ids: Column | str) -> Column:
    """Aggregate ``ids`` into a HyperLogLog sketch."""
    return hll_sketch_agg(ids, HLL_LG_CONFIG_K)
