"""Joins on keys that may be skewed or null."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

# Upper bounds on the rows broadcast by ``HotKeySalter`` and ``bloom_filter``, respectively.
MAX_HOT_KEYS = 10_000
SIEVE_WORDS = 2**22
# Minimum number of rows that justifies a separate salt.
MIN_ROWS_PER_SALT = 50_000
# Maximum number of salts per key in ``salted_join``.
MAX_SALTS = 4096


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, casting integers to long so that equal keys of different widths match."""
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return xxhash64(
        *(col(name).cast("long") if name in integer_cols else name for name in on)
    )


def skew_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to ``table`` when a single key may hold a large share of ``df``.

    Spark broadcasts ``table`` if its runtime size allows. Otherwise both sides are shuffled and
    adaptive query execution (AQE) splits the skewed partitions, but only if the join does not share
    its shuffles with an upstream or downstream aggregation. Adding a hash of the key to the join key
    gives the join its own shuffles, so the skew optimization always applies.
    """
    df, table = (side.withColumn("_route", _key_hash(side, on)) for side in (df, table))
    return df.join(table, [*on, "_route"], how).drop("_route")


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join with salting, which splits hot keys without relying on broadcasts or AQE.

    The salt is a hash of the ``spread_by`` columns, and each row of ``table`` is replicated only for
    the salts that occur with its key. ``df`` is read twice.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(MAX_SALTS)))
    replicated_df = salted_df.select(*on, "_salt").distinct().join(table, list(on))
    return skew_join(salted_df, replicated_df, [*on, "_salt"]).drop("_salt")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliased_keys_df = keys_df.select(*(col(name).alias(f"_key_{name}") for name in on))
    return df.join(
        aliased_keys_df, [col(name).eqNullSafe(col(f"_key_{name}")) for name in on], how
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, using null-safe equality."""
    return _filter_by_keys(df, keys_df, on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, using null-safe equality."""
    return _filter_by_keys(df, keys_df, on, "left_anti")


def _bitmap_position(df: DataFrame, on: Sequence[str]) -> tuple[Column, Column]:
    key_hash = _key_hash(df, on)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS)), bit_mask


def _filter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    word_index, bit_mask = _bitmap_position(keys_df, on)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = _bitmap_position(df, on)
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap_df), is_set, how)


def bloom_filter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a bitmap of at most ``SIEVE_WORDS`` rows, so it can be broadcast for any
    number of keys. With ten million keys, the false positive rate is about 4%.
    """
    return _filter_by_bitmap(df, keys_df, on, "left_semi")


def bloom_filter_complement(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``bloom_filter`` drops. None of their keys is in ``keys_df``."""
    return _filter_by_bitmap(df, keys_df, on, "left_anti")


class HotKeySalter:
    """Salts the hot keys of a stored table to spread them over many join tasks.

    AQE detects skew by compressed size, so it misses large numbers of identical log rows. This class
    uses row counts instead. Apply ``scatter`` to one side and ``replicate`` to the other, and add
    ``salt`` to the join keys. Keys that are not hot get a single salt and add no overhead.

    Args:
        key_counts_df: The key columns, and each key's row count as ``count``.
    """

    def __init__(self, key_counts_df: DataFrame):
        self._on = [name for name in key_counts_df.columns if name != "count"]
        rows_per_salt = key_counts_df.agg(F.sum("count")).scalar() / MAX_HOT_KEYS
        num_salts = ceil(col("count") / greatest(rows_per_salt, lit(MIN_ROWS_PER_SALT)))
        # Fewer than MAX_HOT_KEYS keys can exceed rows_per_salt, which bounds the broadcast size.
        hot_keys_df = key_counts_df.select(*self._on, num_salts.alias("_salts")).filter(
            col("_salts") > 1
        )
        self._hot = broadcast(hot_keys_df)

    def _with_salt(
        self, df: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        num_salts = coalesce("_salts", lit(1))
        return (
            df.join(self._hot, self._on, "left")
            .withColumn("salt", salt_fn(num_salts))
            .drop("_salts")
        )

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is derived from the row's position in its file, so it is deterministic across task
        retries. For that reason ``df`` must not have been shuffled.
        """
        position_hash = xxhash64(monotonically_increasing_id())
        return self._with_salt(df, lambda num_salts: pmod(position_hash, num_salts))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._with_salt(
            table, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )
