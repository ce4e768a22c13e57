"""Packs documents into training sequences with as little padding as possible.

Only documents longer than a sequence are split. The pieces are packed with the minimum bin slack
heuristic (Gupta and Ho, 1999, seeded with the longest piece as in Fleszar and Hindi, 2002): a
subset-sum search finds the fullest combination of the remaining lengths, which is then removed.

Pieces of equal length are interchangeable, so the search needs only a histogram of lengths and can
apply a combination as many times as the counts allow. Its cost therefore depends on the capacity
rather than the corpus size, while the whole corpus is still packed as a single problem.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from examlake.llm.batches import (
    Batches,
    to_binary_array,
    map_text_batches,
    lengths_to_offsets,
    positions_within_groups,
)
from examlake.llm.tokenization import Tokenizer
from examlake.sources.scratch import materialize

# Packing plan tables are broadcast up to this many rows. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000


class PackingPattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences packed that way."""

    pieces: dict[int, int]
    sequences: int


def _binary_split_counts(
    available: np.ndarray, capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(length, copies)`` for the pieces that fit, longest first.

    Each count is split into groups of 1, 2, 4, ... plus a remainder, so that any number of pieces
    up to that count is the sum of a subset of the groups.
    """
    for length in np.flatnonzero(available[: capacity + 1])[::-1].tolist():
        remaining = min(int(available[length]), capacity // length)
        copies = 1
        while remaining > 0:
            yield length, min(copies, remaining)
            remaining, copies = remaining - copies, 2 * copies


def find_best_fill(available: np.ndarray, capacity: int) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity``, up to ``available[length]``.

    This is a bitset subset-sum search: bit s of ``reachable`` is set if a subset of the groups seen
    so far sums to s. Ties favour long pieces, which saves the short ones for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, copies in _binary_split_counts(available, capacity):
        steps.append((length, copies, reachable))
        reachable |= (reachable << length * copies) & capacity_mask
        if reachable >> capacity:
            break
    remaining = reachable.bit_length() - 1
    combination = Counter()
    for length, copies, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining) & 1:
            combination[length] += copies
            remaining -= length * copies
    return combination


def minimum_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that together use exactly ``counts[length]`` pieces of each length."""
    available = np.zeros(capacity + 1, np.int64)
    available[list(counts)] = list(counts.values())
    for longest in sorted(counts, reverse=True):
        while available[longest]:
            available[longest] -= 1
            pieces = Counter([longest]) + find_best_fill(available, capacity - longest)
            available[longest] += 1
            n_sequences = min(
                int(available[length]) // copies for length, copies in pieces.items()
            )
            for length, copies in pieces.items():
                available[length] -= copies * n_sequences
            yield PackingPattern(dict(pieces), n_sequences)


def _create_plan_df(
    spark: SparkSession, column_names: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    df = spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
    return broadcast(df) if len(rows) <= MAX_BROADCAST_ROWS else df


def _plan_slots(
    spark: SparkSession, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build the plan that maps pieces ``first`` to ``last`` of a length to sequences and offsets."""
    column_names = [
        "length",
        "first",
        "last",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in minimum_slack_patterns(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.pieces.items(), reverse=True):
            first = assigned_counts[length]
            assigned_counts[length] += copies * pattern.sequences
            rows.append(
                (
                    length,
                    first,
                    assigned_counts[length] - 1,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            offset += length * copies
        sequence_id += pattern.sequences
    return _create_plan_df(spark, column_names, rows)


def _number_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add ``number``, a zero-based row number within each length.

    The n pieces of a length are salted into sqrt(n) groups, so partitions of either window hold at
    most about sqrt(n) rows.
    """
    group_counts = [(length, math.isqrt(count)) for length, count in counts.items()]
    joined = pieces.join(
        _create_plan_df(pieces.sparkSession, ["length", "groups"], group_counts),
        "length",
    )
    salted = joined.withColumn("group", pmod(xxhash64("serial"), "groups"))
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "group").count().withColumn("earlier", rows_before)
    )
    position = (
        row_number().over(Window.partitionBy("length", "group").orderBy("serial")) - 1
    )
    return salted.join(group_offsets, ["length", "group"]).withColumn(
        "number", col("earlier") + position
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result every ``capacity`` tokens.

    Returns:
        One row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the
        document, its ``length`` and its token ``ids`` as little-endian unsigned 32-bit integers.
        An empty text produces one piece containing only ``end_id``.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            tokens = broadcast_tokenizer.value.encode_all(batch["text"]).ending_in(
                end_id
            )
            doc_lengths = np.diff(tokens.offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = positions_within_groups(piece_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            pieces = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary_array(tokens.ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(pieces)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        docs.select(col("doc_id").cast("long"), "text"), tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, both contiguous from 0.

    The only required column is ``length``. A null or a value outside 1 to ``capacity`` raises
    ValueError. Duplicate rows each get their own slot, and rows of equal length are assigned in
    arbitrary order. Other columns pass through, except that existing ``sequence_id`` and ``offset``
    columns are replaced.
    """
    materialized = materialize(
        pieces.select(
            col("length").cast("long"),
            monotonically_increasing_id().alias("serial"),
            struct(pieces.colRegex("`(?!(sequence_id|offset)$).*`")).alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    position = col("number") - col("first")
    sequence_id = col("first_sequence") + call_function("div", position, "copies")
    offset = col("first_offset") + position % col("copies") * col("length")
    return (
        _number_within_length(materialized, counts)
        .join(_plan_slots(pieces.sparkSession, counts, capacity), "length")
        .filter(col("number").between(col("first"), col("last")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
