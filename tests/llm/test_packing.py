"""Test minimum bin slack packing and its use for packing a corpus into sequences."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from examlake.llm import packing, plans
from examlake.llm.tokenization import load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    checksum,
    documents,
    validate_and_group_by_sequence,
)
from tests.support import assert_same_rows, collect_records, collect_sorted_rows

lengths_strategy = st.lists(st.integers(1, 30), max_size=25)


@given(lengths_strategy, st.integers(0, 30))
def test_best_fill_maximizes_subset_sum_within_capacity(lengths, capacity):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {
            total + length for total in subset_sums if total + length <= capacity
        }
    best_fill = packing.find_best_fill(np.bincount(lengths, minlength=31), capacity)
    assert best_fill <= Counter(lengths)
    assert sum(best_fill.elements()) == max(subset_sums)


@given(lengths_strategy)
def test_patterns_use_every_piece_once_within_capacity(lengths):
    packed_counts = Counter()
    for pattern in packing.minimum_slack_patterns(Counter(lengths), 30):
        assert sum(Counter(pattern.pieces).elements()) <= 30
        packed_counts.update(
            {length: n * pattern.sequences for length, n in pattern.pieces.items()}
        )
    assert packed_counts == Counter(lengths)


def test_outperforms_best_fit_on_trillions_of_pieces():
    """Best fit pairs 5 with 4, so it needs more than two sequences for 5, 4, 4, 3, 2 and 2."""
    scale = 10**12
    patterns = packing.minimum_slack_patterns(
        {5: scale, 4: 2 * scale, 3: scale, 2: 2 * scale}, 10
    )
    assert sum(pattern.sequences for pattern in patterns) == 2 * scale


def test_plan_packs_documents_into_minimum_number_of_sequences(
    spark, mixed_corpus, mixed_rows, word_ids
):
    expected = [
        (doc_id, start // 4096, start, len(piece), checksum(piece))
        for doc_id, text in mixed_rows
        for ids in [[*word_ids(text), 1]]
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    packed = plans.packed_pieces(spark, mixed_corpus).toArrow()
    assert_same_rows(packed.select(range(5)), expected)
    min_sequences = -(-sum(row[3] for row in expected) // 4096)
    assert (
        len(validate_and_group_by_sequence(packed.to_pylist(), 4096)) == min_sequences
    )


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert plans.packed_pieces(spark, empty_corpus).collect() == []


def test_sequences_concatenate_piece_token_ids_in_order(spark, word_ids):
    rows = [*EDGE_CASE_ROWS, (7, "a " * 15), (8, "a " * 16)]
    tokenizer = load_tokenizer(plans.WORD_VOCABULARY)
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, rows), tokenizer, 1, 16), 16
    )
    assert collect_sorted_rows(
        packed_df.filter("doc_id IN (7, 8)").select("doc_id", "piece", "ids")
    ) == [
        (7, 0, token_ids_to_bytes([*word_ids("a") * 15, 1])),
        (8, 0, token_ids_to_bytes(word_ids("a") * 16)),
        (8, 1, token_ids_to_bytes([1])),
    ]
    pieces_by_sequence = validate_and_group_by_sequence(collect_records(packed_df), 16)
    for sequence in collect_records(packing.assemble_sequences(packed_df)):
        pieces = pieces_by_sequence.pop(sequence["sequence_id"])
        assert sequence["ids"] == b"".join(piece["ids"] for piece in pieces)
        assert sequence["doc_ids"] == [piece["doc_id"] for piece in pieces]
    assert not pieces_by_sequence


def test_many_identical_rows_are_numbered_across_multiple_groups(spark):
    pieces_df = spark.range(15_000).selectExpr(
        "if(id % 3 = 0, 4, 3) AS length",
        "'mine' AS group",
        "'mine' AS first",
        "-1 AS offset",
    )
    packed = collect_records(packing.pack_pieces(pieces_df, 10))
    assert (
        len(packed) == 15_000
        and len(validate_and_group_by_sequence(packed, 10)) == 5000
    )
    assert list(packed[0]) == ["length", "group", "first", "sequence_id", "offset"]
    assert packed[0]["group"] == packed[0]["first"] == "mine"


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(spark.sql("VALUES 0, 1, 11, NULL AS t(length)"), 10)
