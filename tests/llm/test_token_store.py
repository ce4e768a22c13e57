"""Test directly addressable codes and the token store built on them."""

import re

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from examlake.llm import plans
from examlake.llm.direct_codes import BLOCK_BITS, DirectCodes
from examlake.llm.token_store import TokenStore, write_token_store
from examlake.llm.tokenization import load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_to_bytes,
    checksum,
    documents,
    write_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("distinct", "length", "levels"),
    [
        (1, 1, 1),
        (256, 256, 1),
        (257, 2 * BLOCK_BITS, 2),
        (5000, 20_001, 2),
        (70_000, 150_000, 3),
    ],
)
def test_codes_support_sequential_and_random_access(distinct, length, levels):
    rng = np.random.default_rng(length)
    ranks = np.concatenate(
        [np.arange(distinct), rng.zipf(1.3, length - distinct) % distinct]
    )
    ids = rng.permutation(200_000).astype(np.uint32)[rng.permutation(ranks)]
    codes = DirectCodes.encode(ids)
    positions = rng.permutation(length)
    assert len(codes.levels) == levels
    assert (codes.decode() == ids).all()
    assert (codes.take(positions) == ids[positions]).all()


def test_frequent_ids_use_one_byte_regardless_of_value():
    ids = np.concatenate([np.full(100_000, 49_000), np.arange(1000)]).astype(np.uint32)
    codes = DirectCodes.encode(ids)
    assert (
        len(codes.symbols) + sum(len(part) for level in codes.levels for part in level)
        < 125_000
    )


def test_token_lookup_reads_only_its_own_block():
    ids = np.random.default_rng(0).permutation(4000).astype(np.uint32)
    codes = DirectCodes.encode(ids)
    position = int(np.flatnonzero(ids > 1000)[-1])
    first_level = codes.levels[0]
    block_start = position - position % BLOCK_BITS
    zeroed_level = first_level._replace(
        chunks=bytes(block_start) + first_level.chunks[block_start:],
        continues=bytes(block_start // 8) + first_level.continues[block_start // 8 :],
    )
    assert (
        codes._replace(levels=[zeroed_level, codes.levels[1]]).take(
            np.array([position])
        )
        == ids[position]
    )


def compute_expected_layout(rows, word_ids) -> list[tuple]:
    """Return the document id, start offset and token ids of each row, in storage order."""
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        expected.append((doc_id, start, ids := [*word_ids(text), 2]))
        start += len(ids)
    return expected


def test_store_round_trips_documents_and_supports_token_lookup(
    spark, tmp_path, word_ids, capsys
):
    # Add enough short texts for each shard to have several segments.
    rows = EDGE_CASE_ROWS + [
        (100 + i * 7919 % 10_000, f"text {i}") for i in range(10_000)
    ]
    tokenizer = load_tokenizer(plans.WORD_VOCABULARY)
    path = str(tmp_path / "store")
    write_token_store(documents(spark, rows), path, tokenizer, end_id=2, shards=3)
    store = TokenStore(spark, path)
    expected = compute_expected_layout(rows, word_ids)
    assert spark.read.parquet(f"{path}/segments").count() > 3
    assert_same_rows(
        store.documents(),
        [
            (*id_and_start, len(ids), token_ids_to_bytes(ids))
            for *id_and_start, ids in expected
        ],
    )

    all_tokens = [token for *_, ids in expected for token in ids]
    valid_positions = sorted({*range(0, len(all_tokens), 37), len(all_tokens) - 1})
    lookup_rows = [
        (position,) for position in (*valid_positions, 0, None, -1, len(all_tokens))
    ]
    result_df = store.tokens_at(spark.createDataFrame(lookup_rows, "position int"))
    assert collect_sorted_rows(result_df) == [
        (position, all_tokens[position]) for position in valid_positions
    ]
    store.tokens_at(spark.range(3).toDF("position")).explain("formatted")
    assert re.search(r"PushedFilters.*EqualTo\(shard,0\)", capsys.readouterr().out)

    with pytest.raises(AnalysisException, match="exists"):
        write_token_store(documents(spark, []), path, tokenizer, end_id=2)


def test_plan_summarizes_stored_documents(
    spark, tmp_path, mixed_rows, empty_corpus, word_ids
):
    rows = list(dict(mixed_rows).items())
    expected = [
        (*id_and_start, len(ids), checksum(ids))
        for *id_and_start, ids in compute_expected_layout(rows, word_ids)
    ]
    assert_same_rows(
        plans.token_store(spark, write_documents(tmp_path, rows)), expected
    )
    assert plans.token_store(spark, empty_corpus).collect() == []
