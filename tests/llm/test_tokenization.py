"""Test that text splitting and word caching produce the same ids as the tokenizer library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from examlake.llm import plans, tokenization, word_memo
from examlake.llm.batches import balanced_slices
from examlake.llm.token_counts import count_tokens
from examlake.llm.tokenization import JsonTokenizer, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    split_token_ids_by_text,
    documents,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def tokenizer(request):
    return load_tokenizer(request.param)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(edge_case_text_strategy, min_size=1, max_size=4),
    length=st.integers(1, 6),
)
@example(texts=EDGE_CASE_TEXTS[1:], length=50)
def test_cached_and_split_encoding_match_full_text_encoding(tokenizer, texts, length):
    expected = tokenizer.encode(texts)
    assert (
        split_token_ids_by_text(tokenizer.encode_all(pa.array(["skipped", *texts])[1:]))
        == expected
    )
    for text, ids in zip(texts, expected):
        assert [
            token_id
            for part in tokenizer.encode(tokenizer.split(text, length))
            for token_id in part
        ] == ids


def test_long_texts_are_split(tokenizer):
    assert max(map(len, tokenizer.split(EDGE_CASE_TEXTS[-1], 100))) < 130


def make_code_point_memo(num_slots: int) -> tuple[word_memo.WordCache, list[str]]:
    """Return a cache that encodes words as their non-space code points, and a log of its misses."""
    cache_misses = []

    def encode_code_points(words):
        cache_misses.extend(words)
        return [list(map(ord, word.replace(" ", ""))) for word in words]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_memo, "SLOTS", num_slots)
        return word_memo.WordCache(encode_code_points, by_word=True), cache_misses


def test_words_are_encoded_once_unless_too_large_to_cache():
    cache, cache_misses = make_code_point_memo(1024)
    for _ in range(2):
        cache.encode(pa.array([" one three one ninelongs ninelongs"]))
    assert cache_misses == [" one", " three", " ninelongs", " ninelongs"]


def test_full_cache_admits_new_words_and_retains_recently_used_words():
    cache, cache_misses = make_code_point_memo(4)
    for word in ("", " a", " b", " c", " d", " e", " neu", " neu", " a"):
        cache.encode(pa.array([f" the{word}"]))
    assert cache_misses == [" the", " a", " b", " c", " d", " e", " neu", " a"]


@given(st.lists(st.lists(st.text("ab \0🙂", max_size=40), max_size=5), max_size=8))
@example(
    [
        ["a"],
        ["a\0"],
        ["a"],
        [" " * 31 + "a"],
        [" " * 31 + "b"],
        [" " * 30 + "a"] * 2,
        [" "],
    ]
)
def test_cache_returns_correct_ids_on_hash_collisions(batches):
    cache, _ = make_code_point_memo(4)
    for texts in batches:
        expected = [list(map(ord, text.replace(" ", ""))) for text in texts]
        assert (
            split_token_ids_by_text(cache.encode(pa.array(texts, pa.string())))[
                : len(texts)
            ]
            == expected
        )


def test_tokenizer_with_prepend_normalizer_does_not_split_texts():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    config["normalizer"] = {"type": "Prepend", "prepend": "^"}
    prepend_tokenizer = JsonTokenizer(json.dumps(config).encode())
    text = "one two three"
    assert prepend_tokenizer.split(text, 1) == [text]
    assert split_token_ids_by_text(
        prepend_tokenizer.encode_all(pa.array([text]))
    ) == prepend_tokenizer.encode([text])


def test_rejects_unsupported_and_oversized_vocabularies(monkeypatch):
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer("README.md")
    monkeypatch.setattr(tokenization, "MAX_VOCABULARY_BYTES", 1000)
    with pytest.raises(ValueError, match="larger"):
        load_tokenizer(plans.WORD_VOCABULARY)


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_slices_cover_all_items_within_budget(sizes, budget):
    slices = balanced_slices(np.array(sizes, np.int64), budget)
    assert [size for batch_slice in slices for size in sizes[batch_slice]] == sizes
    assert all(
        sum([size for size in sizes[batch_slice] if size][:-1]) <= budget
        for batch_slice in slices
    )


def test_token_counts_match_sentencepiece(
    spark, mixed_corpus, mixed_rows, empty_corpus, piece_library
):
    texts = [(doc_id, text or "") for doc_id, text in mixed_rows]
    counts = [
        (doc_id, len(text.encode()), len(piece_library.encode(text)))
        for doc_id, text in texts
    ]
    assert_same_rows(
        plans.token_counts(spark, mixed_corpus),
        [(*row, row[2] > 4096) for row in counts],
    )
    assert plans.token_counts(spark, empty_corpus).collect() == []


def test_token_counts_are_independent_of_batch_size_and_extra_columns(spark, word_ids):
    tokenizer = load_tokenizer(plans.WORD_VOCABULARY)
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS), tokenizer, batch_bytes=64, part_chars=8
    )
    assert_same_rows(
        counts_df.drop("n_bytes"),
        [(doc_id, len(word_ids(text))) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_invalid_bytes_count_as_replacement_characters(spark, piece_library):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    counts_df = count_tokens(docs_df, load_tokenizer(plans.PIECE_VOCABULARY))
    assert_same_rows(counts_df, [(1, 3, len(piece_library.encode("a\ufffdb")))])
