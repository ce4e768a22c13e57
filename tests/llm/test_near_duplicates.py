"""Test ProbMinHash and near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from examlake.llm import near_duplicates, plans, prob_minhash
from examlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def weights_of(text: str | None) -> dict:
    words = (text or "").lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard_similarity(left: dict, right: dict) -> float:
    x, y = (
        np.array([weights.get(key, 0) for key in left | right])
        for weights in (left, right)
    )
    pair_counts = Counter((left[key], right[key]) for key in left.keys() & right.keys())
    return sum(
        n / np.maximum(x / x_i, y / y_i).sum() for (x_i, y_i), n in pair_counts.items()
    )


def compute_expected_duplicate_groups(rows) -> list[tuple]:
    weights, labels = [weights_of(text) for _, text in rows], list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(weights), 2):
        if labels[i] != labels[j] and not left.keys().isdisjoint(right.keys()):
            if probability_jaccard_similarity(left, right) >= 0.8 - 1e-9:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    members = [
        [rows[idx][0] for idx in range(len(rows)) if labels[idx] == label]
        for label in labels
    ]
    return [
        (doc_id, min((n for n in ids if n is not None), default=None), len(ids))
        for (doc_id, _), ids in zip(rows, members)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"changed{seed}"
    return " ".join(words)


@given(
    st.lists(st.lists(st.sampled_from("aab"), max_size=30).map(" ".join), min_size=1)
)
@example([apply_random_edits(generate_text(0, 30), 2, seed // 2) for seed in range(24)])
def test_similarities_and_upper_bounds_match_reference(texts):
    shingles = prob_minhash.weighted_shingles(pa.array(texts), 5)
    weights = weights_of(texts[0])
    (bounds,) = prob_minhash.similarity_upper_bounds(shingles, np.array([0]))
    for i, (other_weights, bound) in enumerate(zip(map(weights_of, texts), bounds)):
        exact = probability_jaccard_similarity(weights, other_weights)
        assert prob_minhash.probability_jaccard(shingles, 0, i) == pytest.approx(exact)
        has_repeats = max(*weights.values(), *other_weights.values()) > 1
        assert bound > exact - 1e-9 if has_repeats else bound == pytest.approx(exact)


def test_signature_match_rate_approximates_weighted_similarity():
    text = generate_text(1, 300)
    repeated_phrase = "over and over and again "
    pairs = [
        (text, apply_random_edits(text, 5, 0)),
        (text, generate_text(2, 300)),
        (
            f"{repeated_phrase * 500} {generate_text(3, 12)}",
            f"{repeated_phrase * 2} {generate_text(3, 12)}",
        ),
        ("one two three four five six", "ONE two  three\nfour five"),
    ]
    texts = pa.array([text for pair in pairs for text in pair])
    signatures = prob_minhash.compute_signatures(
        prob_minhash.weighted_shingles(texts, 5), 8192
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    expected = [
        probability_jaccard_similarity(*map(weights_of, pair)) for pair in pairs
    ]
    assert match_rates.tolist() == pytest.approx(expected, abs=0.02)
    single_signature = prob_minhash.compute_signatures(
        prob_minhash.weighted_shingles(texts[4:5], 5), 8192
    )
    assert (single_signature == signatures[4]).all()


def test_plan_matches_brute_force_duplicate_groups(spark, mixed_corpus, mixed_rows):
    expected = [row[:2] for row in compute_expected_duplicate_groups(mixed_rows)]
    assert_same_rows(plans.near_duplicate_classes(spark, mixed_corpus), expected)


def test_finds_all_duplicates_in_large_buckets_spanning_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_CHUNK_BYTES", 20_000)
    text = generate_text(4, 200)
    short_text = generate_text(5, 44)
    words = generate_text(6, 400).split()
    variants = [apply_random_edits(text, 1 + seed % 7, seed) for seed in range(120)]
    sliding_windows = [
        " ".join(words[start : start + 200]) for start in range(0, 200, 12)
    ]
    # The second and third texts share 40 of 50 and 40 of 51 shingles with the first.
    borderline = [
        short_text,
        f"{short_text} {generate_text(7, 10)}",
        f"{generate_text(8, 11)} {short_text}",
    ]
    texts = [*variants, *sliding_windows, *borderline, *[text] * 60]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = compute_expected_duplicate_groups(rows)
    assert {1, 2, len(sliding_windows)} < {size for *_, size in expected}
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, apply_random_edits(EDGE_CASE_ROWS[12][1], 20, 0)),
        (None, "X"),
        *[(None, "no id")] * 2,
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    canonical_rows = {
        row
        for row, (doc_id, min_id, _) in zip(
            rows, compute_expected_duplicate_groups(rows)
        )
        if doc_id == min_id
    }
    assert_same_rows(
        deduplicated_df,
        {row for row in collect_sorted_rows(docs_df) if row[:2] in canonical_rows},
    )


def test_empty_corpus_returns_no_duplicate_groups(spark, empty_corpus):
    assert plans.near_duplicate_classes(spark, empty_corpus).collect() == []
