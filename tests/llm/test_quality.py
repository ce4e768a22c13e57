"""Test document counts against the SQL definition, and quality thresholds by language and source."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from examlake.llm import plans, quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql_definition,
    write_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_export_path

_EIGHT_WORDS = "a b c d e f g h"
REPETITION_ROWS = [
    (1, f"{_EIGHT_WORDS} x {_EIGHT_WORDS}"),
    (2, f"{_EIGHT_WORDS} i y\n{_EIGHT_WORDS} i z {_EIGHT_WORDS[2:]} i"),
    (3, "la " * 8),
    (4, "la " * 9),
    (5, "same\nsame\n \n \nsame\r\nother"),
    (6, "the same nine words come again and again here\n" * 3000),
    (7, f"{_EIGHT_WORDS} i {generate_text(2, 42)} {_EIGHT_WORDS} i"),
    (8, f"{_EIGHT_WORDS} i {generate_text(2, 41)} {_EIGHT_WORDS} i"),
    (9, generate_text(3, 19)),
    (10, generate_text(3, 20)),
]


def test_counts_match_sql_definition(spark, tmp_path, mixed_rows):
    data_dir = write_documents(tmp_path, [*mixed_rows, *REPETITION_ROWS])
    actual = plans.quality_verdicts(spark, data_dir).toArrow()
    expected = run_sql_definition("document_counts", data_dir, "documents")
    assert actual.schema.types[:7] == expected.schema.types
    assert_same_rows(actual.select(expected.column_names), expected)
    assert (True, True) not in collect_sorted_rows(
        actual.select(["base_failed", "kept"])
    )


def test_empty_corpus_and_blank_documents_return_no_rows(spark, empty_corpus):
    assert plans.quality_verdicts(spark, empty_corpus).collect() == []
    assert (
        quality.filter_by_quality(documents(spark, EDGE_CASE_ROWS[:4])).collect() == []
    )


def generate_long_word_text(seed: int) -> str:
    return generate_text(seed, 80, syllables=(5, 6))


def generate_table_text(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "| ")


@pytest.fixture(scope="module")
def varied(spark):
    """Return three document groups with distinct metric distributions. Negative ids are outliers."""
    rows = [(n, generate_text(n, 80), "en", "news") for n in range(120)]
    rows += [(200 + n, generate_table_text(n), "en", "tables") for n in range(50)]
    rows += [(300 + n, generate_long_word_text(n), None, None) for n in range(50)]
    rows += [
        (-1, generate_long_word_text(99), "en", "news"),
        (-2, generate_table_text(99), "en", "news"),
    ]
    rows += [
        (-3, generate_text(999, 80), None, None),
        (-4, None, "en", "news"),
        rows[0],
    ]
    # These groups are too small to get their own thresholds.
    rows += [
        (400, generate_long_word_text(98), None, "rare"),
        (-5, generate_long_word_text(97), "en", "rare"),
    ]
    rows += [
        (401, generate_text(998, 80), "xx", "rare"),
        (-6, generate_text(997, 80).upper(), "xx", "rare"),
    ]
    return documents(spark, rows)


def test_outliers_are_detected_per_group(varied):
    rejected_df = quality.assess_quality(varied).where("NOT kept AND NOT base_failed")
    assert dict(collect_sorted_rows(rejected_df.select("doc_id", "outliers"))) == {
        -1: ["word_length"],
        -2: ["symbols"],
        -3: ["word_length"],
        -5: ["word_length"],
        -6: ["capitals"],
    }


def test_filter_preserves_rows_and_avoids_python_udfs(varied, capsys):
    filtered_df = quality.filter_by_quality(varied.repartition(2))
    assert filtered_df.columns == varied.columns
    assert_same_rows(filtered_df, varied.where("doc_id >= 0"))
    filtered_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "Python" not in plan and plan.count(r", \S+, 0)") == 1


def test_sketches_merge_exactly_and_estimate_quartiles_within_one_percent(varied):
    metrics_df = quality.compute_metrics(varied)
    partial_sketches = [
        quality.build_sketch(metrics_df.where(f"pmod(doc_id, 2) = {parity}"))
        for parity in (0, 1)
    ]
    merged_sketch = quality.merge_sketches(*partial_sketches)
    assert_same_rows(merged_sketch, quality.build_sketch(metrics_df))

    word_lengths_df = metrics_df.where("source = 'news' AND n_words > 0").selectExpr(
        "word_chars / n_words"
    )
    exact_quartiles = np.quantile(
        collect_sorted_rows(word_lengths_df), [0.25, 0.75], method="inverted_cdf"
    )
    fences = (
        quality.thresholds(merged_sketch, reach=0)
        .where("source = 'news'")
        .first()
        .fences
    )
    assert list(fences.word_length) == pytest.approx(exact_quartiles, rel=0.01)


def test_quality_results_agree_with_held_out_labels(spark):
    data_dir = get_sample_export_path("sf0.01")
    results = plans.quality_verdicts(spark, data_dir).where("NOT base_failed").toArrow()
    labeled_pdf = results.to_pandas().merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    retention_rate = labeled_pdf.groupby("quality").kept.mean()
    assert retention_rate[1] >= 0.99 and retention_rate[0] <= 0.1
