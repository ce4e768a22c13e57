"""Test the vector index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from examlake.llm import plans
from examlake.llm.dimension_scan import VectorBlock, QueryBatch, prune_candidates
from examlake.llm.neighbours import build_index
from tests.llm.corpus import run_sql_definition, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_export_path


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def test_recall_is_at_least_90_percent_and_scores_are_exact(spark):
    data_dir = get_sample_export_path("sf0.1")
    brute_force = run_sql_definition("exact_neighbours", data_dir, "embeddings")
    exact_scores = {
        (query_id, neighbour_id): score
        for query_id, neighbour_id, score in collect_sorted_rows(brute_force)
    }
    result_df = plans.nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = collect_sorted_rows(result_df)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert [rank for _, rank, _, _ in actual] == [*range(1, 11)] * (
        len(exact_scores) // 10
    )
    hits = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in actual
        if (query_id, neighbour_id) in exact_scores
    }
    assert len(hits) >= 0.9 * len(exact_scores)
    assert hits == pytest.approx({pair: exact_scores[pair] for pair in hits}, rel=1e-12)


class ReadCountingColumns(np.ndarray):
    """Array that records how many rows the last ``take`` call read."""

    def take(self, indices, axis):
        self.rows_read = len(indices)
        return np.asarray(self).take(indices, axis)


def test_distant_candidates_are_pruned_after_few_dimensions():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1000, 128)) * np.repeat([0.3, 1], [10, 990])[:, None]
    columns = [part.view(ReadCountingColumns) for part in np.hsplit(vectors, 8)]
    origin = np.zeros((1, 128))
    block = VectorBlock(np.arange(1000), columns, vectors)
    query = (np.array([-1]), origin, origin)
    rows_read = {}
    for epsilon in (2.1, math.inf):
        _, candidate_indices = prune_candidates(
            block, QueryBatch(*query, np.array([4.5])), 10, epsilon
        )
        assert candidate_indices.tolist() == [*range(10)]
        rows_read[epsilon] = columns[1].rows_read
    assert rows_read[2.1] < 50 and rows_read[math.inf] > 300


def test_skips_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        *[(3, [1.0, -2.0])] * 2,
        (-1, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=100)]
    )
    result_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id IN (0, 3) OR vec_id >= 100"), probes=1
    )
    assert collect_sorted_rows(result_df) == [
        *[(0, 1, -1, 0.0), (0, 2, 3, 2.0), (0, 3, 3, 2.0), (0, 4, 7, 2.0)],
        *[(3, 1, -1, 2.0), (3, 2, 0, 2.0), (3, 3, 7, 4.0)],
    ]


def test_large_cluster_of_identical_vectors_is_sharded_and_fully_searched(spark):
    vectors = np.random.default_rng(1).standard_normal((1200, 400))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df)
    assert index.size == 1200 and max(index.shards) >= 3
    result_df = index.search(embeddings_df.filter("vec_id = 6"), k=3, probes=2)
    assert_same_rows(result_df, [(6, 1, 0, 0.0), (6, 2, 3, 0.0), (6, 3, 9, 0.0)])


@pytest.mark.parametrize(("kind", "step"), [("float", 2.0**125), ("double", 2.0**-40)])
def test_distances_are_exact_at_floating_point_limits(spark, kind, step):
    collinear_rows = [(n, [1 + n * step] * 36) for n in range(1, 8)]
    embeddings_df = spark.createDataFrame(
        collinear_rows, f"vec_id int, embedding array<{kind}>"
    )
    result_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id = 6"), k=3, probes=3
    )
    assert collect_sorted_rows(result_df) == [
        (6, 1, 5, 6 * step),
        (6, 2, 7, 6 * step),
        (6, 3, 4, 12 * step),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert build_index(embeddings_df).search(embeddings_df).collect() == []
