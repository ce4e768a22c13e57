"""Approximate Euclidean nearest-neighbour search using an inverted file (IVF) of rotated vectors.

Each vector is assigned to the inverted list of its nearest centroid. Lists are sharded into blocks
of bounded size, so many identical vectors are still spread across tasks. Queries are routed in
batches to the lists they probe, where ``dimension_scan`` computes the distances. Each query probes
its nearest few lists first, then uses the k-th best distance as the search radius for the rest.

Input rows have a ``vec_id`` and an ``embedding``. Rows with a null id are ignored, as are vectors
that are null, all zero, or contain a null or non-finite component.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    nvl,
    row_number,
    when,
    xxhash64,
)

from examlake.llm.batches import Batches, iter_rows
from examlake.llm.dimension_scan import VectorBlock, QueryBatch, nearest_in_block
from examlake.operators.joins import skew_join
from examlake.shipping import ship_library
from examlake.sources.scratch import materialize, staged

# These limits bound the size of the rotation matrix and the centroids, which are broadcast.
MAX_DIMENSIONS = 4096
MAX_LISTS = 2048
# Approximate maximum number of values per block, and the width of each column group in a block.
VALUES_PER_BLOCK = 2**16
COLUMNS_PER_TEST = 16
# Maximum number of vectors compared with the centroids, or sent to a block, at a time.
_ROWS_PER_CHUNK = 1024


class Quantizer(NamedTuple):
    """A random rotation matrix and the centroids of the inverted lists."""

    rotation: np.ndarray
    centroids: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate the vectors, preserving their dtype."""
        limit = np.finfo(vectors.dtype).max
        return np.clip(vectors @ self.rotation, -limit, limit).astype(vectors.dtype)

    def remoteness(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance to each centroid, minus its own squared norm."""
        return np.square(self.centroids).sum(axis=1) - 2 * vectors @ self.centroids.T

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector."""
        chunks = np.array_split(vectors, len(vectors) // _ROWS_PER_CHUNK + 1)
        return np.concatenate(
            [self.remoteness(chunk).argmin(axis=1) for chunk in chunks]
        )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(np.result_type(values, np.float32)).reshape(-1, dimensions)


def _deserialize_matrix(buffer: bytes, n_rows: int, n_cols: int) -> np.ndarray:
    """Deserialize a matrix, inferring float32 or float64 from the buffer size."""
    return np.frombuffer(buffer, f"f{len(buffer) // (n_rows * n_cols)}").reshape(
        n_rows, n_cols
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_nonzero = exists("embedding", lambda x: x != 0)
    non_null_df = df.select(col("vec_id").cast("long"), "embedding").dropna()
    return non_null_df.filter(is_finite & is_nonzero)


def _sample_by_hash(df: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows deterministically, by the hash of their id."""
    id_hash = xxhash64("vec_id")
    fraction = min(1.0, 2 * sample_size / max(total_rows, 1))
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(sample_size)
    )


def _fit_quantizer(sample: np.ndarray, n_lists: int, seed: int) -> Quantizer:
    """Run ten iterations of k-means, initialized with distinct vectors from the sample."""
    rng = np.random.default_rng(seed)
    dimensions = sample.shape[1]
    distinct = np.unique(sample, axis=0) if len(sample) else np.zeros((1, dimensions))
    rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
    quantizer = Quantizer(rotation, rng.permutation(distinct)[:n_lists].copy())
    for _ in range(10):
        assignments = quantizer.nearest_lists(sample)
        sums = np.zeros_like(quantizer.centroids)
        np.add.at(sums, assignments, sample)
        sizes = np.bincount(assignments, minlength=len(sums))[:, None]
        np.divide(sums, sizes, out=quantizer.centroids, where=sizes > 0)
    return quantizer


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list"
    ).filter(col("rank") <= k)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index over the valid vectors of a table. Create one with ``build_index``.

    Attributes:
        vectors: The indexed rows.
        size: The number of indexed rows.
        blocks: The stored vectors, keyed by ``list`` and ``shard``.
        shards: The number of shards in each list.
    """

    vectors: DataFrame
    size: int
    quantizer: Broadcast[Quantizer]
    blocks: DataFrame
    shards: list[int]

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        epsilon: float = 2.1,
    ) -> DataFrame:
        """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact double-precision distance between the original vectors, and ties are
        broken by the smaller id. Rows with the query's own id are excluded, and other duplicate
        rows count as separate candidates. If there are fewer than k candidates, all are returned.
        Queries whose dimension differs from the index return no rows. If several queries share an
        id, the lexicographically smallest vector is used.

        Args:
            probes: The number of lists to probe per query. Defaults to ``probes_for_recall``.
            epsilon: The safety margin for early pruning. Higher values prune fewer candidates.
        """
        probes = probes or self.probes_for_recall(k)
        queries = self._queries(queries)
        initial_probes = math.ceil(probes / 8)
        first_pass = materialize(
            _rank_top_k(self._scan(queries, k, epsilon, 0, lit(initial_probes)), k)
        )
        radii = first_pass.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), "score"
        )
        bounded = skew_join(queries, radii, ["vec_id"]).withColumn(
            "radius", nvl("score", "radius")
        )
        # Queries with fewer than k candidates after the first pass probe all remaining lists.
        stop = when(col("score").isNull(), len(self.shards)).otherwise(probes)
        second_pass = self._scan(bounded, k, epsilon, initial_probes, stop)
        return _rank_top_k(first_pass.drop("rank").unionByName(second_pass), k).drop(
            "list"
        )

    def exact_search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Like ``search``, but scan all lists without pruning and add each neighbour's ``list``."""
        n_lists = lit(len(self.shards))
        return _rank_top_k(
            self._scan(self._queries(queries), k, math.inf, 0, n_lists), k
        )

    def probes_for_recall(
        self, k: int = 10, recall: float = 0.98, trials: int = 100
    ) -> int:
        """Estimate the minimum number of probes needed to reach the target ``recall``.

        The ground truth is an exact search with at most ``trials`` indexed vectors as queries.
        """
        quantizer = self.quantizer.value
        with staged(
            self._queries(_sample_by_hash(self.vectors, self.size, trials))
        ) as sample:
            ground_truth = self.exact_search(sample, k).toArrow()
            queries = sample.toArrow().sort_by("vec_id")
        if not len(ground_truth):
            return len(self.shards)
        centroid_scores = quantizer.remoteness(
            _to_matrix(queries["embedding"], len(quantizer.rotation))
        )
        scores = centroid_scores[
            np.searchsorted(queries["vec_id"], ground_truth["query_id"])
        ]
        probes_needed = (
            scores
            <= scores[np.arange(len(scores)), ground_truth["list"].to_numpy(), None]
        ).sum(axis=1)
        return int(np.quantile(probes_needed, recall, method="higher"))

    def _queries(self, df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(df).filter(
            F.size("embedding") == len(self.quantizer.value.rotation)
        )
        deduplicated_df = valid_df.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        return deduplicated_df.withColumn("radius", lit(math.inf))

    def _scan(
        self, queries: DataFrame, k: int, epsilon: float, start: int, stop: Column
    ) -> DataFrame:
        """Return up to k neighbours per query and block, probing the lists ranked [start, stop)."""
        quantizer, shards = self.quantizer, self.shards
        query_batches = queries.select(
            "vec_id", "embedding", "radius", stop.alias("stop")
        ).mapInArrow(
            lambda batches: _route_queries(quantizer.value, shards, start, batches),
            "list long, shard long, query_ids binary, queries binary, radii binary",
        )
        return skew_join(
            query_batches, self.blocks, ["list", "shard"], "inner"
        ).mapInArrow(
            lambda batches: _scan_blocks(quantizer.value, k, epsilon, batches),
            "query_id long, vec_id long, score double, list long",
        )


def _route_queries(
    quantizer: Quantizer, shards: list[int], start: int, batches: Batches
) -> Batches:
    """Serialize the queries that probe each list and emit one copy per shard of that list."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_ROWS_PER_CHUNK):
            vectors = _to_matrix(chunk["embedding"], len(quantizer.rotation))
            list_ranks = quantizer.remoteness(vectors).argsort(kind="stable").argsort()
            probe_mask = (list_ranks >= start) & (
                list_ranks < chunk["stop"].to_numpy()[:, None]
            )
            for list_id in np.flatnonzero(probe_mask.any(axis=0)):
                query_mask = probe_mask[:, list_id]
                payload = {
                    "query_ids": [chunk["vec_id"].to_numpy()[query_mask].tobytes()],
                    "queries": [vectors[query_mask].tobytes()],
                    "radii": [chunk["radius"].to_numpy()[query_mask].tobytes()],
                }
                for shard in range(shards[list_id]):
                    yield pa.record_batch(
                        {"list": [list_id], "shard": [shard], **payload}
                    )


def _scan_blocks(
    quantizer: Quantizer, k: int, epsilon: float, batches: Batches
) -> Batches:
    """Search each block for the nearest neighbours of the query batch joined to it."""
    dimensions = len(quantizer.rotation)
    for row in iter_rows(batches):
        ids, query_ids = (
            np.frombuffer(row[name], np.int64) for name in ("ids", "query_ids")
        )
        vectors = _deserialize_matrix(row["vectors"], len(ids), dimensions)
        column_groups = (
            np.frombuffer(group, vectors.dtype).reshape(len(ids), -1)
            for group in row["columns"]
        )
        block = VectorBlock(
            ids, [group.astype(float) for group in column_groups], vectors.astype(float)
        )
        query_vectors = _deserialize_matrix(row["queries"], len(query_ids), dimensions)
        rotated = quantizer.rotate(query_vectors)
        radii = np.frombuffer(row["radii"])
        queries = QueryBatch(
            query_ids, rotated.astype(float), query_vectors.astype(float), radii
        )
        neighbours = nearest_in_block(block, queries, k, epsilon)
        list_ids = np.full(len(neighbours[0]), row["list"])
        yield pa.record_batch(
            [*neighbours, list_ids], names=["query_id", "vec_id", "score", "list"]
        )


def _pack_blocks(quantizer: Quantizer, batches: Batches) -> Batches:
    """Serialize each run of consecutive rows with the same list and shard into one block."""
    for batch in batches:
        block_keys = np.column_stack([batch["list"], batch["shard"]])
        starts = np.flatnonzero(np.diff(block_keys, axis=0, prepend=-1).any(axis=1))
        for rows in (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        ):
            vectors = _to_matrix(rows["embedding"], len(quantizer.rotation))
            split_points = range(COLUMNS_PER_TEST, vectors.shape[1], COLUMNS_PER_TEST)
            column_groups = np.hsplit(quantizer.rotate(vectors), split_points)
            block = {
                "list": rows["list"][:1],
                "shard": rows["shard"][:1],
                "ids": [rows["vec_id"].to_numpy().tobytes()],
                "columns": [[group.tobytes() for group in column_groups]],
                "vectors": [vectors.tobytes()],
            }
            yield pa.record_batch(block)


def build_index(df: DataFrame, sample_size: int = 32_768, seed: int = 0) -> VectorIndex:
    """Build an index over the n valid vectors, using about sqrt(n) inverted lists.

    If the vectors differ in dimension, only those with the most common dimension are indexed. An
    empty table produces an index that returns no results.

    Args:
        sample_size: The maximum number of rows collected to the driver to fit the centroids.
    """
    ship_library(df.sparkSession)
    dimension_counts = (
        _filter_valid_vectors(df).groupBy(F.size("embedding").alias("length")).count()
    )
    dimensions, size = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} dimensions")
    vectors = _filter_valid_vectors(df).filter(F.size("embedding") == dimensions)
    sample = _to_matrix(
        _sample_by_hash(vectors, size, sample_size).toArrow()["embedding"], dimensions
    )
    fitted = _fit_quantizer(
        sample.astype(float), min(math.isqrt(size) + 1, MAX_LISTS), seed
    )
    quantizer = df.sparkSession.sparkContext.broadcast(fitted)

    @arrow_udf("long")
    def nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            quantizer.value.nearest_lists(_to_matrix(embeddings, dimensions))
        )

    salt = xxhash64(monotonically_increasing_id())
    with staged(
        vectors.withColumns({"list": nearest_list("embedding"), "lot": salt})
    ) as assigned:
        list_sizes = dict(assigned.groupBy("list").count().collect())
        list_ids = range(len(fitted.centroids))
        # Split skewed lists into blocks comparable in size to the other lists, to balance tasks.
        rows_per_block = min(
            VALUES_PER_BLOCK / dimensions, 2 * size / len(list_ids) + 1
        )
        shards = [
            math.ceil(list_sizes.get(list_id, 0) / rows_per_block)
            for list_id in list_ids
        ]
        shard = expr(f"pmod(lot, array({', '.join(map(str, shards))})[list])")
        blocks = (
            assigned.withColumn("shard", shard)
            .hint("rebalance", "list", "shard")
            .sortWithinPartitions("list", "shard")
            .mapInArrow(
                lambda batches: _pack_blocks(quantizer.value, batches),
                "list long, shard long, ids binary, columns array<binary>, vectors binary",
            )
        )
        return VectorIndex(vectors, size, quantizer, materialize(blocks), shards)
