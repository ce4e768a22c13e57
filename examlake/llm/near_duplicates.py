"""Clusters exact and near-duplicate documents.

1. Identical texts are deduplicated into one node, so exact copies add no comparison work.
2. Nodes whose ProbMinHash signatures match in a band share an LSH bucket. The lowest node in a
   bucket is its *pivot*, and the members of all buckets with that pivot form its *neighbourhood*.
3. Every node is verified against its pivots. This is linear and connects most near-duplicates.
4. If a neighbourhood still spans several connected components, the nodes outside the largest one
   are verified against all others. Comparisons run in tiles of bounded size, so no bucket is
   truncated, no task holds an entire bucket, and tasks emit only edges that merge two components.

The resulting classes are the same as those from verifying all pairs in every bucket.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from examlake.llm import prob_minhash
from examlake.llm.batches import ROW_BYTES, Batches, map_text_batches
from examlake.llm.expressions import fingerprint, text_or_empty
from examlake.operators.components import connected_components
from examlake.operators.joins import skew_join, bloom_filter, bloom_filter_complement
from examlake.sources.scratch import materialize, staged

# Floating-point error must not reject a pair whose similarity is exactly the threshold.
_TOLERANCE = 1e-9
# A tile holds two chunks of text, each within these size limits. Where the limits allow, texts are
# split into DEFAULT_CHUNKS chunks: enough to balance tasks without replicating each text too often.
MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 2**18, 2**22
DEFAULT_CHUNKS = 8


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: The minimum probability Jaccard similarity for two texts to be linked.
        shingle_words: The number of words in a shingle.
        bands: The number of LSH bands. Texts with similarity s are compared with probability
            1 - (1 - s ** band_rows) ** bands. By default: 99.7% at 0.8, 99.996% at 0.85, 12% at 0.5.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 8


def _compute_lsh_buckets(matching: MatchConfig, batches: Batches) -> Batches:
    for batch in batches:
        shingles = prob_minhash.weighted_shingles(batch["text"], matching.shingle_words)
        signatures = prob_minhash.compute_signatures(
            shingles, matching.bands * matching.band_rows
        )
        keys = prob_minhash.band_keys(signatures, matching.bands)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * matching.bands, keys.ravel()
        )
        yield batch.drop_columns("text").append_column("buckets", buckets)


def _build_nodes(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per distinct text with its buckets, lowest ``doc_id`` and ``copies`` count."""
    fingerprinted = docs.select(
        col("doc_id").cast("long"),
        fingerprint(text_or_empty()).alias("fingerprint"),
        (octet_length(text_or_empty()).cast("long") + ROW_BYTES).alias("size"),
        "text",
    )
    schema = "doc_id long, fingerprint binary, size long, buckets array<long>"
    return (
        map_text_batches(fingerprinted, partial(_compute_lsh_buckets, matching), schema)
        .groupBy("fingerprint", "size", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``node`` in its buckets (itself included) and the node size."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    with staged(buckets.filter(col("n") > 1).drop("n")) as shared_buckets:
        joined = skew_join(members, shared_buckets, ["bucket"], "inner")
        return materialize(joined.select("pivot", "node", "size").distinct())


def _find_tile_edges(matching: MatchConfig, tile: pa.Table) -> pa.Table:
    """Compare each probe text with the whole tile, skipping pairs that are already connected."""
    shingles = prob_minhash.weighted_shingles(
        tile["text"].combine_chunks(), matching.shingle_words
    )
    component = tile["component"].to_numpy().copy()
    threshold = matching.threshold - _TOLERANCE
    probes = np.flatnonzero(tile["probes"].to_numpy())
    edges = []
    for probe, bounds in zip(
        probes, prob_minhash.similarity_upper_bounds(shingles, probes)
    ):
        for other in np.flatnonzero(
            (bounds >= threshold) & (component != component[probe])
        ):
            is_disconnected = component[other] != component[probe]
            if (
                is_disconnected
                and prob_minhash.probability_jaccard(shingles, probe, other)
                >= threshold
            ):
                edges.append((component[probe], component[other]))
                component[component == component[other]] = component[probe]
    src, other = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"one": src, "other": other})


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return edges connecting similar members of a neighbourhood, unless both are ``settled``.

    Members are hash-partitioned into chunks, with the unsettled (probe) chunks numbered first. Each
    tile pairs one probe chunk with one higher-numbered chunk.
    """
    settled, chunk = col("settled"), col("chunk")

    def count_chunks(condition: Column) -> Column:
        total_bytes = F.sum(when(condition, col("size")))
        target_chunks = least(total_bytes / MIN_CHUNK_BYTES, lit(DEFAULT_CHUNKS))
        return when(
            total_bytes > 0,
            ceil(greatest(target_chunks, total_bytes / MAX_CHUNK_BYTES)),
        )

    chunk_counts = members.groupBy("pivot").agg(
        count_chunks(~settled).alias("probing"), count_chunks(settled).alias("passive")
    )
    n_probe = col("probing")
    n_settled = col("passive")
    node_hash = xxhash64("node")
    chunk_id = when(settled, n_probe + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_probe)
    )
    paired_chunks = sequence(
        lit(0), when(settled, n_probe).otherwise(n_probe + n_settled) - 1
    )
    chunked = skew_join(members, chunk_counts.dropna(), ["pivot"], "inner").withColumn(
        "chunk", chunk_id
    )
    tiles = (
        skew_join(chunked, bloom_filter(texts, chunked, ["node"]), ["node"], "inner")
        .withColumn("partner", explode(array_remove(paired_chunks, chunk)))
        .select(
            "pivot",
            least(chunk, "partner").alias("first"),
            greatest(chunk, "partner").alias("second"),
            (chunk < col("partner")).alias("probes"),
            "component",
            "text",
        )
    )
    return tiles.groupBy("pivot", "first", "second").applyInArrow(
        lambda tile: _find_tile_edges(matching, tile), "one long, other long"
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(df, components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))


def _find_components(
    neighbourhoods: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    is_non_pivot = col("node") != col("pivot")
    initial_members = neighbourhoods.withColumns(
        {"component": col("node"), "settled": is_non_pivot}
    )
    with staged(_find_verified_edges(initial_members, texts, matching)) as edges:
        initial_components = connected_components(edges, "one", "other")

    with staged(
        _with_components(neighbourhoods.filter(is_non_pivot), initial_components)
    ) as non_pivots:
        sizes = non_pivots.groupBy("pivot", "component").count()
        largest = sizes.groupBy("pivot").agg(
            F.max(struct("count", "component")).alias("largest")
        )
        members = skew_join(non_pivots, largest, ["pivot"], "inner").withColumn(
            "settled", col("component") == col("largest.component")
        )
        known_edges = initial_components.select(
            col("node").alias("one"), col("component").alias("other")
        )
        with staged(_find_verified_edges(members, texts, matching)) as edges:
            return connected_components(edges.union(known_edges), "one", "other")


def _find_duplicate_texts(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the ``fingerprint`` and class metadata of each text in a class with multiple rows."""
    with staged(_build_nodes(docs, matching)) as nodes:
        neighbourhoods = _build_neighbourhoods(nodes)
        candidate_nodes = nodes.select("fingerprint", "node").join(
            neighbourhoods, "node", "left_semi"
        )
        fingerprinted = docs.select(
            fingerprint(text_or_empty()).alias("fingerprint"),
            make_valid_utf8(text_or_empty()).alias("text"),
        )
        candidates = bloom_filter(
            fingerprinted, candidate_nodes, ["fingerprint"]
        ).dropDuplicates(["fingerprint"])
        with staged(
            candidates.join(candidate_nodes, "fingerprint").select("node", "text")
        ) as texts:
            clustered = _with_components(
                nodes, _find_components(neighbourhoods, texts, matching)
            )
        sort_key = struct(col("doc_id").isNull(), "doc_id", "fingerprint")
        classes = clustered.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
        )
        duplicates = skew_join(
            clustered, classes.filter(col("class_size") > 1), ["component"], "inner"
        )
        return materialize(
            duplicates.select(
                "fingerprint",
                col("first.doc_id").alias("class_id"),
                "class_size",
                (col("fingerprint") == col("first.fingerprint")).alias("represents"),
            )
        )


def near_duplicate_classes(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its class) and ``class_size``.

    A class is a connected component of the similarity graph, whose edges are all verified on the
    full texts. Texts without words form one class, and texts shorter than a shingle match only
    texts with the same words. Duplicate rows are all counted. ``class_id`` is null only if no
    member has a ``doc_id``.
    """
    fingerprinted = docs.select(
        col("doc_id").cast("long"), fingerprint(text_or_empty()).alias("fingerprint")
    )
    return skew_join(
        fingerprinted, _find_duplicate_texts(docs, matching), ["fingerprint"]
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep one unmodified row from each class found by ``near_duplicate_classes``.

    The row with the lowest ``doc_id`` is kept, with ties broken arbitrarily. Most rows without
    duplicates pass through without a shuffle.
    """
    duplicates = _find_duplicate_texts(docs, matching)
    fingerprinted = docs.select(
        fingerprint(text_or_empty()).alias("fingerprint"), struct("*").alias("row")
    )
    first_row = min_by("row", struct(isnull("row.doc_id"), "row.doc_id")).alias("row")
    first_rows = (
        bloom_filter(fingerprinted, duplicates, ["fingerprint"])
        .groupBy("fingerprint")
        .agg(first_row)
    )
    representatives = first_rows.join(
        duplicates.filter("NOT represents"), "fingerprint", "left_anti"
    )
    singletons = bloom_filter_complement(fingerprinted, duplicates, ["fingerprint"])
    return singletons.select("row.*").union(representatives.select("row.*"))
