"""Stores a corpus on disk as one sequence of token ids, with random access to every token.

A store is a directory of two Parquet tables, so Spark can commit its files on any storage system:

``segments``
    One row per batch of whole documents (about 1-2 MB of text), in ascending ``doc_id`` order:
    its ``shard``, its ``offset`` in that shard, its ``length``, its ``doc_ids`` and
    ``doc_lengths``, and its token ids as the ``symbols`` and ``levels`` of ``direct_codes``.
    Parquet compression is disabled, so the levels remain directly addressable in the files.
``shards``
    The global ``start`` position of each ``shard``. This table is written last and serves as the
    store's completion marker.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from examlake.llm.batches import (
    Batches,
    to_binary_array,
    iter_rows,
    map_text_batches,
    lengths_to_offsets,
)
from examlake.llm.direct_codes import DirectCodes, CodeLevel
from examlake.llm.tokenization import Tokenizer
from examlake.operators.joins import skew_join, bloom_filter
from examlake.shipping import ship_library
from examlake.sources.scratch import materialize

# The shards table is prefix-summed in a single task and broadcast, so its row count is capped.
MAX_SHARDS = 1_000_000
# Positions are joined to segments on a bucket key: the position with this many low bits dropped.
_POSITION_BUCKET_BITS = 20
# Lookups that need fewer segments than this push their keys down to the scan to skip the rest.
_MAX_PUSHDOWN_SEGMENTS = 1000

_SEGMENT_SCHEMA = (
    "shard long, offset long, length long, doc_ids array<long>, doc_lengths array<long>, "
    "symbols binary, levels array<struct<chunks binary, continues binary, ranks binary>>"
)
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    # By default the writer buffers 100 rows (segments) before its first size check.
    "parquet.page.size.row.check.min": "1",
}


def _segment_codes(segment: Mapping) -> DirectCodes:
    return DirectCodes(
        segment["symbols"], [CodeLevel(**level) for level in segment["levels"]]
    )


def _read_documents(batches: Batches) -> Batches:
    for segment in iter_rows(batches):
        offsets = lengths_to_offsets(segment["doc_lengths"])
        documents = {
            "doc_id": pa.array(segment["doc_ids"], pa.int64()),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(_segment_codes(segment).decode(), offsets),
        }
        yield pa.record_batch(documents)


def _read_positions(batches: Batches) -> Batches:
    for segment in iter_rows(batches):
        positions = np.array(segment["positions"])
        ids = _segment_codes(segment).take(positions - segment["start"])
        yield pa.record_batch({"position": positions, "token_id": ids.astype(np.int64)})


def _position_bucket(position: Column) -> Column:
    return shiftright(position, _POSITION_BUCKET_BITS)


class TokenStore:
    """Reader for the token store at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        ship_library(spark)
        shards_df = spark.read.schema("shard long, start long").parquet(
            f"{path}/shards"
        )
        segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
        joined_df = segments_df.join(broadcast(shards_df), "shard")
        self._segments = joined_df.withColumn("start", col("start") + col("offset"))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` position, ``n_tokens`` and ``ids``.

        The ids are little-endian unsigned 32-bit integers packed into one binary value.
        """
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._segments.mapInArrow(_read_documents, schema)

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position`` without decoding other tokens.

        Null and out-of-range positions are dropped.
        """
        start = col("start")
        last = col("start") + col("length") - 1
        buckets = explode(sequence(_position_bucket(start), _position_bucket(last)))
        key_cols = ["shard", "offset"]
        extents_df = self._segments.select(
            *key_cols, "start", "length", buckets.alias("stretch")
        )
        position = col("position").cast("long")
        requested_df = positions_df.select(
            position, _position_bucket(position).alias("stretch")
        ).distinct()
        lookups_df = materialize(
            skew_join(requested_df, extents_df, ["stretch"], "inner")
            .filter(position.between(start, last))
            .groupBy(*key_cols)
            .agg(collect_list("position").alias("positions"))
        )
        segments_df = self._segments.select(*key_cols, "start", "symbols", "levels")
        if (
            len(key_rows := lookups_df.select(*key_cols).take(_MAX_PUSHDOWN_SEGMENTS))
            < _MAX_PUSHDOWN_SEGMENTS
        ):
            for col_name in key_cols:
                segments_df = segments_df.filter(
                    col(col_name).isin({row[col_name] for row in key_rows})
                )
        matched_df = bloom_filter(segments_df, lookups_df, key_cols).join(
            lookups_df, key_cols
        )
        return matched_df.mapInArrow(_read_positions, "position long, token_id long")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    shards: int | None = None,
) -> TokenStore:
    """Tokenize each text, append ``end_id`` and write the ids to a new store at ``path``.

    Documents with the same ``doc_id`` keep their input order, and null ids sort last. An empty
    text is stored as just ``end_id``, and an empty table produces an empty store.

    Args:
        shards: Number of output files. By default Spark chooses it, as for any other sort.
    """
    spark = docs.sparkSession
    if (shards or int(spark.conf.get("spark.sql.shuffle.partitions"))) > MAX_SHARDS:
        raise ValueError(f"a store has at most {MAX_SHARDS} shards")
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Batches) -> Batches:
        offset = 0
        for batch in batches:
            tokens = broadcast_tokenizer.value.encode_all(batch["text"]).ending_in(
                end_id
            )
            codes = DirectCodes.encode(tokens.ids)
            segment = {
                "shard": batch["shard"][:1],
                "offset": [offset],
                "length": [len(tokens.ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_lengths": [np.diff(tokens.offsets)],
                "symbols": [codes.symbols],
                "levels": [[level._asdict() for level in codes.levels]],
            }
            yield pa.record_batch(segment)
            offset += len(tokens.ids)

    indexed_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        monotonically_increasing_id().alias("serial"),
    )
    sort_cols = [asc_nulls_last("doc_id"), asc("serial")]
    partitioned_df = (
        indexed_df.repartitionByRange(shards, *sort_cols)
        if shards
        else indexed_df.repartitionByRange(*sort_cols)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).select(
        spark_partition_id().cast("long").alias("shard"), "doc_id", "text"
    )
    map_text_batches(sorted_df, encode_partition, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/segments")

    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    shard_sizes_df = segments_df.groupBy("shard").agg(F.sum("length").alias("length"))
    start = F.sum("length").over(Window.orderBy("shard")) - col("length")
    shard_sizes_df.select("shard", start.alias("start")).write.parquet(f"{path}/shards")
    return TokenStore(spark, path)
