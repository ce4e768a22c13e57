"""Helpers for operators that work on Arrow batches of texts inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from examlake.llm.expressions import text_or_empty
from examlake.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

# A task's working memory is a small multiple of this, or of its longest text if that is larger.
BATCH_BYTES = 2**21
# Per-row overhead added to the text size, so that batches of very short texts are also bounded.
ROW_BYTES = 2**11
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with these lengths, plus the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each n in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def balanced_slices(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into similarly sized slices, each within ``max_size`` excluding its last item."""
    offsets = lengths_to_offsets(sizes)
    num_slices = max(1, -(-int(offsets[-1]) // max_size))
    starts = np.searchsorted(
        offsets, np.arange(num_slices) * (offsets[-1] / num_slices)
    ).tolist()
    return [
        slice(start, stop)
        for start, stop in pairwise([*starts, len(sizes)])
        if start < stop
    ]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``values``, split at the element ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that has no nulls."""
    _, offsets, data = (large_array := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, large_array.offset * 8
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a list, ten times as fast as ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Iterate over rows as dicts, converting one at a time because each may hold megabytes."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _limit_batch_size(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        yield from (
            batch[row_slice] for row_slice in balanced_slices(sizes, BATCH_BYTES)
        )
    # Python workers outlive their tasks and would otherwise retain freed memory during other stages.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless the session already sets it.

    Spark's default suits short rows. With documents, every task would hold several copies of tens
    of megabytes, on both sides of the transfer and outside the JVM heap.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, BATCH_BYTES)


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to size-bounded batches in which ``text`` is non-null, valid UTF-8."""
    configure_text_processing(df.sparkSession)
    sanitized_df = df.withColumn("text", make_valid_utf8(text_or_empty()))
    return sanitized_df.mapInArrow(
        lambda batches: func(_limit_batch_size(batches)), schema
    )
