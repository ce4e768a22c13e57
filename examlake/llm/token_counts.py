"""Computes exact token counts without transferring token ids out of the Python worker."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from examlake.llm.batches import (
    BATCH_BYTES,
    balanced_slices,
    lengths_to_offsets,
    configure_text_processing,
)
from examlake.llm.expressions import text_or_empty
from examlake.llm.tokenization import Tokenizer


def _count_batch_tokens(
    tokenizer: Tokenizer, texts: list[str], batch_bytes: int, part_chars: int
) -> np.ndarray:
    parts_by_text = [tokenizer.split(text, part_chars) for text in texts]
    parts = [part for text_parts in parts_by_text for part in text_parts]
    part_sizes = np.array([len(part.encode()) for part in parts])
    batches = (
        parts[batch_slice] for batch_slice in balanced_slices(part_sizes, batch_bytes)
    )
    token_counts = [len(ids) for batch in batches for ids in tokenizer.encode(batch)]
    return np.add.reduceat(
        token_counts,
        lengths_to_offsets([len(text_parts) for text_parts in parts_by_text])[:-1],
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    batch_bytes: int = 2**18,
    part_chars: int = 2**10,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` (0 for null or empty text).

    Long texts are split at single spaces when that cannot change their tokens, and the parts are
    encoded in batches of roughly equal size. The encoder's memory use is therefore independent of
    the longest text and of the length distribution. No shuffle is required.

    Args:
        batch_bytes: Maximum bytes of text to encode at once, excluding a batch's last part.
        part_chars: Number of characters after which a text is split at the next safe boundary.
    """
    configure_text_processing(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for span in balanced_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
            counts[span] = _count_batch_tokens(
                broadcast_tokenizer.value,
                texts[span].to_pylist(),
                batch_bytes,
                part_chars,
            )
        return pa.array(counts)

    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_count(make_valid_utf8(text_or_empty())).alias("n_tokens"),
    )
