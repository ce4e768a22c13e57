"""Map-side deduplication for streams.

Streaming deduplication and custom stateful operators have no partial aggregation before their
shuffle, so a retry storm would land in a single task. Deduplicating each Arrow batch first reduces it
to one row per batch.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_deduplicate(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep each key's greatest row per Arrow batch, ordered by the other, non-null columns.

    The number of rows remaining per key is undefined, but the greatest row is always among them.
    """
    columns, key_cols = df.columns, list(key_cols)
    other_cols = [name for name in columns if name not in key_cols]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if other_cols:
                table = table.sort_by([(name, "ascending") for name in other_cols])
            deduplicated = table.group_by(key_cols, use_threads=False).aggregate(
                [(n, "last") for n in other_cols]
            )
            yield from deduplicated.rename_columns([*key_cols, *other_cols]).select(
                columns
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
