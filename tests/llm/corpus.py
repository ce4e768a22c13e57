"""Small test corpora and helpers. All texts are synthetic."""

import random
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from examlake.definitions import get_definition_sql
from examlake.schema import BIGINT, STRING, columns
from tests.support import create_df, write_rows

DOCUMENTS_SCHEMA = columns(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
# Names that the operators use for output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key words lines n_words n_tokens n_bytes kept group fences ids serial shard start length "
    "offset piece fingerprint node size class_id represents spans candidates described host path "
    "site rule bad list lot score rank radius matches count odd.name _route _word _bits"
).split()
_SYLLABLES = "ka lo mi nu re sa te vi do fe ga hu ji po we zo".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[int] = (1, 2, 3, 3)
) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice(syllables)))
        for _ in range(num_words)
    )
    return "".join(
        word + (" " if (i + 1) % 12 else "\n") for i, word in enumerate(words)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Plain words, twice. Plain words, twice.",
    "  two  spaces\n\n\nand\ttabs \r\nand a trailing one ",
    "It's ΟΔΟΣ İstanbul e\u0301 \u0301 ﬁn \u212a 中文\u3000字 a\u00a0 b\x85 c\x1c d 🙂🙂 𒀀 \x00!",
    "<|endoftext|> in <|startoftext|>a text<s> </s><unk> <0x41>",
    "the mark \u2581 for \u2581a space\u2581 b",
    "12345 6 7.5e-3 " + " " * 40 + "end",
    "z" * 20_000,
    generate_text(1, 30_000),
]
# The edge-case texts in descending ID order, then a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    *((2**40 - 7 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (-3, "repeated row"),
    (-3, "repeated row"),
    (5, "one text of an id"),
    (5, "another text of the same id"),
    (None, "a text without an id"),
]

_TEXT_FRAGMENTS = [
    *"ab A'sé\u0301Σ1.,\n\t\r\u00a0\u2003\x85\u2581中🙂",
    "  ",
    " the",
    "<|endoftext|>",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with conflicting columns added. Rows may omit trailing columns."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def write_documents(folder: Path, rows: Iterable[Sequence]) -> str:
    write_rows(folder / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    return str(folder)


def token_ids_to_bytes(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(token_ids_to_bytes(token_ids))


def split_token_ids_by_text(tokens) -> list[list[int]]:
    return [
        token_ids.tolist() for token_ids in np.split(tokens.ids, tokens.offsets[1:-1])
    ]


def validate_and_group_by_sequence(
    packed_pieces: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for pieces in sequences.values():
        *starts, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == starts and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def run_sql_definition(name: str, data_dir: str, table: str) -> pa.Table:
    """Run a single-table SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_definition_sql(name)).to_arrow_table()
