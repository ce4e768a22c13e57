import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from examlake.llm.plans import PIECE_VOCABULARY, WORD_VOCABULARY
from tests.llm.corpus import EDGE_CASE_ROWS, write_documents
from tests.support import collect_sorted_rows, get_sample_export_path


@pytest.fixture(scope="session")
def word_ids():
    """Return a reference encoder that calls the ``tokenizers`` library directly on a whole text."""
    path = Path(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_library() -> sentencepiece.SentencePieceProcessor:
    path = Path(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


@pytest.fixture(scope="session")
def mixed_rows() -> list[tuple]:
    """Return the edge-case rows and the smallest sample's documents as ``(doc_id, text)`` tuples."""
    sample = pq.read_table(f"{get_sample_export_path('sf0.001')}/documents.parquet")
    return EDGE_CASE_ROWS + collect_sorted_rows(sample.select(["doc_id", "text"]))


@pytest.fixture(scope="session")
def mixed_corpus(tmp_path_factory, mixed_rows) -> str:
    return write_documents(tmp_path_factory.mktemp("mixed"), mixed_rows)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("no_documents"), [])
