"""Wrappers for pretrained tokenizers, with text splitting that preserves tokenization."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from examlake.llm.word_memo import WORD_BOUNDARY, TokenIds, WordCache

# Vocabulary files are sent to every executor, so their size is capped.
MAX_VOCABULARY_BYTES = 2**26

SPACE_MARK = "\u2581"
_LONE_SPACE = re.compile(rf"(?<=[^\s{SPACE_MARK}]) (?=[^\s{SPACE_MARK}])")
# A single-token delimiter between words that are encoded together in one string.
_SEPARATOR = " ~"
# Splitting is enabled for a tokenizer only if it leaves the tokens of this text unchanged.
_PROBE_TEXT = "It's one of the 12 000 tests, e.g. Zoë said.\nΟΔΟΣ \u0301a  b\t c\r\n\n 中 文 ! ? x:\ny "


class Tokenizer(ABC):
    """A tokenizer whose vocabulary is sent to the executors as bytes and loaded lazily.

    It does not add BOS, EOS or other special tokens, and does not truncate or pad.
    """

    # Number of characters at a split point (a space) that the tokenizer re-inserts automatically.
    _restored = 0

    def __init__(self, content: bytes):
        self._content = content

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, as produced by the underlying library."""

    def encode_all(self, texts: pa.Array) -> TokenIds:
        """Encode a large batch using the word cache, producing the same ids as ``encode``."""
        return self._memo.encode(texts)

    def split(self, text: str, length: int) -> list[str]:
        """Split ``text`` into parts of about ``length`` characters without changing its tokens.

        A span with no safe boundary stays in one part, regardless of its length.
        """
        return (
            self._cut(text, length)
            if len(text) > length and self._is_cuttable
            else [text]
        )

    def _cut(self, text: str, length: int) -> list[str]:
        parts, start = [], 0
        while boundary := _LONE_SPACE.search(text, start + length):
            parts.append(text[start : boundary.start()])
            start = boundary.start() + self._restored
        return [*parts, text[start:]]

    def tokens_span_words(self) -> bool:
        """Return whether the vocabulary is known to have a token that crosses a word boundary."""
        return False

    def _agrees_on_probe(self, ids: Iterable[int]) -> bool:
        return not self.tokens_span_words() and [list(ids)] == self.encode(
            [_PROBE_TEXT]
        )

    @cached_property
    def _is_cuttable(self) -> bool:
        encoded_parts = self.encode(self._cut(_PROBE_TEXT, 1))
        return self._agrees_on_probe(token for part in encoded_parts for token in part)

    @cached_property
    def _memo(self) -> WordCache:
        probe_tokens = WordCache(self.encode, by_word=True).encode(
            pa.array([_PROBE_TEXT])
        )
        by_word = self._agrees_on_probe(probe_tokens.ids.tolist())
        return WordCache(self._encode_words if by_word else self.encode, by_word)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words like ``encode``, joining mid-text words into one string for speed."""
        is_inner = [word[0] in " \n" and not word[-1].isspace() for word in words]
        inner_words = [word for word, joinable in zip(words, is_inner) if joinable]
        other_words = [word for word, joinable in zip(words, is_inner) if not joinable]
        separator_ids, joined_ids, *other_ids = self.encode(
            [_SEPARATOR, _SEPARATOR.join([*inner_words, ""]), *other_words]
        )
        word_ends = np.flatnonzero(
            np.equal(array("I", joined_ids), separator_ids[0])
        ).tolist()
        if len(separator_ids) > 1 or len(word_ends) != len(inner_words):
            return self.encode(words)
        inner_ids = (
            joined_ids[start + 1 : end] for start, end in pairwise([-1, *word_ends])
        )
        id_iterators = iter(other_ids), inner_ids
        return [next(id_iterators[joinable]) for joinable in is_inner]


class JsonTokenizer(Tokenizer):
    """A tokenizer backed by a Hugging Face tokenizers ``.json`` file."""

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class PieceTokenizer(Tokenizer):
    """A tokenizer backed by a SentencePiece ``.model`` file."""

    _restored = 1

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        """The loaded SentencePiece model."""
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def pieces(self) -> list[str]:
        """The pieces indexed by id, with ``SPACE_MARK`` replaced by a plain space."""
        pieces = self.library.id_to_piece(list(range(self.library.get_piece_size())))
        return [piece.replace(SPACE_MARK, " ") for piece in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)

    def tokens_span_words(self) -> bool:
        return any(map(WORD_BOUNDARY.search, self.pieces))


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer by absolute path, or by file name in ``directory`` or ``$TOKENIZER_DIR``."""
    path = (
        Path(name)
        if os.path.isabs(name)
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    )
    class_by_suffix = {".json": JsonTokenizer, ".model": PieceTokenizer}
    if path.suffix not in class_by_suffix:
        raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return class_by_suffix[path.suffix](path.read_bytes())
