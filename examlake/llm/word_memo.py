"""Encodes texts word by word, calling the tokenizer only on cache misses.

Most words in a corpus are repeats, so this is several times faster than encoding whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from examlake.llm.batches import (
    to_binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    to_python_list,
)

# A word starts at the second character of each match.
WORD_BOUNDARY = re.compile(r"\S[ \n]|[A-Za-z][.,]")
# Cache capacity per worker, in words. Each slot takes 68 bytes.
SLOTS = 2**20
# Cache associativity: the number of slots per hash bucket.
_CACHE_WAYS = 4
# Key size in bytes (the word plus its length) and maximum number of token ids per slot.
_KEY_BYTES, _SLOT_IDS = 32, 8
_NO_ID = np.iinfo(np.uint32).max
# Odd multipliers for the four 64-bit lanes of a key, taken from the xxHash64 primes.
_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63],
    np.uint64,
)
_WORDS_PER_CALL = 256


class TokenIds(NamedTuple):
    """Flattened token ids for a batch of texts. Text i has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def ending_in(self, end_id: int) -> TokenIds:
        """Return a copy with ``end_id`` appended to each text."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return TokenIds(ids, self.offsets + np.arange(len(self.offsets)))


def _build_whitespace_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    endings = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x3001))):
        *prefix, last_byte = char.encode()
        endings[prefix[-1] if prefix else slice(None), last_byte] = True
    return endings


_WHITESPACE_ENDINGS = _build_whitespace_endings()
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets in UTF-8 ``data`` where words start, per ``WORD_BOUNDARY``."""
    tail = data[2:]
    whitespace_idx = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n")))
    punct_idx = np.flatnonzero((tail == ord(".")) | (tail == ord(",")))
    follows_word = ~_WHITESPACE_ENDINGS[data[whitespace_idx], data[whitespace_idx + 1]]
    return (
        np.concatenate(
            [whitespace_idx[follows_word], punct_idx[_IS_LETTER[data[punct_idx + 1]]]]
        )
        + 2
    )


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded, length-suffixed keys and a mask of the words that fit untruncated."""
    data, offsets = bytes_and_offsets(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(f"S{_KEY_BYTES}").ravel(), lengths < _KEY_BYTES


def _hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    lanes = keys.view(np.uint64).reshape(len(keys), len(_MULTIPLIERS))
    return (((lanes ^ lanes >> 32) @ _MULTIPLIERS >> 32) * num_buckets >> 32).view(
        np.int64
    )


class WordCache:
    """A fixed-size, set-associative cache of token ids by word, with LRU eviction per bucket.

    Eviction lets the cache adapt as the language or source changes, even in long-lived workers.
    Full keys are compared, so hash collisions never change an id. A word that is too large for a
    slot is encoded once per batch.

    Args:
        encode_fn: Returns the token ids of each word in a list.
        by_word: Must be false if tokens can cross ``WORD_BOUNDARY``. Each text is then treated as
            a single word.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], Iterable[Sequence[int]]], by_word: bool
    ):
        self._encode = encode_fn
        self._by_word = by_word
        shape = SLOTS // _CACHE_WAYS, _CACHE_WAYS
        self._keys = np.zeros(shape, f"S{_KEY_BYTES}")
        self._ids = np.zeros((*shape, _SLOT_IDS), np.uint32)
        self._last_used = np.zeros(shape, np.uint32)
        self._batch = 0

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of ``texts``, which must not contain nulls."""
        data, text_offsets = bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_starts(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return TokenIds(
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return one binary value of token ids per word. Words must be distinct and non-empty."""
        keys, fits_in_key = _build_cache_keys(words)
        buckets = _hash_to_buckets(keys, len(self._keys))
        hits, ways = np.nonzero(self._keys.take(buckets, axis=0) == keys[:, None])
        misses = np.delete(np.arange(len(words)), hits)
        self._batch += 1
        self._last_used[buckets[hits], ways] = self._batch

        cached_ids = self._ids[buckets[hits], ways]
        is_valid = cached_ids != _NO_ID
        hit_tokens = TokenIds(
            cached_ids[is_valid], lengths_to_offsets(is_valid.sum(axis=1))
        )
        miss_tokens = self._ask(words.take(misses))
        self._remember(buckets[misses], keys[misses], fits_in_key[misses], miss_tokens)

        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([hits, misses])] = np.arange(len(words))
        encoded = pa.concat_arrays(
            [to_binary_array(*hit_tokens), to_binary_array(*miss_tokens)]
        )
        return encoded.cast(pa.large_binary()).take(inverse_order)

    def _ask(self, words: pa.Array) -> TokenIds:
        texts = to_python_list(words.cast(pa.string()))
        ids = [np.zeros(0, np.uint32)]
        counts = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            encoded = list(self._encode(texts[start : start + _WORDS_PER_CALL]))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts += map(len, encoded)
        return TokenIds(np.concatenate(ids), lengths_to_offsets(counts))

    def _remember(
        self,
        buckets: np.ndarray,
        keys: np.ndarray,
        fits_in_key: np.ndarray,
        tokens: TokenIds,
    ) -> None:
        counts = np.diff(tokens.offsets)
        cacheable = np.flatnonzero(fits_in_key & (counts <= _SLOT_IDS))
        target_buckets, first_idx = np.unique(buckets[cacheable], return_index=True)
        to_insert = cacheable[first_idx]
        slots = (target_buckets, self._last_used[target_buckets].argmin(axis=1))
        id_windows = sliding_window_view(np.pad(tokens.ids, (0, _SLOT_IDS)), _SLOT_IDS)
        is_valid = np.arange(_SLOT_IDS) < counts[to_insert, None]
        self._ids[slots] = np.where(
            is_valid, id_windows[tokens.offsets[to_insert]], _NO_ID
        )
        self._keys[slots] = keys[to_insert]
        self._last_used[slots] = self._batch
