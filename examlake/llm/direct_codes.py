"""Directly addressable codes: a compressed sequence of ids that supports random access.

The structure is from Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length
codes" (2013). Each id is replaced by its frequency rank, and that code is split into one-byte
chunks. Level 0 holds the least significant chunk of every code, level 1 the next chunk of those
that have one, and so on. A continuation bitmap marks the codes with more chunks, and the number of
set bits before a code's bit is its position in the next level. A rank directory makes this O(1).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CHUNK_BITS = 8
# Number of bitmap bits covered by each entry of the rank directory.
BLOCK_BITS = 256
_BLOCK_WORDS = BLOCK_BITS // 32


class CodeLevel(NamedTuple):
    """One chunk of each code that reaches this level. Integers and bits are little-endian.

    Attributes:
        chunks: One byte per code.
        continues: The continuation bitmap, one bit per code, padded to whole blocks. Empty in the
            last level.
        ranks: The number of set bits before each block, as unsigned 32-bit integers.
    """

    chunks: bytes
    continues: bytes
    ranks: bytes

    @classmethod
    def build(cls, chunks: np.ndarray, continues: np.ndarray) -> CodeLevel:
        """Pack the continuation bitmap and build its rank directory."""
        if not continues.any():
            return cls(chunks.tobytes(), b"", b"")
        padded = np.pad(continues, (0, -len(continues) % BLOCK_BITS))
        words = (
            np.packbits(padded, bitorder="little").view("<u4").reshape(-1, _BLOCK_WORDS)
        )
        counts = np.bitwise_count(words).sum(axis=1)
        ranks = (np.cumsum(counts) - counts).astype("<u4")
        return cls(chunks.tobytes(), words.tobytes(), ranks.tobytes())

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each code at ``positions`` continues in the next level."""
        if not self.continues:
            return np.zeros(len(positions), bool)
        return (
            np.frombuffer(self.continues, np.uint8)[positions // 8] >> positions % 8 & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each of ``positions``."""
        block_idx, bit_offset = np.divmod(positions, BLOCK_BITS)
        words = np.frombuffer(self.continues, "<u4").reshape(-1, _BLOCK_WORDS)[
            block_idx
        ]
        prefix_bits = np.clip(bit_offset[:, None] - 32 * np.arange(_BLOCK_WORDS), 0, 32)
        rank_in_block = np.bitwise_count(words & ((1 << prefix_bits) - 1)).sum(
            axis=1, dtype=np.int64
        )
        return np.frombuffer(self.ranks, "<u4")[block_idx] + rank_in_block


class DirectCodes(NamedTuple):
    """A compressed, non-empty sequence of token ids.

    Attributes:
        symbols: The distinct ids, most frequent first, as unsigned 32-bit integers.
        levels: The chunks of their codes, least significant first.
    """

    symbols: bytes
    levels: list[CodeLevel]

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        """Compress ``ids``."""
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.uint32)
        id_to_code[symbols] = np.arange(len(symbols))
        codes, levels = id_to_code[ids], []
        while len(codes):
            continues = codes >= 1 << CHUNK_BITS
            levels.append(CodeLevel.build(codes.astype(np.uint8), continues))
            codes = codes.compress(continues) >> CHUNK_BITS
        return cls(symbols.astype("<u4").tobytes(), levels)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``, reading one chunk and one bitmap block per level for each."""
        codes = np.zeros(len(positions), np.int64)
        pending_idx = np.arange(len(positions))
        for depth, level in enumerate(self.levels):
            chunks = np.frombuffer(level.chunks, np.uint8)[positions]
            codes[pending_idx] |= chunks.astype(np.int64) << depth * CHUNK_BITS
            continues = level.goes_on(positions)
            pending_idx = pending_idx[continues]
            positions = level.rank(positions[continues])
        return np.frombuffer(self.symbols, "<u4")[codes]

    def decode(self) -> np.ndarray:
        """Decode all ids in order. A sequential read does not need the rank directory."""
        codes = np.zeros(0, np.uint32)
        for level in reversed(self.levels):
            high_bits = codes
            codes = np.frombuffer(level.chunks, np.uint8).astype(np.uint32)
            continues = np.unpackbits(
                np.frombuffer(level.continues, np.uint8), bitorder="little"
            )
            codes[np.flatnonzero(continues.view(bool))] |= high_bits << CHUNK_BITS
        return np.frombuffer(self.symbols, "<u4")[codes]
