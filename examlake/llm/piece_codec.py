"""Single-pass SentencePiece encoding and decoding.

An Aho-Corasick automaton built from the vocabulary scans each character once. Its output links list
the pieces ending at that position, and a Viterbi step picks the one on the highest-scoring path.

This is exactly how a unigram model is defined. BPE scores are merge ranks, so maximising their sum
does not reproduce the merge result. For BPE, a transition is therefore only allowed between two
pieces that merging would leave unchanged. Exactly one path satisfies this constraint, and it
matches the SentencePiece library's encoding.
"""

from __future__ import annotations

import codecs
import math
from collections import deque
from collections.abc import Iterable, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from examlake.llm.batches import (
    BATCH_BYTES,
    Batches,
    balanced_slices,
    to_binary_array,
    bytes_and_offsets,
    map_text_batches,
    lengths_to_offsets,
)
from examlake.llm.tokenization import SPACE_MARK, PieceTokenizer
from examlake.llm.word_memo import TokenIds, WordCache
from examlake.shipping import ship_library

# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
_UNKNOWN_PENALTY = 10
_PAIR_CACHE_SIZE = 2**18
# Match SentencePiece, which decodes each invalid UTF-8 byte to its own replacement character.
_REPLACE_EACH_BYTE_HANDLER = "examlake.replace_each_byte"
codecs.register_error(
    _REPLACE_EACH_BYTE_HANDLER, lambda error: ("\ufffd", error.start + 1)
)

# Linked list node: (piece, length, score, node of the longest piece that is a proper suffix).
OutputNode = tuple[str, int, float, "Output | None"]


class PieceAutomaton:
    """Aho-Corasick automaton that finds the best segmentation of a text into pieces.

    Args:
        scores: Mapping from piece to score.
        by_merging: Whether the scores are BPE merge priorities.
    """

    def __init__(self, scores: Mapping[str, float], by_merging: bool):
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart) if by_merging else None
        )
        self._children: list[dict[str, int]] = [{}]
        piece_by_state = {self._insert(piece): piece for piece in scores}
        self._failure = [0] * len(self._children)
        self._output: list[OutputNode | None] = [None] * len(self._children)
        self._link(piece_by_state)

    def _insert(self, piece: str) -> int:
        state = 0
        for char in piece:
            state = self._children[state].setdefault(char, len(self._children))
            if state == len(self._children):
                self._children.append({})
        return state

    def _advance(self, state: int, char: str) -> int:
        while state and char not in self._children[state]:
            state = self._failure[state]
        return self._children[state].get(char, 0)

    def _link(self, piece_by_state: Mapping[int, str]) -> None:
        """Build the failure and output links in breadth-first order."""
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, state in self._children[parent].items():
                self._failure[state] = (
                    self._advance(self._failure[parent], char) if parent else 0
                )
                output = self._output[self._failure[state]]
                if piece := piece_by_state.get(state):
                    output = (piece, len(piece), self._scores[piece], output)
                self._output[state] = output
                queue.append(state)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merging of ``left + right`` yields exactly these two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        while scores := [get_score(a + b, -math.inf) for a, b in pairwise(symbols)]:
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def segment(self, text: str) -> list[str]:
        """Return the Viterbi path as pieces, with out-of-vocabulary characters emitted singly."""
        children = self._children
        outputs = self._output
        may_follow = self._may_follow
        state, path_scores, last_pieces = 0, [0.0], [""]
        for char in text:
            state = children[state].get(char) or self._advance(state, char)
            best_score = -math.inf
            best_piece = char
            output = outputs[state]
            if char not in self._scores:
                output = (char, 1, self._unknown_score, output)
            while output:
                piece, length, score, output = output
                total = path_scores[-length] + score
                if total > best_score and (
                    may_follow is None or may_follow(last_pieces[-length], piece)
                ):
                    best_score, best_piece = total, piece
            path_scores.append(best_score)
            last_pieces.append(best_piece)
        path, end = [], len(text)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]


class PieceCodec:
    """Encodes batches of texts to token ids and decodes them. Lookup tables are built lazily.

    SentencePiece supplies the vocabulary and text normalisation; segmentation and detokenization
    are implemented here.
    """

    def __init__(self, tokenizer: PieceTokenizer):
        self._model = tokenizer

    @cached_property
    def _ids(self) -> dict[str, tuple[int]]:
        processor = self._model.library
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = enumerate(self._model.pieces)
        return {
            piece: (i,)
            for i, piece in pieces
            if not any(check(i) for check in special_checks)
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        """The token id of each byte value, or an empty list if the model has no byte fallback."""
        ids = self._model.library.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        return ids if all(self._model.library.is_byte(ids)) else []

    def _is_unigram(self) -> bool:
        """Detect a unigram model by probing n-best encoding, which other model types lack."""
        try:
            return bool(self._model.library.nbest_encode("a", nbest_size=2))
        except RuntimeError:
            return False

    @cached_property
    def _memo(self) -> WordCache:
        processor = self._model.library
        get_ids = self._ids.get
        scores = {
            piece: processor.get_score(piece_id)
            for piece, (piece_id,) in self._ids.items()
        }
        automaton = PieceAutomaton(scores, by_merging=not self._is_unigram())

        def encode_unknown(char: str) -> list[int]:
            if not self._byte_ids:
                return [processor.unk_id()]
            return [self._byte_ids[byte] for byte in char.encode()]

        def encode_words(words: list[str]) -> Iterable[list[int]]:
            for path in map(automaton.segment, words):
                yield [
                    token
                    for piece in path
                    for token in get_ids(piece) or encode_unknown(piece)
                ]

        return WordCache(encode_words, by_word=not self._model.tokens_span_words())

    def encode(self, texts: pa.Array) -> TokenIds:
        """Encode ``texts``. Without byte fallback, consecutive unknown ids collapse into one."""
        processor = self._model.library
        normalized = [
            processor.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        tokens = self._memo.encode(pa.array(normalized, pa.large_string()))
        if self._byte_ids:
            return tokens
        is_unknown = tokens.ids == processor.unk_id()
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, tokens.offsets
        )
        offsets = tokens.offsets - np.searchsorted(repeat_indices, tokens.offsets)
        return TokenIds(np.delete(tokens.ids, repeat_indices), offsets)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The bytes each id decodes to: all mid-text forms, followed by all start-of-text forms."""
        processor = self._model.library
        initial_forms = [
            processor.decode([piece_id]).encode()
            for piece_id in range(processor.get_piece_size())
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            initial_forms[piece_id] = bytes([byte])
        inner_forms = list(initial_forms)
        for piece, (piece_id,) in self._ids.items():
            inner_forms[piece_id] = piece.encode()
        return pa.array(inner_forms + initial_forms, pa.large_binary())

    def decode(self, tokens: TokenIds) -> pa.Array:
        """Decode ``tokens`` to texts. Out-of-vocabulary ids decode as the unknown piece."""
        vocab_size = self._model.library.get_piece_size()
        unk_id = self._model.library.unk_id()
        ids = np.where(
            (tokens.ids >= 0) & (tokens.ids < vocab_size), tokens.ids, unk_id
        )
        # Control ids decode to nothing, so the first non-empty token gets the start-of-text form.
        non_empty = np.flatnonzero(pc.binary_length(self._surfaces).to_numpy()[ids])
        first_non_empty = np.searchsorted(non_empty, tokens.offsets)
        ids[non_empty[first_non_empty[:-1][np.diff(first_non_empty) > 0]]] += vocab_size
        data, offsets = bytes_and_offsets(self._surfaces.take(ids))
        texts = to_binary_array(data, offsets[tokens.offsets]).to_pylist()
        return pa.array(
            [text.decode(errors=_REPLACE_EACH_BYTE_HANDLER) for text in texts],
            pa.string(),
        )


def encode_pieces(docs_df: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``ids`` and a ``lossless`` round-trip flag.

    The round trip is lossy if normalisation changes the text, the model cannot represent a
    character, or the text contains the whitespace marker U+2581. Null or empty text yields no ids.
    Ties between paths go to the one with the longer last piece. User-defined symbols are treated
    as ordinary pieces. No shuffle is required.
    """
    codec_broadcast = docs_df.sparkSession.sparkContext.broadcast(PieceCodec(tokenizer))

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            tokens = codec_broadcast.value.encode(batch["text"])
            ids = pa.ListArray.from_arrays(tokens.offsets, tokens.ids.view(np.int32))
            lossless = pc.equal(codec_broadcast.value.decode(tokens), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    input_df = docs_df.select(col("doc_id").cast("long"), "text")
    return map_text_batches(
        input_df, encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(encoded_df: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null or out-of-vocabulary ids decode as unknown.
    """
    ship_library(encoded_df.sparkSession)
    codec_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        PieceCodec(tokenizer)
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in balanced_slices(lengths, BATCH_BYTES // 4):
                ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                texts = codec_broadcast.value.decode(
                    TokenIds(ids, lengths_to_offsets(lengths[row_slice]))
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    input_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").try_cast("array<int>")
    )
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")
