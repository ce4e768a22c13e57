"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

The similarity is from Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018). It equals the plain Jaccard index when no shingle is repeated.
The signatures that estimate it are from Ertl, "ProbMinHash" (2020).
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from examlake.llm.batches import (
    lengths_to_offsets,
    positions_within_groups,
    to_python_list,
)

# The increment and multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# The text index and shingle hash are packed into one 64-bit key, so a single sort groups by both.
_HASH_BITS = 48
MAX_TEXTS = 2 ** (64 - _HASH_BITS)
# Shingles found in more than 1 / _DENSE_THRESHOLD of the texts are compared using a dense matrix.
_DENSE_THRESHOLD = 8
_PROBES_PER_CHUNK = 256


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts. Text i spans ``offsets[i]:offsets[i + 1]``.

    Every text has at least one shingle, and its ``weights`` sum to 1.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> slice:
        """Return the slice of ``hashes`` and ``weights`` that belongs to one text."""
        return slice(self.offsets[text_idx], self.offsets[text_idx + 1])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Return the weighted ``size``-word shingles of each text, normalizing case and whitespace.

    A text with fewer words yields one shingle. A shingle that occurs n times has weight 1 + ln n
    before normalization, so a frequently repeated line does not dominate its text.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"at most {MAX_TEXTS} texts can be shingled at once")
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    lengths = pc.list_value_length(word_lists).to_numpy()
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(words.dictionary)), np.uint64
    )

    padding = np.maximum(size - lengths, 0)
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(np.cumsum(lengths), padding), 0
    )
    rolling_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for i in range(size):
        rolling_hashes = (
            rolling_hashes * _HASH_INCREMENT + padded[i : i + len(rolling_hashes)]
        )
    counts = lengths + padding - size + 1
    starts = np.repeat(
        lengths_to_offsets(lengths + padding)[:-1], counts
    ) + positions_within_groups(counts)

    text_prefixes = np.arange(len(texts), dtype=np.uint64) << _HASH_BITS
    keys = (
        np.repeat(text_prefixes, counts)
        | _mix_hash(rolling_hashes[starts]) >> 64 - _HASH_BITS
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    offsets = np.append(np.searchsorted(keys, text_prefixes), len(keys))
    weights = 1 + np.log(frequencies)
    weights /= np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
    return Shingles(keys & (1 << _HASH_BITS) - 1, weights, offsets)


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one signature per text. Registers match with probability equal to text similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Each
    arrival is assigned to a random register, which keeps the earliest shingle. A shingle stops once
    its arrival time reaches the maximum over its text's registers, usually after a single arrival.
    """
    num_texts = len(shingles.offsets) - 1
    min_arrival = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_idx = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))
    seed, rate, elapsed, num_draws = (
        shingles.hashes,
        shingles.weights,
        np.zeros(len(text_idx)),
        0,
    )
    while len(seed):
        # Shingles that are still active belong to short texts and need many more arrivals.
        draws = np.arange(
            num_draws + 1, num_draws + max(1, num_draws // 3) + 1, dtype=np.uint64
        )
        random_bits = _mix_hash(seed + draws[:, None] * _HASH_INCREMENT)
        uniform = ((random_bits >> 32).view(np.int64) + 0.5) / 2**32
        arrival = elapsed - np.cumsum(np.log(uniform), axis=0) / rate
        register = text_idx * num_registers + (
            (random_bits & 0xFFFFFFFF) * num_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_arrival, register.ravel(), arrival.ravel())
        draw_idx, shingle_idx = np.nonzero(min_arrival[register] == arrival)
        signatures[register[draw_idx, shingle_idx]] = seed[shingle_idx]
        is_active = (
            arrival[-1]
            < min_arrival.reshape(num_texts, num_registers).max(axis=1)[text_idx]
        )
        seed, rate, text_idx, elapsed = (
            arr[is_active] for arr in (seed, rate, text_idx, arrival[-1])
        )
        num_draws += len(draws)
    return signatures.reshape(num_texts, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature into ``num_bands`` LSH keys, salted by position to keep bands distinct."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) << _HASH_BITS
    hashes = _mix_hash(signatures | position_salts).reshape(
        len(signatures), num_bands, -1
    )
    return hashes.sum(axis=2).view(np.int64)


def probability_jaccard(shingles: Shingles, left_idx: int, right_idx: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts with weights x and y.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). When sorted by
    x / y, the second term is larger before i and the first from i onward, so prefix sums suffice.
    """
    spans = shingles.of(left_idx), shingles.of(right_idx)
    hashes = (shingles.hashes[span] for span in spans)
    _, *shared_indices = np.intersect1d(
        *hashes, assume_unique=True, return_indices=True
    )
    x, y = (
        shingles.weights[span][indices] for span, indices in zip(spans, shared_indices)
    )
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - np.cumsum(y[::-1])[::-1]
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def _shared_weights(
    shingles: Shingles, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each probe and every text, yield the total weight of their shared shingles on each side.

    Frequent shingles use two matrix products; rare ones are looked up in an inverted index.
    """
    num_texts = len(shingles.offsets) - 1
    weights = shingles.weights
    text_idx = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))
    _, shingle_ids, doc_freq = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    is_dense = doc_freq * _DENSE_THRESHOLD > num_texts
    dense = np.zeros((num_texts, is_dense.sum()))
    in_dense = is_dense[shingle_ids]
    dense[text_idx[in_dense], np.cumsum(is_dense)[shingle_ids[in_dense]] - 1] = weights[
        in_dense
    ]
    indicator = np.sign(dense)
    postings = np.argsort(shingle_ids)
    posting_offsets = lengths_to_offsets(doc_freq)
    products = (
        zip(chunk, dense[chunk] @ indicator.T, indicator[chunk] @ dense.T)
        for chunk in np.array_split(probes, len(probes) // _PROBES_PER_CHUNK + 1)
    )
    for probe, probe_weight, text_weight in chain.from_iterable(products):
        rare_idx = shingles.offsets[probe] + np.flatnonzero(
            ~in_dense[shingles.of(probe)]
        )
        counts = doc_freq[shingle_ids[rare_idx]]
        matches = postings[
            np.repeat(posting_offsets[shingle_ids[rare_idx]], counts)
            + positions_within_groups(counts)
        ]
        yield (
            probe_weight
            + np.bincount(
                text_idx[matches], np.repeat(weights[rare_idx], counts), num_texts
            ),
            text_weight + np.bincount(text_idx[matches], weights[matches], num_texts),
        )


def similarity_upper_bounds(
    shingles: Shingles, probes: np.ndarray
) -> Iterator[np.ndarray]:
    """For each text index in ``probes``, yield an upper bound on its similarity to every text.

    The bound is exact when no shingle is repeated.
    """
    for probe_weight, text_weight in _shared_weights(shingles, probes):
        product = probe_weight * text_weight
        yield np.divide(
            product,
            probe_weight + text_weight - product,
            out=np.zeros_like(product),
            where=product > 0,
        )
