"""Shingle sets, 8-bit MinHash signatures, and exact Jaccard clustering within a bounded tile."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyforge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tallyforge.llm.hashing import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    hash_spans,
    find_word_spans,
)
from tallyforge.llm.tasks import iter_chunk_slices

SYMBOLS_PER_CHUNK = 8

_SHINGLE_BATCH_SIZE = 1024
_PREFILTER_FALSE_NEGATIVE_RATE = 1e-9


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with at least one word but
    fewer than ``size`` yields a single shingle.
    """
    return [
        shingles
        for rows in iter_chunk_slices(texts)
        for shingles in _build_chunk_shingle_sets(texts[rows], size)
    ]


def _build_chunk_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    utf8 = Ragged.from_binary(texts)
    data = utf8.values
    lowercased = data | ((data - np.uint8(ord("A")) < 26) * np.uint8(0x20))
    word_starts, word_lengths = find_word_spans(
        utf8, (data != 0x20) & (data - np.uint8(0x09) > 4)
    )
    words = Ragged(
        hash_spans(lowercased, word_starts.values, word_lengths), word_starts.offsets
    )
    counts = np.minimum(words.lengths, np.maximum(words.lengths - size + 1, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = np.repeat(words.offsets[1:], counts)
    hashes = words.values[starts]
    for offset in range(1, size):
        next_words = words.values.take(starts + offset, mode="clip") * (
            starts + offset < stops
        )
        hashes = combine_hashes(hashes, next_words)
    shingles = Ragged(hashes, lengths_to_offsets(counts))
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[shingles.offsets] = True
    unique_idx = np.flatnonzero(is_first_occurrence[:-1])
    return list(
        Ragged(hashes[unique_idx], np.searchsorted(unique_idx, shingles.offsets)).rows()
    )


@dataclass(frozen=True)
class MinHashSimilarity:
    """MinHash settings for matching texts whose shingle Jaccard similarity is at least ``percent``.

    A signature has ``chunks`` chunks of eight symbols, each an 8-bit MinHash value.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 50 <= self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "needs a word or more, 50 to 100 percent and a miss rate below 1"
            )

    @property
    def chunks(self) -> int:
        """Chunk count that keeps the false negative rate at the threshold within ``miss_rate``."""
        p_match = self.percent / 100
        size = SYMBOLS_PER_CHUNK
        p_miss = 1 - p_match**size - size * (1 - p_match) * p_match ** (size - 1)
        return (
            math.ceil(math.log(self.miss_rate) / math.log(p_miss)) if p_miss > 0 else 1
        )

    @property
    def radius(self) -> int:
        """Largest Hamming distance that guarantees a chunk with at most one mismatch."""
        return 2 * self.chunks - 1

    @property
    def hopeless_distance(self) -> int:
        """Hamming distance cutoff above ``radius``, reached by under 1e-9 of matching pairs."""
        num_symbols = self.chunks * SYMBOLS_PER_CHUNK
        p_match = self.percent / 100
        distance_pmf = np.ones(1)
        for _ in range(num_symbols):
            distance_pmf = np.convolve(distance_pmf, [p_match, 1 - p_match])
        tail_probs = np.cumsum(distance_pmf[::-1])[::-1]
        return max(
            int((tail_probs > _PREFILTER_FALSE_NEGATIVE_RATE).sum()), self.radius + 1
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signatures, one row per shingle set."""
        seeds = mix64(
            np.arange(1, self.chunks * SYMBOLS_PER_CHUNK + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        multipliers = seeds.astype(np.uint32) | 1
        min_hashes = np.full((len(shingle_sets), len(seeds)), 0xFFFFFFFF, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(row, (multipliers[:, None] * batch).min(axis=1), out=row)
        return mix64(min_hashes + seeds).astype(np.uint8)


def merge_similar_labels(
    labels: np.ndarray,
    num_probes: int,
    signatures: np.ndarray,
    shingle_sets: list[np.ndarray],
    percent: int,
    hamming_cutoff: int,
) -> np.ndarray:
    """Merge the clusters of similar rows, giving each merged cluster its smallest label.

    The first ``num_probes`` rows are compared with the remaining rows, or with each other if none
    remain. Pairs that already share a label are skipped, so large near-duplicate groups are cheap.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = Ragged(codes, lengths_to_offsets(sizes))
    in_probe = np.zeros(len(unique_shingles), np.int32)
    labels = labels.copy()
    for row, probe in zip(range(num_probes), encoded_sets.rows()):
        start = num_probes if num_probes < len(labels) else row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        min_sizes = np.minimum(sizes[candidates], len(probe))
        max_sizes = np.maximum(sizes[candidates], len(probe))
        candidates = candidates[100 * min_sizes >= percent * max_sizes]
        candidates = candidates[
            (signatures[candidates] != signatures[row]).sum(axis=1) < hamming_cutoff
        ]
        if not len(candidates):
            continue
        in_probe[probe] = 1
        hits = in_probe[
            codes[concat_ranges(encoded_sets.offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe] = 0
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[candidates] + len(probe) - overlap)
        ]
        if len(matches):
            merged_labels = np.append(labels[matches], labels[row])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels
