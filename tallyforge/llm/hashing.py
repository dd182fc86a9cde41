"""Vectorised 64-bit word hashing for batches of texts."""

import numpy as np

from tallyforge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# The golden-ratio multiplier and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_GAMMA + second)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty byte span."""
    chunks = sliding_uint64(data)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return combine_hashes(remaining.astype(np.uint64), mix64(masked))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    span_ids = np.repeat(long_spans, counts)
    tail_hashes = hash_chunks(
        starts[span_ids] + tail_offsets, lengths[span_ids] - tail_offsets
    )
    hashes[long_spans] += np.add.reduceat(tail_hashes, lengths_to_offsets(counts)[:-1])
    return hashes


def find_word_spans(texts: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return word start offsets per text and word lengths. ``word_mask`` marks bytes in words."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends - starts + 1
