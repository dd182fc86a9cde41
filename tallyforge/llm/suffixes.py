"""Sample text suffixes, then sort and compare them locally.

A window is any substring of ``length`` bytes. Each window selects one of its first positions as an
anchor based only on its content, so identical windows select the same offset. Adjacent windows
usually share an anchor too, and are represented by a single record: the suffix starting at the
anchor, plus a few preceding bytes. Identical windows therefore produce records with the same
prefix, and only about one suffix in 14 needs sorting for 50-byte windows.

A record is a row of bytes, laid out so that bytewise comparison orders by suffix, then document:

    suffix | preceding bytes | left extent, right extent | document | variant | positions

Bytes outside all of a record's windows are zeroed. Periodic text such as ``ababab`` produces runs
of identical records, which are merged into one that stores the first and last anchor positions.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyforge.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tallyforge.llm.hashing import GOLDEN_GAMMA, sliding_uint64

FULL_KEY_RANGE = (b"", b"\xff" * 8)

_MAX_CHOICES = 64
_SCAN_BYTES = 1 << 15
_STRETCH_BYTES = 1 << 20
_EXPANDED_AT_ONCE = 1 << 13
_SIGN_BIT = np.uint64(1 << 63)


def multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically.

    Each group of rows is partitioned three ways around a pivot in one column, and only the equal
    partition advances to the next column. Each step is vectorised across all unsorted groups.
    """
    num_rows, num_cols = words.shape
    column_major = np.ascontiguousarray(words.T, np.uint64).ravel()
    order = np.arange(num_rows)
    rows = np.arange(num_rows)
    start, size, depth = np.array([0]), np.array([num_rows]), np.array([0])
    rng = np.random.default_rng(0)
    while len(rows) > 1:
        offsets = lengths_to_offsets(size)[:-1]
        values = column_major.take(rows + np.repeat(depth * num_rows, size))
        a, b, c = values[offsets + (rng.random((3, len(size))) * size).astype(np.int64)]
        pivots = np.repeat(np.clip(c, np.minimum(a, b), np.maximum(a, b)), size)
        parts = list(
            map(np.flatnonzero, (values < pivots, values == pivots, values > pivots))
        )
        group_ids = np.repeat(np.arange(len(size)), size)
        less, equal, greater = (
            np.bincount(group_ids[part], minlength=len(size)) for part in parts
        )

        rows = rows[np.concatenate(parts)]
        size = np.concatenate([less, equal, greater])
        start = np.concatenate([start, start + less, start + less + equal])
        depth = np.concatenate([depth, depth + 1, depth])
        unsorted = (size > 1) & (depth < num_cols)
        is_active = np.repeat(unsorted, size)
        done = np.flatnonzero(~unsorted)
        unsorted = np.flatnonzero(unsorted)
        order[concat_ranges(start[done], size[done])] = rows[~is_active]
        rows, start, size, depth = (
            rows[is_active],
            start[unsorted],
            size[unsorted],
            depth[unsorted],
        )
    return order


def get_prefix_keys(records: np.ndarray, size: int) -> np.ndarray:
    """Return the first ``size`` bytes of each record as a bytewise-comparable key."""
    return records[:, :size].view(f"S{size}")[:, 0]


class SuffixEncoder:
    """Builds and compares suffix records for windows of ``length`` bytes."""

    def __init__(self, length: int):
        if length < 1:
            raise ValueError("a repeated string has at least one byte")
        self.length = length
        self.choices = min(max((length - 7) // 2, 1), _MAX_CHOICES)
        self.lead_size = length - self.choices + 1
        self.key_size = -(-(length + self.choices + 1) // 8) * 8
        self.sort_size = self.key_size + 8
        self.record_size = self.key_size + 24

    def of_texts(
        self,
        texts: Ragged,
        documents: np.ndarray,
        variants: np.ndarray,
        key_range: tuple[bytes, bytes] = FULL_KEY_RANGE,
    ) -> Iterator[np.ndarray]:
        """Yield the suffix records for all windows, processing the input in bounded chunks.

        Records whose first eight bytes sort outside ``key_range`` are skipped.
        """
        prefix_size = min(self.lead_size, 8)
        margin = self.choices - 1
        low, high = (
            np.array(bound[:prefix_size], f"S{prefix_size}") for bound in key_range
        )
        for start in range(0, len(texts.values), _STRETCH_BYTES):
            data = texts.values[start : start + _STRETCH_BYTES + self.length - 1]
            text_bounds = np.unique((texts.offsets - start).clip(0, len(data)))
            anchors, left, right = self._runs(data, text_bounds)
            context = sliding_window_view(
                np.pad(data, (margin, self.length)), margin + self.length
            )
            prefixes = get_prefix_keys(context[:, margin:], prefix_size)[anchors]
            in_range = np.flatnonzero((low <= prefixes) & (prefixes <= high))
            anchors = anchors[in_range]

            records = np.zeros((len(anchors), self.record_size), np.uint8)
            records[:, : self.length + margin] = np.roll(
                context[anchors], -margin, axis=1
            )
            text_idx = np.searchsorted(texts.offsets, start + anchors, side="right") - 1
            metadata = self._tail(records)
            metadata[:, 0] = documents[text_idx].view(np.uint64) ^ _SIGN_BIT
            metadata[:, 1] = variants[text_idx].view(np.uint64)
            records = self._trim(records, left[in_range], right[in_range])
            yield self._place(records, start + anchors - texts.offsets[text_idx])

    def single_windows(self, records: np.ndarray) -> np.ndarray:
        """Expand each record into one record per window it covers."""
        left, right = self._reach(records)
        min_left = self.choices - 1 - right
        counts = left - min_left + 1
        left = concat_ranges(min_left, counts)
        return self._trim(
            np.repeat(records, counts, axis=0), left, self.choices - 1 - left
        )

    def split_repeats(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort and split records into originals (earliest document per key) and duplicates."""
        records = records.take(
            multikey_quicksort(records[:, : self.sort_size].view(">u8")), axis=0
        )
        keys = get_prefix_keys(records, self.key_size)
        documents = self._tail(records)[:, 0]
        is_group_start = np.ones(len(records), bool)
        is_group_start[1:] = keys[1:] != keys[:-1]
        is_duplicate = (
            documents != documents[is_group_start][np.cumsum(is_group_start) - 1]
        )
        return records[~is_duplicate], records[is_duplicate]

    def repeats(self, records: np.ndarray) -> np.ndarray:
        """Return the records, or individual windows, that also occur in an earlier document."""
        originals, duplicates = self.split_repeats(records)
        # Distinct records with the same prefix may still share some windows.
        prefixes = get_prefix_keys(originals, self.lead_size)
        candidates = np.flatnonzero(prefixes[1:] == prefixes[:-1])
        candidates = np.union1d(candidates, candidates + 1)
        prefixes = prefixes[candidates]
        splits = np.unique(
            np.searchsorted(prefixes, prefixes[_EXPANDED_AT_ONCE::_EXPANDED_AT_ONCE])
        )
        windows = (
            self.single_windows(originals[idx]) for idx in np.split(candidates, splits)
        )
        return np.concatenate(
            [duplicates, *(self.split_repeats(batch)[1] for batch in windows)]
        )

    def spans(self, records: np.ndarray) -> dict[str, np.ndarray]:
        """Return each record's source row keys and the byte span covered by its windows."""
        left, right = self._reach(records)
        documents, variants, positions = self._tail(records).T.astype(
            np.uint64, order="C"
        )
        first_anchor, last_anchor = np.divmod(positions.view(np.int64), 1 << 32)
        return {
            "document": (documents ^ _SIGN_BIT).view(np.int64),
            "variant": variants.view(np.int64),
            "start": (first_anchor - left).astype(np.int32),
            "stop": (last_anchor + self.lead_size + right).astype(np.int32),
        }

    def _anchor_offsets(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor offset within the window starting at each position.

        Uses mod-sampling: the position of the minimum hash among the first ``2 * choices`` 8-byte
        substrings, modulo ``choices``. This changes anchor less often than a plain minimizer over
        ``choices`` positions.
        """
        span = 2 * self.choices
        ngrams = sliding_uint64(np.pad(data, (0, span)))
        positions = np.arange(_SCAN_BYTES + span, dtype=np.uint32)
        offsets = np.empty(len(data), np.uint8)
        for start in range(0, len(data), _SCAN_BYTES):
            count = min(_SCAN_BYTES, len(data) - start)
            hashes = (
                ngrams[start : start + count + span - 1] * GOLDEN_GAMMA >> 48
            ).astype(np.uint32)
            minima = hashes << 16 | positions[: len(hashes)]
            covered = 1
            while covered < span:
                step = min(covered, span - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            min_pos = (minima - positions[:count]).astype(np.uint8)
            offsets[start : start + count] = np.minimum(
                min_pos, min_pos - np.uint8(self.choices)
            )
        return offsets

    def _runs(
        self, data: np.ndarray, text_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor and left and right extents of each run of windows sharing an anchor."""
        offsets = self._anchor_offsets(data)
        is_full = np.ones(len(data), bool)
        partial_counts = np.minimum(np.diff(text_bounds), self.length - 1)
        is_full[concat_ranges(text_bounds[1:] - partial_counts, partial_counts)] = False
        same_anchor = np.zeros(len(data) + 1, bool)
        same_anchor[1:-1] = (
            is_full[1:] & is_full[:-1] & (offsets[1:] + 1 == offsets[:-1])
        )
        starts = np.flatnonzero(is_full & ~same_anchor[:-1])
        ends = np.flatnonzero(is_full & ~same_anchor[1:])
        return (
            starts + offsets[starts],
            offsets[starts],
            self.choices - 1 - offsets[ends],
        )

    def _place(self, records: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Store anchor positions and merge consecutive identical records whose windows overlap."""
        keys = get_prefix_keys(records, self.record_size)
        same_run = np.zeros(len(keys) + 1, bool)
        same_run[1:-1] = (keys[1:] == keys[:-1]) & (
            np.diff(places).view(np.uint64) <= self.length
        )
        records = records[~same_run[:-1]]
        self._tail(records)[:, 2] = places[~same_run[:-1]] << 32 | places[~same_run[1:]]
        return records

    def _trim(
        self, records: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Store each record's left and right extents, and zero the bytes outside them."""
        column = np.arange(self.record_size)
        extent = np.arange(self.choices)[:, None]
        outside_right = (self.lead_size + extent <= column) & (column < self.length)
        outside_left = (self.length <= column) & (
            column < self.length + self.choices - 1 - extent
        )
        masks = ~(outside_left[:, None] | outside_right) * np.uint8(0xFF)
        records &= masks[left, right]
        records[:, self.key_size - 2], records[:, self.key_size - 1] = left, right
        return records

    def _reach(self, records: np.ndarray) -> np.ndarray:
        return records[:, self.key_size - 2 : self.key_size].T.astype(np.int64)

    def _tail(self, records: np.ndarray) -> np.ndarray:
        return records[:, self.key_size :].view(">u8")
