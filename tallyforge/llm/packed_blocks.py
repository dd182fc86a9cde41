"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block of 256 values has its minimum subtracted and is bit-packed at the width that fits a given
percentile of the values. Larger values are exceptions: their positions and overflowing high bits
are stored separately. All numbers are little-endian, and the sections are contiguous and unpadded:

========== ====================================================================================
header     value count (8 bytes), and the byte width of an exception's high bits (1 byte)
index      per block, plus an end sentinel: plane offset, exception offset, minimum (4 bytes each)
planes     per block, one bit plane per bit of its width, least significant first (32 bytes each)
exceptions position in the block (1 byte) and high bits, ordered by block
========== ====================================================================================
"""

import math

import numpy as np

from tallyforge.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype([("count", "<u8"), ("high_bytes", "u1")])
_INDEX_DTYPE = np.dtype([("plane", "<u4"), ("exception", "<u4"), ("minimum", "<u4")])
_BIT_PLANE_DTYPE = np.dtype(("u1", BLOCK_SIZE // 8))


def _make_exception_dtype(high_bytes: int) -> np.dtype:
    return np.dtype([("place", "u1"), ("high", f"<u{high_bytes}")])


def encode_pfor(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode values so that at least ``percentile`` percent of each block fits its bit width."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    bit_widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1].astype(
        np.uint32
    )

    plane_offsets = lengths_to_offsets(bit_widths)
    planes = np.empty(plane_offsets[-1], _BIT_PLANE_DTYPE)
    for bit in range(bit_widths.max(initial=0)):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        active_blocks = np.flatnonzero(bit_widths > bit)
        planes[plane_offsets[active_blocks] + bit] = np.packbits(
            byte[active_blocks] & (1 << bit % 8), 1, "little"
        )

    blocks >>= bit_widths[:, None]
    block_indices, positions = np.nonzero(blocks)
    high_bytes = np.min_scalar_type(blocks.max(initial=0)).itemsize
    exceptions = np.rec.fromarrays(
        [positions, blocks[block_indices, positions]], _make_exception_dtype(high_bytes)
    )
    exception_offsets = np.searchsorted(block_indices, np.arange(len(blocks) + 1))
    index = np.rec.fromarrays(
        [plane_offsets, exception_offsets, np.append(minimums, 0)], _INDEX_DTYPE
    )
    header = np.array((len(values), high_bytes), _HEADER_DTYPE)
    return b"".join(
        section.tobytes() for section in (header, index, planes, exceptions)
    )


class PackedValues:
    """Random-access reader for PFOR data that decodes only the blocks overlapping a slice."""

    def __init__(self, data: bytes | memoryview):
        self.count, high_bytes = np.frombuffer(data, _HEADER_DTYPE, 1)[0].item()
        offset = _HEADER_DTYPE.itemsize
        self.index = np.frombuffer(
            data, _INDEX_DTYPE, -(-self.count // BLOCK_SIZE) + 1, offset
        )
        num_planes, num_exceptions, _ = self.index[-1].item()
        offset += self.index.nbytes
        self._planes = np.frombuffer(data, _BIT_PLANE_DTYPE, num_planes, offset)
        offset += self._planes.nbytes
        self._exceptions = np.frombuffer(
            data, _make_exception_dtype(high_bytes), num_exceptions, offset
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} is not within {self.count} values")
        index = self.index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        bit_widths = np.diff(index["plane"])
        low_bytes = np.zeros((4, len(bit_widths), BLOCK_SIZE), np.uint8)
        for bit in range(bit_widths.max(initial=0)):
            active_blocks = np.flatnonzero(bit_widths > bit)
            bits = np.unpackbits(
                self._planes[index["plane"][active_blocks] + bit], 1, bitorder="little"
            )
            low_bytes[bit // 8, active_blocks] |= bits * np.uint8(1 << bit % 8)
        blocks = np.stack(list(low_bytes), axis=-1).view("<u4")[..., 0]

        exceptions = self._exceptions[index["exception"][0] : index["exception"][-1]]
        block_indices = np.repeat(
            np.arange(len(bit_widths)), np.diff(index["exception"])
        )
        blocks[block_indices, exceptions["place"]] |= (
            exceptions["high"] << bit_widths[block_indices]
        )
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
