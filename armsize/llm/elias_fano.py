"""Elias-Fano encoding of a non-decreasing sequence, with random access via select.

Each of n values up to u is split into its ``floor(log2(u / n))`` low bits, stored verbatim, and its
high part h, which sets bit ``h + i`` of a bit vector for the i-th value. This takes fewer than
``2 + ceil(log2(u / n))`` bits per value. A directory stores the number of set bits before each
256-bit block, so the i-th set bit can be located without scanning other blocks.
"""

from __future__ import annotations

import struct

import numpy as np

from armsize.llm.arrays import lengths_to_offsets

# Header fields: value count, number of high-bit blocks, and low bits per value.
_HEADER = "<IIB"
_BLOCK_BITS = 256


def encode_sequence(values: np.ndarray) -> bytes:
    """Encode the sequence as a header, select directory, high bits and low bits."""
    values = np.asarray(values, np.int64)
    if (np.diff(values, prepend=0) < 0).any():
        raise ValueError("values must not be negative or decrease")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    num_blocks = ((max_value >> low_bits) + count) // _BLOCK_BITS + 1
    high = np.zeros(num_blocks * _BLOCK_BITS, bool)
    high[(values >> low_bits) + np.arange(count)] = True
    directory = lengths_to_offsets(high.reshape(num_blocks, _BLOCK_BITS).sum(axis=1))[
        :-1
    ]
    low = (values[:, None] >> np.arange(low_bits) & 1).astype(bool)
    packed = [np.packbits(bits, bitorder="little").tobytes() for bits in (high, low)]
    header = struct.pack(_HEADER, count, num_blocks, low_bits)
    return b"".join([header, directory.astype("<u4").tobytes(), *packed])


class EliasFano:
    """A view of an encoded sequence that decodes only the requested values."""

    def __init__(self, encoded: bytes | memoryview) -> None:
        self._count, num_blocks, self._low_bits = struct.unpack_from(_HEADER, encoded)
        header_size = struct.calcsize(_HEADER)
        self._set_before = np.frombuffer(encoded, "<u4", num_blocks, header_size)
        bits = np.frombuffer(
            encoded, np.uint8, offset=header_size + self._set_before.nbytes
        )
        high, self._low = np.split(bits, [num_blocks * _BLOCK_BITS // 8])
        self._high = high.reshape(num_blocks, -1)

    def __len__(self) -> int:
        return self._count

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given 0-based positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        block = np.searchsorted(self._set_before, positions.astype("<u4"), "right") - 1
        bits = np.unpackbits(self._high[block], axis=1, bitorder="little")
        rank_in_block = positions - self._set_before[block]
        offset_in_block = (
            bits.cumsum(axis=1, dtype=np.int16) <= rank_in_block[:, None]
        ).sum(axis=1)
        high = block * _BLOCK_BITS + offset_in_block - positions
        shifts = np.arange(self._low_bits)
        bit_offsets = positions[:, None] * self._low_bits + shifts
        low = ((self._low[bit_offsets >> 3] >> (bit_offsets & 7) & 1) << shifts).sum(
            axis=1
        )
        return high << self._low_bits | low
