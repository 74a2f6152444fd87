"""Elias-Fano encoding of sorted integers: stores n values below u in about n * (2 + log2(u / n)) bits.

The low bits of each value are bit-packed. The high bits are unary-coded, so value i is recovered from the position of
the i-th set bit. The position of every 256th set bit is sampled, so a lookup only scans from the preceding sample.
"""

import struct

import numpy as np

_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_TYPE = np.dtype("<u4")
_ONES_PER_SAMPLE = 256


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of unsigned integers."""
    values, count = values.astype("<u8"), len(values)
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )[:, :low_width]
    set_bits = (values >> low_width).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(set_bits[-1] + 1, np.uint8)
    high_bits[set_bits] = 1
    samples = set_bits[::_ONES_PER_SAMPLE].astype(_SAMPLE_TYPE)
    packed = (np.packbits(bits, bitorder="little") for bits in (low_bits, high_bits))
    return b"".join([struct.pack(_HEADER, count, low_width), samples, *packed])


class EliasFanoReader:
    """Provides random access to an Elias-Fano sequence without decoding all of it."""

    def __init__(self, encoded: bytes):
        self._count, self._low_width = struct.unpack_from(_HEADER, encoded)
        self._samples = np.frombuffer(
            encoded, _SAMPLE_TYPE, -(-self._count // _ONES_PER_SAMPLE), _HEADER_BYTES
        )
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._lows, self._highs = np.split(
            bits, [-(-self._count * self._low_width // 8)]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, in time proportional to the size of the range."""
        sample = start // _ONES_PER_SAMPLE
        next_sample = -(-stop // _ONES_PER_SAMPLE)
        first_bit = int(self._samples[sample])
        end_bit = (
            int(self._samples[next_sample])
            if next_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        set_bits = np.flatnonzero(_unpack_bits(self._highs, first_bit, end_bit))[
            start % _ONES_PER_SAMPLE :
        ][: stop - start]
        highs = (set_bits + first_bit - np.arange(start, stop)).astype(np.uint64)
        width = self._low_width
        low_bits = _unpack_bits(self._lows, start * width, stop * width).reshape(
            stop - start, width
        )
        return highs << width | low_bits @ (1 << np.arange(width, dtype=np.uint64))


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
