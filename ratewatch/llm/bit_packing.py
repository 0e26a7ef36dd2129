"""Fixed-width packing of unsigned integers of 1 to 32 bits, least significant bit first."""

from __future__ import annotations

import numpy as np


def required_bit_width(n_values: int) -> int:
    """Return the minimum bit width needed to represent every value below ``n_values``."""
    return max(n_values - 1, 1).bit_length()


def packed_size(count: int, width: int) -> int:
    return (count * width + 7) // 8


def pack(values: np.ndarray, width: int) -> bytes:
    """Bit-pack values, storing value ``i`` at bit ``i * width`` and zero-padding the last byte."""
    if not 1 <= width <= 32:
        raise ValueError("The width must be 1 to 32 bits.")
    if len(values) and not 0 <= values.min() <= values.max() < 1 << width:
        raise ValueError(f"A value does not fit into {width} bits.")
    packed = np.zeros(packed_size(len(values), width) + 8, np.uint8)
    for lane, byte_offset, shift in _lanes(len(values), width):
        shifted = values[lane::8].astype("<u8") << shift
        byte_planes = shifted.view(np.uint8).reshape(-1, 8).T
        for i, plane in enumerate(byte_planes[: packed_size(1, shift + width)]):
            packed[byte_offset + i :: width][: len(plane)] |= plane
    return packed[:-8].tobytes()


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values as unsigned 32-bit integers."""
    if len(packed) < packed_size(count, width):
        raise ValueError(
            f"{len(packed)} bytes cannot hold {count} values of {width} bits."
        )
    padded = bytes(packed) + bytes(8)
    values = np.empty(count, "<u4")
    for lane, byte_offset, shift in _lanes(count, width):
        words = np.ndarray(
            values[lane::8].shape, "<u8", padded, byte_offset, strides=(width,)
        )
        values[lane::8] = (words >> shift) & ((1 << width) - 1)
    return values


def _lanes(count: int, width: int) -> list[tuple[int, int, int]]:
    """Return ``(lane, byte_offset, shift)`` for each of up to eight lanes.

    Eight values fill exactly ``width`` bytes, so every eighth value has the same bit shift.
    """
    return [(lane, *divmod(lane * width, 8)) for lane in range(min(count, 8))]
