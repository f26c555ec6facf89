"""Bit packing for unsigned integers up to 32 bits wide, stored contiguously with the least significant bit first.

A group of eight values occupies exactly ``bits`` bytes. In a matrix with one group per row, each position in the group
maps to fixed byte columns, so packing and unpacking need only a few vectorised shifts.
"""

from collections.abc import Iterator

import numpy as np


def bits_for(id_count: int) -> int:
    """Return the minimum bit width needed to represent ``id_count`` distinct ids."""
    return max(1, (id_count - 1).bit_length())


def packed_size(count: int, bits: int) -> int:
    """Return the size in bytes of ``count`` packed values."""
    return -(-count * bits // 8)


def pack_bits(values: np.ndarray, bits: int) -> bytes:
    """Pack ``values`` into bytes. All values must be less than ``2 ** bits``."""
    if len(values) and int(values.max()) >> bits:
        raise ValueError(f"{values.max()} does not fit in {bits} bits")
    groups = np.pad(values, (0, -len(values) % 8)).astype(np.uint64).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for position, shift, columns in _layout(bits):
        shifted = groups[:, position] << shift
        for index, column in enumerate(columns):
            packed[:, column] |= (shifted >> np.uint64(8 * index)).astype(np.uint8)
    return packed.tobytes()[: packed_size(len(values), bits)]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ``count`` values from the output of ``pack_bits`` as unsigned 32-bit integers."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % bits)).reshape(
        -1, bits
    )
    groups = np.empty((len(packed), 8), "<u4")
    for position, shift, columns in _layout(bits):
        shifted = np.zeros(len(packed), np.uint64)
        for index, column in enumerate(columns):
            shifted |= packed[:, column].astype(np.uint64) << np.uint64(8 * index)
        groups[:, position] = (shifted >> shift) & np.uint64(2**bits - 1)
    return groups.ravel()[:count]


def _layout(bits: int) -> Iterator[tuple[int, np.uint64, range]]:
    """Yield the position, bit offset within the first byte, and byte range of each of a group's eight values."""
    for position in range(8):
        first_byte, shift = divmod(position * bits, 8)
        yield position, np.uint64(shift), range(
            first_byte, packed_size(position + 1, bits)
        )
