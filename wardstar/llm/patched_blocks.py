"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Block layout (all numbers are little-endian):

    minimum (4 bytes) | width (1) | exception count (1) | bytes per exception (1)
    the low `width` bits of each value after subtracting the minimum (16 * width bytes)
    for each value that needs more bits, its position (1 byte) and its high bits
"""

from __future__ import annotations

import math

import numpy as np

from wardstar.llm.batches import offsets, concat_ranges

BLOCK_SIZE = 128

# Each block uses the smallest bit width that fits this fraction of its values.
PERCENTILE = 0.9

_HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _sliding_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view in which row i holds the `size` bytes starting at offset i."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's size excluding exceptions and its size per exception entry, in bytes."""
    return _HEADER.itemsize + headers["width"].astype(np.int64) * (
        BLOCK_SIZE // 8
    ), headers["exception_bytes"] + np.int64(1)


def _locate_exceptions(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    packed_sizes, entry_sizes = _sizes(headers)
    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    return block_idx, (block_offsets + packed_sizes)[block_idx] + entry_sizes[
        block_idx
    ] * concat_ranges(0, headers["exceptions"])


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. A partial final block is padded with its last value."""
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_lengths(
        sorted_blocks[:, max(math.ceil(percentile * BLOCK_SIZE) - 1, 0)]
        - sorted_blocks[:, 0]
    )
    blocks -= sorted_blocks[:, :1]
    overflow = blocks >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(overflow, axis=1)
    headers["exception_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - headers["width"] + 7
    ) // 8

    packed_sizes, entry_sizes = _sizes(headers)
    block_sizes = packed_sizes + entry_sizes * headers["exceptions"]
    data = np.zeros(block_sizes.sum(), np.uint8)
    block_offsets = offsets(block_sizes)[:-1]
    _sliding_byte_windows(data, _HEADER.itemsize)[block_offsets] = headers.view(
        np.uint8
    ).reshape(len(headers), -1)
    for width in np.setdiff1d(headers["width"], [0]).tolist():
        matching_idx = np.flatnonzero(headers["width"] == width)
        bits = np.unpackbits(
            blocks[matching_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        low_bits = np.packbits(bits, bitorder="little").reshape(len(matching_idx), -1)
        _sliding_byte_windows(data, low_bits.shape[1])[
            block_offsets[matching_idx] + _HEADER.itemsize
        ] = low_bits

    block_idx, exception_offsets = _locate_exceptions(headers, block_offsets)
    exception_idx = np.flatnonzero(overflow)
    data[exception_offsets], high_bits = (
        exception_idx % BLOCK_SIZE,
        overflow.ravel()[exception_idx],
    )
    for byte_idx in range(4):
        has_byte = headers["exception_bytes"][block_idx] > byte_idx
        data[exception_offsets[has_byte] + 1 + byte_idx] = (
            high_bits[has_byte] >> 8 * byte_idx
        ) & 0xFF
    return data, block_sizes


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets."""
    if not len(block_offsets):
        return np.empty(0, "<u4")
    headers = (
        _sliding_byte_windows(data, _HEADER.itemsize)[block_offsets]
        .view(_HEADER)
        .ravel()
    )
    blocks = np.zeros((len(block_offsets), BLOCK_SIZE), "<u4")
    for width in np.setdiff1d(headers["width"], [0]).tolist():
        matching_idx = np.flatnonzero(headers["width"] == width)
        low_bits = _sliding_byte_windows(data, width * BLOCK_SIZE // 8)[
            block_offsets[matching_idx] + _HEADER.itemsize
        ]
        bits = np.zeros((len(matching_idx) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(low_bits, bitorder="little").reshape(-1, width)
        blocks[matching_idx] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    block_idx, exception_offsets = _locate_exceptions(headers, block_offsets)
    high_bits = np.zeros(len(exception_offsets), "<u4")
    for byte_idx in range(4):
        has_byte = headers["exception_bytes"][block_idx] > byte_idx
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte_idx].astype("<u4")
            << 8 * byte_idx
        )
    blocks[block_idx, data[exception_offsets]] |= (
        high_bits << headers["width"][block_idx]
    )
    return (blocks + headers["minimum"][:, None]).ravel()
