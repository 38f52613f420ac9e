"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers (Zukowski et al., 2006).

A block stores 128 values as deltas from its minimum. The deltas are bit-packed at the width required by a
chosen percentile. The few that need more bits are exceptions, whose high bits are stored separately:

=================  ===========================================================
4 bytes            the minimum, little-endian
3 bytes            ``width`` in bits, ``count`` of exceptions, ``size`` in bytes
16 x width bytes   one plane per low bit, with one bit for each value
count bytes        the positions of the exceptions
size x count bytes their high bits: all lowest bytes, then all next bytes
=================  ===========================================================

Encoding and decoding both process blocks as rows of one padded matrix, with a mask selecting the stored bytes.
"""

import math

import numpy as np

BLOCK_VALUES = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("size", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks of a non-empty array and their sizes. The last block is padded with the last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_VALUES * percentile / 100) - 1]
        - sorted_blocks[:, 0]
    )
    headers["size"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - headers["width"] + 7
    ) // 8

    overflow = deltas >> headers["width"][:, None]
    block, position = np.nonzero(overflow)
    headers["count"] = np.bincount(block, minlength=len(blocks))
    exception_mask = _prefix_mask(headers["count"])
    positions = np.zeros(exception_mask.shape, np.uint8)
    high_bits = np.zeros(exception_mask.shape, np.uint32)
    positions[exception_mask], high_bits[exception_mask] = (
        position,
        overflow[block, position],
    )

    planes = [
        np.packbits((deltas >> bit).astype(np.uint8) & 1, axis=1)
        for bit in range(headers["width"].max())
    ]
    high_bytes = [
        (high_bits >> 8 * byte).astype(np.uint8)
        for byte in range(headers["size"].max())
    ]
    stored_mask = np.hstack(_stored_byte_masks(headers))
    padded = np.hstack(
        [
            headers.view(np.uint8).reshape(len(blocks), -1),
            *planes,
            positions,
            *high_bytes,
        ]
    )
    return padded[stored_mask].tobytes(), stored_mask.sum(axis=1)


def decode_blocks(content: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks that start at ``block_offsets`` and span all of ``content``."""
    data = np.frombuffer(content, np.uint8)
    headers = data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    section_masks = _stored_byte_masks(headers)
    stored_mask = np.hstack(section_masks)
    padded = np.zeros(stored_mask.shape, np.uint8)
    padded[stored_mask] = data
    _, planes, positions, *high_bytes = np.hsplit(
        padded, np.cumsum([mask.shape[1] for mask in section_masks])[:-1]
    )

    values = np.repeat(headers["minimum"], BLOCK_VALUES).reshape(-1, BLOCK_VALUES)
    for bit in range(headers["width"].max()):
        plane = planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
        values += (
            np.unpackbits(plane.ravel()).reshape(values.shape).astype(np.uint32) << bit
        )
    block, slot = np.nonzero(_prefix_mask(headers["count"]))
    for byte, byte_plane in enumerate(high_bytes):
        shift = headers["width"][block] + 8 * byte
        values[block, positions[block, slot]] += (
            byte_plane[block, slot].astype(np.uint32) << shift
        )
    return values.ravel()


def _stored_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return one mask per section of the padded matrix, marking the bytes that each block stores."""
    exception_mask = _prefix_mask(headers["count"])
    return [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
        np.repeat(_prefix_mask(headers["width"]), _PLANE_BYTES, axis=1),
        exception_mask,
        *[
            exception_mask & (headers["size"][:, None] > byte)
            for byte in range(headers["size"].max())
        ],
    ]


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.max()) < counts[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
