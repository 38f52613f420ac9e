"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints
in block ``b``. Distance counters use the same layout, one word per counter bit, so that a few bitwise
operations update 64 distances at once.
"""

from collections.abc import Iterator

import numpy as np

from cardsieve.llm.arrays import lengths_to_offsets

LANES = 64

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_ROUND = 8
_COMPARISONS_PER_BATCH = 16_384


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs ``i < j < stops[i]`` with Hamming distance at most ``radius``, in bounded-size batches."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    offsets = lengths_to_offsets(
        np.where(stops > starts, (stops - 1) // LANES - starts // LANES + 1, 0)
    )
    for batch_start in range(0, offsets[-1], _COMPARISONS_PER_BATCH):
        comparison_ids = np.arange(
            batch_start, min(batch_start + _COMPARISONS_PER_BATCH, offsets[-1])
        )
        probes = np.searchsorted(offsets, comparison_ids, side="right") - 1
        blocks = starts[probes] // LANES + comparison_ids - offsets[probes]
        lane_mask = _lane_mask_from(starts[probes] - blocks * LANES) & ~_lane_mask_from(
            stops[probes] - blocks * LANES
        )
        hits, lanes = _match_within_radius(
            planes, fingerprints[probes], blocks, lane_mask, radius
        )
        yield probes[hits], blocks[hits] * LANES + lanes


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one word per block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the ``active`` lanes of its block. Return the matching comparison and lane indices."""
    num_digits = max(radius.bit_length(), 1)
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = 2**num_digits - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES * (bias >> digit & 1))
        for digit in range(num_digits)
    ]
    ids = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> bit & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the least significant counter bit and emits a single carry.
        half_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | half_sum & counter[0]
        counter[0] ^= half_sum
        for digit in range(1, num_digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        active = active & ~carry
        if (plane + 2) % _PLANES_PER_ROUND == 0:
            keep_idx = np.flatnonzero(active)
            ids, probes, blocks, active, *counter = (
                arr[keep_idx] for arr in (ids, probes, blocks, active, *counter)
            )
            if not len(keep_idx):
                break
    hits, lanes = np.nonzero(_unpack_bits(active))
    return ids[hits], lanes


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES << lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
