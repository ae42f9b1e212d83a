"""Fuzzy join keys from the binary Golay code: fingerprints a few bits apart always share a key.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding a fingerprint segment and each of its single-bit flips gives the indices of one
to six nearby codewords.

For distance 2, a fingerprint is split into three segments, at least one of which must match
exactly. A key combines one exact segment with a nearby codeword for each of the others. Two
fingerprints within distance 2 are each at most one flip from a common midpoint, and both emit that
midpoint's key. Keys carry about 45 bits, so unrelated fingerprints rarely collide even among
billions.

For distance 3, at least one of the four quarters must match exactly, and two segments are taken
from the remaining bits. Either each segment differs by at most two bits, so they share nearby
codewords, or one also matches exactly. This needs about five times as many keys, of about 40 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

MAX_DISTANCE = 3

CODE_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
QUARTER_BITS = 16
MAX_NEARBY_CODEWORDS = 6


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _errors_by_syndrome()[_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: pa.Array, max_distance: int = 2) -> pa.Array:
    """Return the distinct keys of each 64-bit fingerprint: at most 33, or 152 for distance 3."""
    generate_keys = _keys_for_two_bits if max_distance <= 2 else _keys_for_three_bits
    keys = np.sort(np.hstack(list(generate_keys(fingerprints.to_numpy()[:, None]))))
    is_new = np.diff(keys, prepend=-1) > 0
    offsets = np.concatenate([[0], np.cumsum(is_new.sum(axis=1))])
    return pa.ListArray.from_arrays(offsets, keys[is_new])


def _keys_for_two_bits(values: np.ndarray) -> Iterator[np.ndarray]:
    segments = [values >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    nearby = [
        _nearby_codewords(bits, width)
        for bits, (_, width) in zip(segments, SEGMENTS, strict=True)
    ]
    for exact_idx, segment in enumerate(segments):
        first, second = (
            indices
            for other_idx, indices in enumerate(nearby)
            if other_idx != exact_idx
        )
        prefix = (exact_idx << CODE_BITS | segment) << 2 * INDEX_BITS
        yield prefix | first << INDEX_BITS | second[:, :1]
        yield prefix | first[:, :1] << INDEX_BITS | second


def _keys_for_three_bits(values: np.ndarray) -> Iterator[np.ndarray]:
    for rotation in range(4):
        rotated = np.roll(values.view(np.uint16), rotation, axis=1).view(np.int64)
        quarter = rotated & (1 << QUARTER_BITS) - 1
        segments = [
            rotated >> QUARTER_BITS + offset & (1 << CODE_BITS) - 1
            for offset in (0, CODE_BITS)
        ]
        first, second = (
            _deduplicate_indices(_nearby_codewords(segment, CODE_BITS))
            for segment in segments
        )
        index_pairs = first.repeat(
            MAX_NEARBY_CODEWORDS, axis=1
        ) << INDEX_BITS | np.tile(second, MAX_NEARBY_CODEWORDS)
        for key_type, suffix in enumerate([index_pairs, *segments], 3 * rotation):
            yield (key_type << QUARTER_BITS | quarter) << 2 * INDEX_BITS | suffix


def _nearby_codewords(segments: np.ndarray, width: int) -> np.ndarray:
    """Decode each segment and all its single-bit flips into one row of codeword indices."""
    return decode(segments ^ np.array([0, *(1 << bit for bit in range(width))]))


def _deduplicate_indices(indices: np.ndarray) -> np.ndarray:
    """Deduplicate each row into `MAX_NEARBY_CODEWORDS` columns, padding with the row minimum."""
    sorted_indices = np.sort(indices)
    is_new = np.diff(sorted_indices, prepend=-1) > 0
    return np.sort(np.where(is_new, sorted_indices, sorted_indices[:, :1]))[
        :, -MAX_NEARBY_CODEWORDS:
    ]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial over GF(2)."""
    for bit in reversed(range(CHECK_BITS, CODE_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Return the 2,048 error patterns of up to three bits, indexed by their unique syndromes."""
    error_positions = [
        bits for n_bits in range(4) for bits in combinations(range(CODE_BITS), n_bits)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return errors[np.argsort(_syndromes(errors))]
