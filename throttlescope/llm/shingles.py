"""Vectorized hashing of words and shingles for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Multipliers of the public SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map each value through a seeded pseudorandom permutation of the 64-bit integers."""
    values = values + np.uint64((seed + 1) * int(_GOLDEN_GAMMA) % 2**64)
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> 30
        values *= multiplier
    return values ^ (values >> 31)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` hashes in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix(hashes[:-step], current_width) + hashes[step:]
        current_width += step
    return hashes


@dataclass(frozen=True)
class Words:
    """Word hashes and offsets for a batch of texts, stored as flat arrays.

    The words of text n are at `bounds[n]:bounds[n + 1]`. Words are split on ASCII whitespace, and
    A-Z is lowercased before hashing. `starts` and `ends` are byte offsets into each word's text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        raw_texts = texts.to_pylist()
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in raw_texts)])
        joined = b" ".join([b"", *raw_texts, b" " * 8]).lower()
        data = np.frombuffer(joined, np.uint8)
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        bounds = np.searchsorted(starts, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        return cls(
            _word_hashes(joined, starts, ends),
            starts - base_offsets,
            ends - base_offsets,
            bounds,
        )


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the position-dependent hashes of its 8-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk_idx = np.cumsum(chunk_counts) - chunk_counts
    offsets = np.repeat(starts - 8 * first_chunk_idx, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - offsets).view(np.uint64)
    chunks = uint64_view[offsets] << (8 * (8 - np.minimum(remaining_bytes, 8)))
    return np.add.reduceat(
        mix(chunks + remaining_bytes * _GOLDEN_GAMMA), first_chunk_idx
    )
