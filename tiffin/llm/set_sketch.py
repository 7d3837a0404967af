"""Shingle sets and their SetSketch registers (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog").

Each element seeds a sequence of points with exponentially distributed gaps, each assigned to a random register. A
register stores its minimum point, quantised to one byte on a log scale. Similar sets agree on most registers, and the
sketch of a union is the element-wise maximum of the registers.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.batches import (
    hash_strings,
    sizes_to_offsets,
    splitmix64_mix,
    split_words,
)

N_REGISTERS = 256
# With this base and rate, one-byte registers cover cardinalities from 1 to about a billion.
BASE, RATE = 1.1, 20.0

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_POINTS_PER_STEP = 1 << 15
_SIMILARITY_GRID = np.linspace(0, 1, 51)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return the sorted 64-bit hashes of each text's distinct `shingle_size`-word shingles, after ASCII lower-casing.

    A text with fewer words produces a single shingle containing them all, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    n_words = np.bincount(words.rows, minlength=len(texts))
    words_remaining = np.cumsum(n_words)[words.rows] - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = shingles * _GOLDEN_GAMMA + np.roll(hashes, -offset) * (
            words_remaining > offset
        )
    is_start = words_remaining >= np.minimum(n_words, shingle_size)[words.rows]
    shingles = splitmix64_mix(shingles[is_start]).view(np.int64)
    rows = words.rows[is_start]
    for start, end in pairwise(sizes_to_offsets(np.bincount(rows)).tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows[is_first], minlength=len(texts))),
        shingles[is_first],
    )


def compute_registers(sets: pa.ListArray) -> np.ndarray:
    """Return one row of `N_REGISTERS` bytes per set, all zeros for an empty set."""
    elements = sets.flatten().to_numpy().view(np.uint64)
    set_indices = pc.list_parent_indices(sets).to_numpy()
    minima = np.full((len(sets), N_REGISTERS), np.inf)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        n_points = min(max(_POINTS_PER_STEP // len(elements), 1), N_REGISTERS)
        bits = splitmix64_mix(
            elements
            + _GOLDEN_GAMMA
            * np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)[:, None]
        )
        points = np.log(((bits >> 12).view(np.int64) + 0.5) / (1 << 52)) / (
            -RATE * N_REGISTERS
        )
        for row in points:
            last_points = np.add(last_points, row, out=row)
        flat_indices = set_indices * N_REGISTERS + (
            bits.view(np.int64) & (N_REGISTERS - 1)
        )
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        # Once an element's last point exceeds every minimum of its set, it can no longer update any register.
        active = np.flatnonzero(last_points < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = last_points[active]
        n_drawn = n_drawn + n_points
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 255).astype(np.uint8)


def merge_registers(registers: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of their union."""
    return registers.max(axis=0, initial=0)


def estimate_similarity(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity between `sketch` and each of `other_sketches`, to within 0.01.

    The likelihood models the counts of greater, smaller and equal registers, given the set sizes. All sets must be
    non-empty.
    """
    n_greater = (sketch > other_sketches).sum(axis=1, keepdims=True)
    n_smaller = (sketch < other_sketches).sum(axis=1, keepdims=True)
    size_fraction = (size / (size + other_sizes))[:, None]
    similarity = (
        _SIMILARITY_GRID
        * (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[:, None]
    )
    p_greater = _greater_register_probability(
        size_fraction - (1 - size_fraction) * similarity
    )
    p_smaller = _greater_register_probability(
        1 - size_fraction - size_fraction * similarity
    )
    log_likelihood = n_greater * np.log(p_greater) + n_smaller * np.log(p_smaller)
    log_likelihood += (N_REGISTERS - n_greater - n_smaller) * np.log(
        np.maximum(1 - p_greater - p_smaller, 1e-12)
    )
    return similarity[np.arange(len(other_sketches)), log_likelihood.argmax(axis=1)]


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return np.maximum(
        -np.log(1 - exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-12
    )
