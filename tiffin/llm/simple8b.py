"""Simple-8b encoding of integer sequences (Anh and Moffat, "Index compression using 64-bit words").

The top four bits of a word select how many values are packed into the other 60. Words never span blocks of `BLOCK_SIZE`
values, so any range can be decoded from the block offsets alone, and packing is vectorised across blocks. A value too
large for a word is escaped: it is stored in a side table, and the word holds its index with bit 59 set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 512

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_ESCAPE = 1 << 59
_MAGIC = b"SIMPLE8B"


class PackedIntegers(NamedTuple):
    """Simple-8b encoded integers. `block_offsets` holds each block's first word index, then the total word count."""

    block_offsets: np.ndarray
    escapes: np.ndarray
    words: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the magic number, the three array lengths and the three arrays as little-endian 64-bit words."""
        return b"".join(
            [
                _MAGIC,
                *(
                    np.asarray(part, "<u8").data
                    for part in ([len(part) for part in self], *self)
                ),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PackedIntegers:
        if len(data) < 32 or len(data) % 8 or data[:8] != _MAGIC:
            raise ValueError("not a Simple-8b file")
        lengths, body = np.split(np.frombuffer(data, "<u8", offset=8), [3])
        if lengths.sum() != len(body):
            raise ValueError("the Simple-8b file is cut short")
        return cls(*np.split(body, np.cumsum(lengths[:2]).tolist()))


def pack(values: np.ndarray) -> PackedIntegers:
    """Pack unsigned integers greedily, fitting as many as possible into each word."""
    escape_indices = np.flatnonzero(values >= _ESCAPE)
    escapes = values[escape_indices].astype(np.uint64)
    if len(escape_indices):
        values = values.copy()
        values[escape_indices] = _ESCAPE + np.arange(len(escape_indices))
    best_selectors = _best_selectors(values)
    starts = _word_starts(np.array(VALUES_PER_WORD, np.uint8).take(best_selectors))
    selectors = best_selectors.take(starts)
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts.take(word_indices)
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(VALUES_PER_WORD[selector] if BIT_WIDTHS[selector] else 0):
            payload |= values[slot:].take(value_offsets).astype(np.uint64) << (
                slot * BIT_WIDTHS[selector]
            )
        words[word_indices] |= payload
    return PackedIntegers(
        np.searchsorted(starts, [*range(0, len(values), BLOCK_SIZE), len(values)]),
        escapes,
        words,
    )


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    capacity = np.minimum(np.arange(BLOCK_SIZE, 0, -1), VALUES_PER_WORD[0]).astype(
        np.uint8
    )
    capacity = np.tile(capacity, len(values) // BLOCK_SIZE + 1)
    selectors = np.full(len(values), len(VALUES_PER_WORD) - 1, np.uint8)
    window_max = values
    for selector in reversed(range(len(VALUES_PER_WORD) - 1)):
        # The window size at most doubles each step, so two overlapping windows of the previous size cover the new one.
        shift = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        fits = (window_max < (1 << BIT_WIDTHS[selector])) & (
            capacity[: len(window_max)] >= VALUES_PER_WORD[selector]
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(steps: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(steps), bool)
    positions = np.arange(0, len(steps), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + steps[positions]
        positions = positions[(positions % BLOCK_SIZE != 0) & (positions < len(steps))]
    return np.flatnonzero(is_start)


def unpack(
    packed: PackedIntegers, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the values at positions `[start, stop)`, decoding only the blocks that contain them."""
    n_blocks = len(packed.block_offsets) - 1
    stop = n_blocks * BLOCK_SIZE if stop is None else stop
    start_block = min(start // BLOCK_SIZE, n_blocks)
    stop_block = min(-(-stop // BLOCK_SIZE), n_blocks)
    words = packed.words[
        int(packed.block_offsets[start_block]) : int(packed.block_offsets[stop_block])
    ]
    selectors = (words >> 60).astype(np.uint8)
    counts = np.array(VALUES_PER_WORD).take(selectors)
    starts = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        bit_width = BIT_WIDTHS[selector]
        value_offsets = starts.take(word_indices)
        payload = words.take(word_indices)
        for slot in range(VALUES_PER_WORD[selector] if bit_width else 0):
            values[slot:][value_offsets] = (payload >> (slot * bit_width)) & (
                (1 << bit_width) - 1
            )
    if len(packed.escapes):
        is_escaped = values >= _ESCAPE
        values[is_escaped] = packed.escapes[values[is_escaped] - _ESCAPE]
    return values[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]
