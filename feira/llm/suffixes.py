"""Suffix array construction over bytes or word hashes using bucket-pointer refinement."""

from __future__ import annotations

import numpy as np

from feira.llm.arrays import find_run_offsets
from feira.llm.texts import uint64_windows


def sort_suffixes(
    data: bytes | np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted to ``depth`` bytes, and each position's bucket pointer.

    A bucket is a range of suffixes that share the prefix sorted so far, and a position's pointer is
    the exclusive end of its bucket. Initial buckets are keyed by 8-byte q-grams. Each pass sorts
    the non-singleton buckets by the pointer at a fixed offset, then updates their pointers. The
    next pass reads the updated pointers, so the sorted depth doubles each time. On return, two
    full ``depth``-byte substrings are equal if and only if their pointers are equal.

    For an array of word hashes, ``depth`` is in words and initial buckets are keyed by one word.
    """
    if isinstance(data, np.ndarray):
        sorted_depth, keys = 1, data
    else:
        sorted_depth = min(8, depth)
        keys = uint64_windows(data).byteswap() >> 8 * (8 - sorted_depth)
    suffixes = np.argsort(keys)
    active_indices = np.arange(len(data))
    keys = keys[suffixes]
    pointers = np.zeros(len(data) + depth, np.uint32)
    while True:
        bounds = find_run_offsets(keys)
        sizes = np.diff(bounds)
        pointers[suffixes[active_indices]] = np.repeat(
            active_indices[bounds[1:] - 1] + 1, sizes
        )
        active_indices = active_indices[np.repeat(sizes > 1, sizes)]
        if sorted_depth == depth or not len(active_indices):
            return suffixes, pointers[: len(data)]
        offset = min(sorted_depth, depth - sorted_depth)
        positions = suffixes[active_indices]
        keys = (
            pointers[positions].astype(np.uint64) << 32 | pointers[positions + offset]
        )
        order = np.argsort(keys, kind="stable")
        suffixes[active_indices], keys = positions[order], keys[order]
        sorted_depth += offset
