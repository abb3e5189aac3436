"""Word shingle sets and PartEnum signatures, such that any two similar sets share a signature.

Similar sets have similar sizes, so sets are grouped into size bands, and within a band two similar
sets differ in at most k shingles. Each band splits the shingle hash range into more than k / 2
partitions, so in at least one partition the two sets differ in at most one shingle. Each partition
is further split into three parts, and each pair of parts yields a signature: the hash of the set's
shingles in those parts. The signature that excludes the differing part is equal for both sets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feira.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from feira.llm.texts import Texts, Words

_NUM_PARTS = 3

# Maximum set size of each band, growing by a factor of 1.5.
_SIZE_BANDS = np.unique(np.ceil(1.5 ** np.arange(56)).astype(np.int64))

# Use more than the minimum number of partitions so that similar sets share several signatures.
_SLACK_FACTOR = 1.15


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes for each text in a batch, with per-text offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> ShingleSets:
        """Build shingles of ``width`` words; a shorter text with any words is a single shingle."""
        words = Words.of(texts)
        hashes, offsets = words.grams(width)
        for start, end in zip(offsets[:-1], offsets[1:]):
            hashes[start:end].sort()
        word_counts = np.diff(words.bounds)
        short_text_ids = np.flatnonzero((word_counts > 0) & (word_counts < width))
        word_indices = concat_ranges(
            words.bounds[short_text_ids], word_counts[short_text_ids]
        )
        positional_hashes = hash_rows(
            [words.hashes[word_indices], concat_ranges(0, word_counts[short_text_ids])]
        )
        short_text_hashes = np.add.reduceat(
            positional_hashes, lengths_to_offsets(word_counts[short_text_ids])[:-1]
        )
        hashes = np.insert(hashes, offsets[short_text_ids], short_text_hashes)
        text_ids = np.insert(
            offsets_to_segment_ids(offsets), offsets[short_text_ids], short_text_ids
        )
        unique_indices = find_run_offsets(hashes, text_ids)[:-1]
        return cls(
            hashes[unique_indices],
            lengths_to_offsets(
                np.bincount(text_ids[unique_indices], minlength=texts.size)
            ),
        )


def compute_signatures(
    sets: ShingleSets, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signatures, their set indices, and how many of them a similar set must share.

    A pair is matched in the band of its larger set, so each set emits signatures for every band
    that could contain a larger match. Signatures of empty parts would collide across unrelated
    sets. They are dropped if a similar set is guaranteed to share one of the remaining signatures,
    which is almost always the case.
    """
    sizes = np.diff(sets.bounds)
    min_band, max_band = (
        np.searchsorted(_SIZE_BANDS, size)
        for size in (sizes, sizes * 100 // threshold_pct)
    )
    bands_per_set = np.where(sizes > 0, max_band - min_band + 1, 0)
    set_ids = np.repeat(np.arange(len(sizes)), bands_per_set)
    band_ids = concat_ranges(min_band, bands_per_set)
    size = sizes[set_ids]
    max_size = _SIZE_BANDS[band_ids]
    num_partitions = (
        _SLACK_FACTOR * max_size * (100 - threshold_pct) / (100 + threshold_pct)
    ).astype(np.int64) + 2
    part_offsets = lengths_to_offsets(_NUM_PARTS * num_partitions)

    hashes = sets.hashes[concat_ranges(sets.bounds[set_ids], size)]
    part_ids = (hashes >> 33).view(np.int64) * np.repeat(
        _NUM_PARTS * num_partitions, size
    ) >> 31
    part_ids += np.repeat(part_offsets[:-1], size)
    part_sums = np.zeros(part_offsets[-1], np.uint64)
    is_nonempty = np.zeros(part_offsets[-1], np.int8)
    np.add.at(part_sums, part_ids, hashes)
    is_nonempty[part_ids] = 1
    partition_sums, nonempty_counts = (
        sum(a[i::_NUM_PARTS] for i in range(_NUM_PARTS))
        for a in (part_sums, is_nonempty)
    )

    # Changing all non-empty signatures of a partition takes two differences, or one if only one
    # part is non-empty. A similar set with n fewer differences than that total shares at least n.
    diffs_to_change_all = np.add.reduceat(
        np.minimum(nonempty_counts, 2), part_offsets[:-1] // _NUM_PARTS, dtype=int
    )
    max_diffs = np.minimum(
        size * (100 - threshold_pct) // threshold_pct,
        (size + max_size) * (100 - threshold_pct) // (100 + threshold_pct),
    )
    min_shared = diffs_to_change_all - max_diffs

    entry_ids = offsets_to_segment_ids(part_offsets)
    signature_indices = np.flatnonzero(
        (np.repeat(nonempty_counts, _NUM_PARTS) > is_nonempty)
        | (min_shared < 1)[entry_ids]
    )
    entry_ids = entry_ids[signature_indices]
    content_hashes = (
        partition_sums[signature_indices // _NUM_PARTS] - part_sums[signature_indices]
    )
    signatures = hash_rows(
        [
            (band_ids[entry_ids] << 40) + signature_indices - part_offsets[entry_ids],
            content_hashes,
        ]
    )
    return signatures, set_ids[entry_ids], np.maximum(min_shared, 1)[entry_ids]
