"""Detect benchmark contamination in training documents using winnowing fingerprints.

Documents and benchmark items are both fingerprinted with the minimum word n-gram hash in each
sliding window. A passage of ``window`` words covers a full window, so two texts that share it also
share a fingerprint and there are no false negatives. The two sides are joined on fingerprint, and
each match is verified by extending it word by word in both directions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, struct

from feira.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    merge_spans,
    offsets_to_segment_ids,
    concat_ranges,
    sliding_minimum,
)
from feira.llm.corpus import (
    join_annotations,
    persist_to_storage,
    text_digest,
    with_computed_columns,
    join_by_text_digest,
)
from feira.llm.texts import ALPHANUMERIC, Texts, Words

# A seed is a benchmark item's fingerprint plus the words of every window that contains it.
# ``before`` words precede the n-gram of length ``gram``; a match takes ``needed`` consecutive words.
_SEED_DDL = "fingerprint: bigint, gram: int, needed: int, before: int, words: binary"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 6
) -> DataFrame:
    """Annotate each document with the passages it shares with ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A passage is
    ``window`` consecutive words of an item, or the whole item if it is shorter. ``gram`` does not
    affect the result: longer n-grams produce more fingerprints but fewer false candidates.

    Adds ``n_words``; ``n_hit``, the number of words in matched passages; ``hit_spans``, their
    merged UTF-8 byte ranges; and ``items``, the matched item ids as sorted strings. Null and empty
    texts have no words in either input. Items with a null id are ignored, and rows that share an
    id count as one item. An empty benchmark produces no matches.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").dropna().distinct()
    items_with_seeds = with_computed_columns(
        items, partial(_build_seeds, window, gram), f"seeds array<struct<{_SEED_DDL}>>"
    )
    seeds = persist_to_storage(
        items_with_seeds.select("item_id", inline("seeds")).distinct()
    )
    # A narrower window selects a superset of the fingerprints, so the minimum width covers all items.
    widths = dict(seeds.groupBy("gram").agg(F.min(expr("needed - gram + 1"))).collect())

    fingerprints = with_computed_columns(
        docs.select("text"), partial(_compute_fingerprints, widths), "own array<bigint>"
    )
    keyed_fingerprints = fingerprints.select(text_digest().alias("key"), "own")
    seed_fingerprints = seeds.select("fingerprint").distinct()
    postings = keyed_fingerprints.selectExpr("key", "explode(own) AS fingerprint")
    matches = (
        join_annotations(postings, seed_fingerprints, "fingerprint")
        .distinct()
        .join(seeds, "fingerprint")
    )
    seeds_by_text = matches.groupBy("key").agg(
        collect_list(struct(*seeds.columns)).alias("seeds")
    )
    joined, seeds_col = join_by_text_digest(docs, seeds_by_text)
    output_schema = (
        "n_words bigint, n_hit bigint, hit_spans array<struct<start: int, end: int>>, "
        "items array<string>"
    )
    return with_computed_columns(
        joined, _extend_seed_matches, output_schema, seeds_col
    ).drop(seeds_col)


def winnow(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the indices of the minimum hashes in each text's sliding windows of size ``width``."""
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)
    )
    window_minima = np.zeros(len(hashes) + width - 1, np.uint64)
    window_minima[window_starts + width - 1] = sliding_minimum(hashes, width)[
        window_starts
    ]
    # A hash is >= the minimum of every window containing it, so only the largest minimum can equal it.
    return np.flatnonzero(~sliding_minimum(~window_minima, width) == hashes)


def _build_seeds(window: int, longest_gram: int, items: Texts) -> list:
    seeds = []
    for text in items.each():
        words = Words.of(Texts.of([text]), ALPHANUMERIC)
        min_match_words = max(min(window, len(words.hashes)), 1)
        gram = min(longest_gram, min_match_words)
        hashes, offsets = words.grams(gram)
        seeds.append([])
        for position in winnow(hashes, offsets, min_match_words - gram + 1).tolist():
            n_before = min(position, min_match_words - gram)
            context = words.hashes[
                position - n_before : position + min_match_words
            ].tobytes()
            seeds[-1].append(
                (
                    int(hashes.view(np.int64)[position]),
                    gram,
                    min_match_words,
                    n_before,
                    context,
                )
            )
    return [seeds]


def _compute_fingerprints(widths: dict[int, int], texts: Texts) -> list:
    words = Words.of(texts, ALPHANUMERIC)
    fingerprint_chunks = [np.zeros(0, np.uint64)]
    text_id_chunks = [np.zeros(0, np.int64)]
    for gram, width in widths.items():
        hashes, offsets = words.grams(gram)
        selected = winnow(hashes, offsets, width)
        fingerprint_chunks.append(hashes[selected])
        text_id_chunks.append(offsets_to_segment_ids(offsets)[selected])
    text_ids = np.concatenate(text_id_chunks)
    fingerprints = np.concatenate(fingerprint_chunks)[
        np.argsort(text_ids, kind="stable")
    ].view(np.int64)
    return [
        to_list_array(
            lengths_to_offsets(np.bincount(text_ids, minlength=texts.size)),
            fingerprints,
        )
    ]


def _extend_seed_matches(texts: Texts, seeds: pa.Array) -> tuple:
    words = Words.of(texts, ALPHANUMERIC)
    n_hit = np.zeros(texts.size, np.int64)
    spans = [[]] * texts.size
    items = [[]] * texts.size
    for row in np.flatnonzero(seeds.is_valid()):
        row_words = Words.of(
            Texts.of([texts.data[slice(*texts.bounds[row : row + 2])]]), ALPHANUMERIC
        )
        starts, ends, items[row] = _find_shared_passages(row_words, seeds[row].as_py())
        n_hit[row] = np.sum(ends - starts)
        spans[row] = list(
            zip(row_words.starts[starts].tolist(), row_words.ends[ends - 1].tolist())
        )
    return np.diff(words.bounds), n_hit, spans, items


def _find_shared_passages(
    words: Words, seeds: list[dict]
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Extend one text's seed matches and return the merged word spans and matched item ids."""
    ngram_index = {}
    for gram in {seed["gram"] for seed in seeds}:
        hashes = words.grams(gram)[0].view(np.int64)
        order = np.argsort(hashes)
        ngram_index[gram] = hashes[order], order
    max_end_by_start = np.zeros(len(words.hashes), np.int64)
    item_ids = set()
    for seed in seeds:
        hashes, order = ngram_index[seed["gram"]]
        low, high = (
            np.searchsorted(hashes, seed["fingerprint"], side)
            for side in ("left", "right")
        )
        hits, n_before = order[low:high], seed["before"]
        context = np.frombuffer(seed["words"], np.uint64)
        positions = hits[:, None] + np.arange(-n_before, len(context) - n_before)
        is_match = words.hashes.take(positions, mode="clip") == context
        is_match &= (positions >= 0) & (positions < len(words.hashes))
        starts = hits - is_match[:, :n_before][:, ::-1].cumprod(axis=1).sum(axis=1)
        ends = hits + is_match[:, n_before:].cumprod(axis=1).sum(axis=1)
        is_long_enough = ends - starts >= seed["needed"]
        if is_long_enough.any():
            np.maximum.at(
                max_end_by_start, starts[is_long_enough], ends[is_long_enough]
            )
            item_ids.add(seed["item_id"])
    starts = np.flatnonzero(max_end_by_start)
    return *merge_spans(starts, max_end_by_start[starts]), sorted(item_ids)
