"""Exact substring deduplication: remove every long repeated substring using suffix arrays.

The corpus's suffix array does not fit on one machine, so suffixes are first bucketed by minimizer:
the q-gram with the smallest hash in their first ``length`` bytes, which equal substrings share.
Adjacent suffixes usually have the same minimizer and are shuffled together as one text segment.

Single-segment buckets and exact duplicate segments are resolved immediately. For the remaining
buckets, tasks fetch the segment bytes and run bucket pointer refinement to a depth of ``length``. A
skewed bucket that is too large for one task, such as at the boundary of a very common passage, is
split across many. Each task emits one occurrence of every distinct substring, and these are
rebucketed by longer q-grams and finally by the full substring.

Repeated passages are found the same way, using 64-bit word hashes instead of bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from feira.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    to_list_array,
    merge_spans,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sliding_minimum,
)
from feira.llm.corpus import (
    persist_to_storage,
    text_digest,
    with_computed_columns,
    join_by_text_digest,
)
from feira.llm.parcels import required_shard_count
from feira.llm.suffixes import sort_suffixes
from feira.llm.texts import Texts, Words, uint64_windows
from feira.sources.parquet import materialize

# Maximum number of suffixes per segment, and the batch size for hashing q-grams.
_SUFFIXES_PER_SEGMENT = 1024
_HASH_BATCH_SIZE = 1 << 15

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SEGMENT_FIELDS_DDL = (
    "start: int, end: int, bucket: bigint, digest: binary, echo: boolean"
)
_SEGMENTS_DDL = f"pieces array<struct<{_SEGMENT_FIELDS_DDL}>>"


class _Symbols(NamedTuple):
    """Concatenated bytes or word hashes for a batch of texts, with per-text offsets."""

    data: bytes | np.ndarray
    bounds: np.ndarray
    words: Words | None = None

    def in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol ranges to byte ranges."""
        if self.words is None:
            return starts, ends
        return self.words.starts[starts], self.words.ends[ends - 1]


class _RepeatSpec(NamedTuple):
    """Minimum size of a repeat: ``length`` consecutive bytes, or words if ``of_words`` is set."""

    length: int
    of_words: bool = False

    @property
    def grams(self) -> list[int]:
        """The q-gram lengths used to bucket suffixes and then to rebucket oversized buckets."""
        return sorted(
            {max(self.length // 4, 1), self.length - self.length // 12, self.length}
        )

    def symbols(self, texts: Texts) -> _Symbols:
        """Return the texts as bytes or word hashes, matching the unit of ``length``."""
        if not self.of_words:
            return _Symbols(texts.data, texts.bounds)
        words = Words.of(texts, lower=False)
        return _Symbols(words.hashes, words.bounds, words)


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 400,
    passage_words: int | None = None,
    task_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are treated as UTF-8. Occurrences may be in any row, including overlapping ones in the
    same row, and all are removed; substrings never cross rows. ``task_bytes`` limits how much a
    task sorts at once and does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges) and ``kept``, the
    remaining bytes, which is binary because a span may split a character. Null texts are treated
    as empty, texts shorter than ``length`` are unchanged, and longer texts in duplicate rows are
    removed entirely.

    A duplicated passage of short words may be under ``length`` bytes. If ``passage_words`` is set,
    a second pass adds ``passage_spans``: the maximal input byte ranges covered by repeated
    sequences of that many words. Words are split on any ASCII whitespace and are case-sensitive.
    These spans are only reported; they do not affect what is removed.
    """
    if length < 1:
        raise ValueError("a repeated string has at least one byte")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a repeated passage has at least one word")
    spans = _find_maximal_spans(docs, _RepeatSpec(length), task_bytes)
    if passage_words:
        spans = spans.union(
            _find_maximal_spans(
                docs, _RepeatSpec(passage_words, of_words=True), task_bytes
            )
        )
    span = struct("start", "end")
    is_passage = col("of_words")
    span_lists = struct(
        collect_list(when(~is_passage, span)).alias("strings"),
        sort_array(collect_list(when(is_passage, span))).alias("passages"),
    )
    joined, spans_col = join_by_text_digest(
        docs, spans.groupBy("key").agg(span_lists.alias("spans"))
    )
    output_schema = (
        f"n_bytes bigint, n_removed bigint, removed_spans {_SPANS_TYPE}, kept binary"
    )
    deduplicated = with_computed_columns(
        joined, _remove_spans, output_schema, col(spans_col)["strings"]
    )
    if passage_words:
        passages = coalesce(col(spans_col)["passages"], array().cast(_SPANS_TYPE))
        deduplicated = deduplicated.withColumn("passage_spans", passages)
    return deduplicated.drop(spans_col)


def _find_maximal_spans(
    docs: DataFrame, repeat: _RepeatSpec, task_bytes: int
) -> DataFrame:
    """Return (key, start, end, of_words) rows for the maximal repeated byte ranges in each text."""
    texts = docs.select(col("text").cast("binary")).filter(
        F.length("text") >= repeat.length
    )
    spans = _find_repeated_spans(texts, repeat, repeat.grams, task_bytes)
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_spans = spans.withColumn("gap", col("start") > prev_max_end)
    runs = flagged_spans.withColumn("run", count_if("gap").over(window)).groupBy(
        "key", "run"
    )
    merged = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.select("key", "start", "end", lit(repeat.of_words).alias("of_words"))


def _find_repeated_spans(
    texts: DataFrame, repeat: _RepeatSpec, gram_sizes: Sequence[int], task_bytes: int
) -> DataFrame:
    """Return (key, start, end) rows that together cover all repeated substrings in the texts."""
    segments = _find_candidate_segments(texts, repeat, gram_sizes[0])
    distinct_segments = persist_to_storage(
        segments.groupBy("bucket", "digest", expr("end - start AS size")).agg(
            count("*").alias("copies"),
            F.min(struct("key", "start", "end")).alias("place"),
        )
    )
    duplicate_spans = distinct_segments.filter("copies > 1").selectExpr(
        "digest", "0 AS start", "size AS end"
    )

    # Only buckets with a non-duplicated segment need sorting. Each distinct segment is sorted once.
    bucket_stats = distinct_segments.groupBy("bucket").agg(
        expr("min(copies) = 1 AS open"),
        ((F.sum("size") > task_bytes) & lit(len(gram_sizes) > 1)).alias("crowded"),
    )
    segments_to_sort = distinct_segments.join(
        persist_to_storage(bucket_stats.filter("open")), "bucket"
    )
    segment_spans = duplicate_spans.union(
        _find_repeats_in_excerpts(
            _extract_excerpts(texts, segments_to_sort),
            repeat,
            gram_sizes[1:],
            task_bytes,
        )
    )
    joined = segments.join(
        persist_to_storage(segment_spans.toDF("digest", "first", "last")), "digest"
    )
    return joined.selectExpr(
        "key", "start + first AS start", "start + last AS end"
    ).distinct()


def _find_candidate_segments(
    texts: DataFrame, repeat: _RepeatSpec, gram: int
) -> DataFrame:
    """Return segment metadata (no bytes), excluding segments whose minimizer occurs only once."""
    segmented = with_computed_columns(
        texts, partial(_split_by_minimizer, repeat, gram), _SEGMENTS_DDL
    )
    segments = persist_to_storage(
        segmented.select(text_digest().alias("key"), "pieces").select(
            "key", inline("pieces")
        )
    )
    buckets = segments.groupBy("bucket").agg(
        expr("count(*) > 1 OR any(echo) AS recurs")
    )
    return persist_to_storage(
        segments.join(
            persist_to_storage(buckets.filter("recurs")), "bucket", "left_semi"
        )
    )


def _find_repeats_in_excerpts(
    excerpts: DataFrame,
    repeat: _RepeatSpec,
    remaining_gram_sizes: Sequence[int],
    task_bytes: int,
) -> DataFrame:
    """Return (digest, start, end) rows covering the substrings repeated among distinct segments."""

    def refine_shard(shard: pa.Table) -> pa.Table:
        segments = Texts.of(shard["text"].combine_chunks())
        return _refine_segments(segments, shard["crowded"].to_numpy(), repeat)

    materialized = materialize(excerpts, size="coalesce(sum(length(text)), 0)")
    shard_key = expr("if(crowded, xxhash64(text), bucket)")
    shard_id = pmod(
        shard_key, lit(required_shard_count(materialized.figures["size"], task_bytes))
    )
    shards = materialized.read().withColumn("shard", shard_id).groupBy("shard")
    output_schema = "digest binary, start int, end int, text binary"
    refined = materialize(
        shards.applyInArrow(refine_shard, output_schema), stretches="count(text)"
    )
    repeated_spans = refined.read().filter("text IS NULL").drop("text")
    if not refined.figures["stretches"]:
        return repeated_spans
    unresolved = refined.read().filter("text IS NOT NULL")
    nested_spans = persist_to_storage(
        _find_repeated_spans(
            unresolved.select("text"), repeat, remaining_gram_sizes, task_bytes
        )
    )
    offsets = unresolved.select(
        text_digest().alias("key"), "digest", col("start").alias("offset")
    )
    shifted_spans = offsets.join(nested_spans, "key").selectExpr(
        "digest", "offset + start", "offset + end"
    )
    return repeated_spans.union(shifted_spans)


def _extract_excerpts(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Slice the given segments out of the texts, as distinct (bucket, crowded, text) rows."""
    locations = collect_list(struct("place.start", "place.end", "bucket", "crowded"))
    locations_by_text = segments.groupBy(col("place.key").alias("key")).agg(
        locations.alias("places")
    )
    joined, locations_col = join_by_text_digest(texts, locations_by_text)

    def slice_text(text: bytes, locations: list[dict]) -> list[dict]:
        return [
            {**location, "text": text[location["start"] : location["end"]]}
            for location in locations
        ]

    def slice_batch(batch: Texts, locations: pa.Array) -> list:
        return [list(map(slice_text, batch.each(), locations.to_pylist()))]

    output_schema = (
        "excerpts array<struct<bucket: bigint, crowded: boolean, text: binary>>"
    )
    with_excerpts = with_computed_columns(
        joined.dropna(subset=locations_col), slice_batch, output_schema, locations_col
    )
    return with_excerpts.select(inline("excerpts")).distinct()


def _split_by_minimizer(repeat: _RepeatSpec, gram: int, texts: Texts) -> list:
    """Split each text into segments of consecutive suffixes that share a minimizer.

    Equal substrings have their minimizer at the same offset, so a segment can contain an internal
    repeat only if the minimizer recurs in it. ``echo`` flags the segments where this is possible.
    """
    symbols = repeat.symbols(texts)
    length = repeat.length
    if len(symbols.data) < length:
        return [[[]] * texts.size]
    change_points, minimizers, recurs = _find_minimizers(symbols.data, length, gram)
    suffix_stops = np.maximum(symbols.bounds[1:] - length + 1, symbols.bounds[:-1])
    boundaries = np.unique(
        np.concatenate([change_points, symbols.bounds[:-1], suffix_stops])
    )
    text_ids = np.searchsorted(symbols.bounds, boundaries[:-1], "right") - 1
    segments_per_run = np.where(
        boundaries[:-1] < suffix_stops[text_ids],
        -(-np.diff(boundaries) // _SUFFIXES_PER_SEGMENT),
        0,
    )
    run_ids = np.repeat(np.arange(len(segments_per_run)), segments_per_run)
    starts = boundaries[run_ids] + _SUFFIXES_PER_SEGMENT * concat_ranges(
        0, segments_per_run
    )
    ends = (
        np.minimum(starts + _SUFFIXES_PER_SEGMENT, boundaries[run_ids + 1]) + length - 1
    )
    minimizer_indices = np.searchsorted(change_points, starts, "right") - 1
    list_offsets = np.searchsorted(starts, symbols.bounds)
    text_offsets = texts.bounds[text_ids[run_ids]]
    starts, ends = symbols.in_bytes(starts, ends)
    segments = pa.StructArray.from_arrays(
        [
            pa.array(starts - text_offsets, pa.int32()),
            pa.array(ends - text_offsets, pa.int32()),
            mix64(minimizers[minimizer_indices]).view(np.int64),
            _digests(texts.data[a:b] for a, b in zip(starts.tolist(), ends.tolist())),
            recurs[minimizer_indices],
        ],
        ["start", "end", "bucket", "digest", "echo"],
    )
    return [to_list_array(list_offsets, segments)]


def _find_minimizers(
    data: bytes | np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the positions where the minimizer changes, its new hash, and whether it recurs."""
    window_size = length - gram + 1
    position_bits = (_HASH_BATCH_SIZE + length).bit_length()
    batches = []
    for start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        hashes = _hash_qgrams(data[start : start + _HASH_BATCH_SIZE + length - 1], gram)
        # Pack the position into the low bits so that the minimum also gives the argmin.
        minimizers = sliding_minimum(
            hashes << position_bits | np.arange(len(hashes), dtype=np.uint64),
            window_size,
        )
        change_points = find_run_offsets(minimizers)[:-1]
        batches.append(
            (
                start + change_points,
                minimizers[change_points] >> position_bits,
                start + minimizers[change_points] % (1 << position_bits),
            )
        )
    change_points, minimizers, positions = map(np.concatenate, zip(*batches))
    run_offsets = find_run_offsets(minimizers)
    return (
        change_points[run_offsets[:-1]],
        minimizers[run_offsets[:-1]],
        positions[run_offsets[:-1]] != positions[run_offsets[1:] - 1],
    )


def _hash_qgrams(data: bytes | np.ndarray, gram: int) -> np.ndarray:
    if isinstance(data, np.ndarray):
        hashed_length, hashes = 1, data
    else:
        hashed_length = min(8, gram)
        hashes = mix64(
            uint64_windows(data)[: len(data) - hashed_length + 1]
            << 8 * (8 - hashed_length)
        )
    while hashed_length < gram:
        step = min(hashed_length, gram - hashed_length)
        hashes = hashes[:-step] * HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> 29
        hashed_length += step
    return hashes


def _digests(segments: Iterable[bytes]) -> pa.Array:
    """Compute the same digest as ``text_digest`` for each segment."""
    return pa.array(
        [sha256(segment).digest()[:16] for segment in segments], pa.binary()
    )


def _refine_segments(
    segments: Texts, in_oversized_bucket: np.ndarray, repeat: _RepeatSpec
) -> pa.Table:
    """Return the spans covered by repeated substrings in distinct segments, with a null ``text``.

    Rows with a non-null ``text`` are excerpts to rebucket. Together they contain one occurrence of
    each distinct substring of the segments in oversized buckets.
    """
    symbols = repeat.symbols(segments)
    length = repeat.length
    _, bucket_pointers = sort_suffixes(symbols.data, length)
    suffix_counts = np.diff(symbols.bounds) - length + 1
    segment_ids = offsets_to_segment_ids(lengths_to_offsets(suffix_counts))
    positions = concat_ranges(symbols.bounds[:-1], suffix_counts)
    bucket_ids = bucket_pointers[positions]
    suffix_ids = np.arange(len(segment_ids))
    first_in_bucket = np.full(len(bucket_pointers) + 1, len(suffix_ids))
    np.minimum.at(first_in_bucket, bucket_ids, suffix_ids)
    digests = _digests(segments.each())

    def build_spans(mask: np.ndarray, with_text: bool) -> pa.Table:
        indices = np.flatnonzero(mask)
        run_offsets = find_run_offsets(
            segment_ids[indices], indices - np.arange(len(indices))
        )
        first_suffix = indices[run_offsets[:-1]]
        last_suffix = indices[run_offsets[1:] - 1]
        starts, ends = symbols.in_bytes(
            positions[first_suffix], positions[last_suffix] + length
        )
        span_segment_ids = segment_ids[first_suffix]
        byte_ranges = zip(starts, ends)
        texts = pa.array(
            [segments.data[a:b] if with_text else None for a, b in byte_ranges],
            pa.binary(),
        )
        relative_offsets = (
            pa.array(offsets - segments.bounds[span_segment_ids], pa.int32())
            for offsets in (starts, ends)
        )
        columns = [digests.take(span_segment_ids), *relative_offsets, texts]
        return pa.table(columns, ["digest", "start", "end", "text"])

    repeated = build_spans(np.bincount(bucket_ids)[bucket_ids] > 1, with_text=False)
    unresolved = build_spans(
        in_oversized_bucket[segment_ids] & (first_in_bucket[bucket_ids] == suffix_ids),
        with_text=True,
    )
    return pa.concat_tables([repeated, unresolved])


def _remove_spans(texts: Texts, spans: pa.Array) -> tuple:
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    removed_spans = [[]] * texts.size
    cleaned_texts = list(texts.each())
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        merged_starts, merged_ends = (
            positions.tolist()
            for positions in merge_spans(starts[row_slice], ends[row_slice])
        )
        removed_spans[row] = list(zip(merged_starts, merged_ends))
        cleaned_texts[row] = b"".join(
            cleaned_texts[row][a:b]
            for a, b in zip([0, *merged_ends], [*merged_starts, None])
        )
    sizes = np.diff(texts.bounds)
    return (
        sizes,
        sizes - [len(text) for text in cleaned_texts],
        removed_spans,
        cleaned_texts,
    )
