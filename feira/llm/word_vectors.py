"""Word embeddings built by random indexing, in one pass over the corpus and without training.

Each word has a fixed sparse random index vector derived from its hash. Its embedding is the sum of
the index vectors of its context words, so words in similar contexts get similar embeddings.
Words are hashed into a fixed number of buckets, which bounds the table size for any corpus. Each
word also contributes to the embedding of its word shape, which acts as a fallback for rare words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from feira.llm.arrays import offsets_to_segment_ids
from feira.llm.corpus import iter_text_chunks, configure_arrow_batch_size
from feira.llm.parcels import PAYLOAD_DDL, pack, unpack_records
from feira.llm.texts import Texts, Words

# A word shape combines the character classes of the first and last byte with the capped length.
# Unlisted bytes, mainly lowercase letters in any script, form one additional class.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, ".,;:?", string.punctuation)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)
_NUM_LENGTH_BUCKETS = 8
_NUM_WORD_SHAPES = (len(_CHAR_CLASSES) + 1) ** 2 * _NUM_LENGTH_BUCKETS

_NON_ZEROS = 2
_POOLING_BATCH_SIZE = 1 << 14

# Tree aggregation: shards per task's partial sums, and tasks merged per first-level group.
_SLICES, _TASKS_TOGETHER = 64, 256


def learn_word_vectors(
    docs: DataFrame,
    *,
    num_buckets: int = 1 << 17,
    dimensions: int = 32,
    window: int = 1,
) -> np.ndarray:
    """Build a (row, dimension) matrix of unit vectors from context within ``window`` words.

    Texts are tokenized on whitespace, preserving case and punctuation. Rows for words that never
    have a context word are zero. The sums are integers, so aggregation order does not matter.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_WORD_SHAPES + num_buckets) * dimensions, np.int64)
        for _, texts in iter_text_chunks(batches):
            _accumulate_context_vectors(sums, texts, num_buckets, dimensions, window)
        payloads = [pack(shard[None]) for shard in np.array_split(sums, _SLICES)]
        yield pa.record_batch({"shard": range(_SLICES), "parcel": payloads})

    def merge_sums(partials: pa.Table) -> pa.Table:
        total = sum(
            unpack_records(partials["parcel"][i : i + 1], 1)
            for i in range(len(partials))
        )
        return pa.table({"shard": partials["shard"][:1], "parcel": [pack(total)]})

    configure_arrow_batch_size(docs.sparkSession)
    sums_df = docs.select("text").mapInArrow(compute_partial_sums, PAYLOAD_DDL)
    merge_groups_df = sums_df.withColumn(
        "team", floor(spark_partition_id() / _TASKS_TOGETHER)
    )
    sums_df = merge_groups_df.groupBy("shard", "team").applyInArrow(
        merge_sums, PAYLOAD_DDL
    )
    shards = (
        sums_df.groupBy("shard")
        .applyInArrow(merge_sums, PAYLOAD_DDL)
        .toArrow()
        .sort_by("shard")
    )
    if not len(shards):
        return np.zeros((_NUM_WORD_SHAPES + num_buckets, dimensions), np.float32)
    vectors = (
        unpack_records(shards["parcel"], 1)
        .view(np.int64)
        .reshape(-1, dimensions)
        .astype(np.float32)
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(vectors: np.ndarray, texts: Texts) -> np.ndarray:
    """Compute per-text features: pooled word vectors, pooled shape vectors and log word count.

    Pooling yields the mean vector, the total variance and the mean similarity of adjacent words.
    """
    words = Words.of(texts, lower=False)
    pooled = np.zeros((texts.size, 2, vectors.shape[1] + 2), np.float32)
    for group_idx, indices in enumerate(
        _get_embedding_indices(texts, words, len(vectors) - _NUM_WORD_SHAPES)
    ):
        for i in np.flatnonzero(np.diff(words.bounds)):
            pooled[i, group_idx] = _pool_vectors(
                vectors, indices[words.bounds[i] : words.bounds[i + 1]]
            )
    log_lengths = np.log1p(np.diff(words.bounds), dtype=np.float32)
    return np.column_stack([pooled[:, 0], pooled[:, 1], log_lengths])


def feature_group_sizes(vectors: np.ndarray) -> np.ndarray:
    """Return each pooled feature's group size: the embedding size for mean components, else 1."""
    dimensions = vectors.shape[1]
    return np.array([*[dimensions] * dimensions, 1, 1] * 2 + [1], np.float32)


def _pool_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    stats = np.zeros(vectors.shape[1] + 2)
    for start in range(0, len(indices), _POOLING_BATCH_SIZE):
        batch_with_next = vectors.take(
            indices[start : start + _POOLING_BATCH_SIZE + 1], axis=0
        )
        batch = batch_with_next[:_POOLING_BATCH_SIZE]
        stats[:-2] += np.ones(len(batch), batch.dtype) @ batch
        stats[-2:] += np.vdot(batch, batch), np.vdot(
            batch_with_next[1:], batch_with_next[:-1]
        )
    stats /= len(indices)
    stats[-2] -= stats[:-2] @ stats[:-2]
    return stats


def _get_embedding_indices(
    texts: Texts, words: Words, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices of each word and of its word shape."""
    data = np.frombuffer(texts.data, np.uint8)
    class_pairs = (
        _BYTE_TO_CHAR_CLASS[data[words.starts]] * (len(_CHAR_CLASSES) + 1)
        + _BYTE_TO_CHAR_CLASS[data[words.ends - 1]]
    )
    shape_ids = (
        class_pairs * _NUM_LENGTH_BUCKETS
        + np.minimum(words.ends - words.starts, _NUM_LENGTH_BUCKETS)
        - 1
    )
    return _NUM_WORD_SHAPES + (words.hashes % num_buckets).view(np.int64), shape_ids


def _accumulate_context_vectors(
    sums: np.ndarray, texts: Texts, num_buckets: int, dimensions: int, window: int
) -> None:
    words = Words.of(texts, lower=False)
    text_ids = offsets_to_segment_ids(words.bounds)
    row_offsets = [
        indices * dimensions
        for indices in _get_embedding_indices(texts, words, num_buckets)
    ]
    for entry in range(_NON_ZEROS):
        bits = (words.hashes >> 48 - 16 * entry).view(np.int64) & 0xFFFF
        sign = 2 * (bits & 1) - 1
        for distance in range(1, window + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_text = text_ids[left] == text_ids[right]
            # Rotate each index vector by its relative position to encode word order.
            for target, context, shift in (
                (left, right, distance),
                (right, left, -distance),
            ):
                dimension = ((bits[context] >> 1) + shift) % dimensions
                for offsets in row_offsets:
                    np.add.at(
                        sums, offsets[target] + dimension, sign[context] * same_text
                    )
