"""Storage and lookup of n-gram model tables as sharded hash arrays.

``words`` holds token counts and assigns each token a small id. ``grams<n>`` holds the counts used
by Kneser-Ney smoothing: raw counts for highest-order n-grams and those that start a text, and
continuation counts (distinct preceding words) for the rest. ``contexts<n>`` holds, for each n-word
context, the total count of the n-grams extending it and how many have a count of 1, 2 and 3 or more.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from feira.llm.arrays import (
    lengths_to_offsets,
    group_by_label,
    hash_rows,
    mix64,
    scatter_columns,
    concat_ranges,
)
from feira.llm.hash_arrays import HashArray, mounted_path
from feira.llm.parcels import PAYLOAD_DDL, to_records
from feira.llm.texts import Texts, Words
from feira.sources.folders import Folder

NGRAM_PORTION_BYTES = 4 << 20

# The lowest bit of an id flags a frequent word. The start-of-text marker is always frequent.
_UNKNOWN_ID, BEGIN_ID = 0, 1
_END_TOKEN_HASH = np.uint64(0x5555555555555555)

# Number of most frequent words per shard that get the smallest ids, which compress best.
_RANKED_WORDS = 4096

_MAX_MAPPED_FILES = 16_384

# A shuffle row holds either a shard's payload (``parcel``) or a written shard's count statistics
# (``tally``): the number of n-grams with a count of 1, 2, 3 and 4, distinct n-grams and total count.
MESSAGE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "length": pa.int64(),
        "shard": pa.int64(),
        "parcel": pa.binary(),
        "tally": pa.list_(pa.int64()),
    }
)
MESSAGE_DDL = f"kind string, length bigint, {PAYLOAD_DDL}, tally array<bigint>"
SHARD_KEY = ("kind", "length", "shard")

# Number of values stored per entry and returned per lookup. Word lookups add the entry index.
VALUE_FIELDS = {"words": 2, "grams": 1, "contexts": 4}
RESPONSE_FIELDS = VALUE_FIELDS | {"words": 3}


class LookupRequest(NamedTuple):
    """Hashes to look up in one table, with the shard id of each."""

    kind: str
    length: int
    hashes: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class ShardLayout:
    """Location and sharding of the tables, and which of them every worker can memory-map."""

    folder: str
    order: int
    frequent_above: int
    word_shards: int
    gram_shards: int = 1
    mapped_words: bool = True
    mapped_whole: bool = True

    def is_mapped(self, kind: str) -> bool:
        """Return whether every worker can memory-map the tables of this kind."""
        return self.mapped_words if kind == "words" else self.mapped_whole

    def subfolder(self, kind: str) -> str:
        """Return a model-prefixed subfolder name, as Spark keys distributed folders by name."""
        return f"{self.folder.rpartition('/')[2]}-{'words' if kind == 'words' else 'ngrams'}"

    def file(self, kind: str, length: int, shard: int) -> str:
        """Return a shard's file path relative to the model folder."""
        return f"{self.subfolder(kind)}/{kind}{length}-{shard}.arrow"

    def shards_of(self, kind: str, ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each n-gram or context in ``ids``, which has shape (word, row)."""
        if kind == "grams" and len(ids) == 1:
            return hashes % self.word_shards
        partition_key = ids[-2] if kind == "grams" else ids[-1]
        is_frequent = partition_key & 1
        partition_hash = np.where(is_frequent, hashes, mix64(partition_key))
        return partition_hash % self.gram_shards + is_frequent * self.gram_shards


class NgramTables:
    """A task's view of the tables. Shards are memory-mapped lazily on first access."""

    def __init__(self, layout: ShardLayout) -> None:
        self.layout = layout
        self._shard = lru_cache(_MAX_MAPPED_FILES if layout.mapped_whole else 1)(
            partial(_open, layout)
        )

    def tokenise(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram ids of shape (word, token), each token's count and per-text offsets."""
        hashes, offsets = hash_tokens(texts)
        codes, words = pd.factorize(hashes)
        shards = words % self.layout.word_shards
        context_length = self.layout.order - 1
        counts, ranks, entries = self.look_up(LookupRequest("words", 1, words, shards))
        local_ids = np.where(ranks, ranks, _RANKED_WORDS + 1 + entries)
        global_ids = local_ids * self.layout.word_shards + shards.view(np.int64)
        word_ids = np.where(
            counts, 2 * global_ids + (counts > self.layout.frequent_above), _UNKNOWN_ID
        )
        positions = concat_ranges(
            lengths_to_offsets(np.diff(offsets) + context_length)[:-1] + context_length,
            np.diff(offsets),
        )
        padded = np.full(len(codes) + context_length * texts.size, BEGIN_ID, np.uint64)
        padded[positions] = word_ids[codes]
        return (
            padded[positions + np.arange(-context_length, 1)[:, None]],
            counts[codes],
            offsets,
        )

    def values(self, kind: str, ids: np.ndarray) -> np.ndarray:
        """Return the (field, row) values for ``ids`` in "grams" or "contexts", zeros if unseen."""
        if len(ids) > 1:
            return self.look_up(self._about(kind, ids))
        # Unigrams repeat often enough that it pays to deduplicate them before the lookup.
        codes, words = pd.factorize(ids[0])
        return self.look_up(self._about(kind, words[None])).take(codes, axis=1)

    def words_needed(self, texts: Texts) -> Iterator[LookupRequest]:
        """Yield the lookup request that ``tokenise`` makes for these texts."""
        words = pd.unique(hash_tokens(texts)[0])
        yield LookupRequest("words", 1, words, words % self.layout.word_shards)

    def ngrams_needed(self, texts: Texts) -> Iterator[LookupRequest]:
        """Yield lookup requests for these texts' n-grams of every length and their contexts."""
        ids = self.tokenise(texts)[0]
        for length in range(1, len(ids) + 1):
            yield self._about("grams", ids[-length:])
            if length > 1:
                yield self._about("contexts", ids[-length:-1])

    def look_up(self, request: LookupRequest) -> np.ndarray:
        """Return the requested values with shape (field, hash), using zeros for missing hashes."""
        kind, length, hashes, shards = request
        positions, shard_ids, offsets = group_by_label(shards)
        (grouped_hashes,) = scatter_columns(positions, hashes[None])
        result = np.zeros((RESPONSE_FIELDS[kind], len(hashes)), np.int64)
        for shard, shard_slice in zip(
            shard_ids.tolist(), map(slice, offsets, offsets[1:])
        ):
            result[:, shard_slice] = self.look_up_in(
                kind, length, shard, grouped_hashes[shard_slice]
            )
        return result.take(positions, axis=1)

    def look_up_in(
        self, kind: str, length: int, shard: int, hashes: np.ndarray
    ) -> np.ndarray:
        """Like ``look_up``, for hashes that all belong to one shard."""
        field_count = VALUE_FIELDS[kind]
        result = np.zeros((RESPONSE_FIELDS[kind], len(hashes)), np.int64)
        if array := self._shard(kind, length, shard):
            result[field_count:] = entries = array.find(hashes)
            result[:field_count] = array.values_at(entries, field_count)
        return result

    def _about(self, kind: str, ids: np.ndarray) -> LookupRequest:
        hashes = hash_rows(ids)
        return LookupRequest(
            kind, len(ids), hashes, self.layout.shards_of(kind, ids, hashes)
        )


def hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes, with an end-of-text token after each text, and per-text offsets."""
    words = Words.of(texts)
    hashes = np.insert(words.hashes, words.bounds[1:], _END_TOKEN_HASH)
    return hashes, words.bounds + np.arange(texts.size + 1)


def build_word_shard(hashes: np.ndarray, counts: np.ndarray) -> HashArray:
    """Build a shard of the ``words`` table from distinct token hashes and their counts."""
    ranks = np.argsort(np.argsort(~counts, kind="stable")) + 1
    values = to_records([counts, np.where(ranks <= _RANKED_WORDS, ranks, 0)])
    return HashArray.of(hashes, values, np.uint64)


def to_message_batch(
    kind: str, length: int, payloads: pa.RecordBatch
) -> pa.RecordBatch:
    """Convert payloads to shuffle messages tagged with their destination table."""
    table_key_columns = [pa.repeat(value, len(payloads)) for value in (kind, length)]
    null_stats = pa.nulls(len(payloads), MESSAGE_SCHEMA.field("tally").type)
    return pa.record_batch(
        [*table_key_columns, *payloads.columns, null_stats], schema=MESSAGE_SCHEMA
    )


def distribute_tables(
    spark: SparkSession, layout: ShardLayout, kind: str, mapped_bytes: int
) -> ShardLayout:
    """Let all workers memory-map a written subfolder if the tables so far fit in ``mapped_bytes``.

    Spark distributes the subfolder to the executors unless it is on a mounted filesystem.
    """
    if Folder(spark, layout.folder).size() > mapped_bytes:
        mapped_words = layout.mapped_words and kind != "words"
        return replace(layout, mapped_words=mapped_words, mapped_whole=False)
    if not mounted_path(layout.folder):
        spark.sparkContext.addFile(
            f"{layout.folder}/{layout.subfolder(kind)}", recursive=True
        )
    return layout


def _open(layout: ShardLayout, kind: str, length: int, shard: int) -> HashArray | None:
    """Open a shard, or return None for an empty shard, which has no file."""
    folder = layout.folder
    if layout.is_mapped(kind) and not mounted_path(folder):
        folder = f"file:{os.path.abspath(SparkFiles.getRootDirectory())}"
    return HashArray.open(f"{folder}/{layout.file(kind, length, shard)}")
