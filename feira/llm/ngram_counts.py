"""Count a corpus's n-grams in Spark and write them as sharded model tables.

An n-gram is sharded by the last word of its context. Its lower-order n-grams and all their contexts
share that key, so one task can derive them all. To avoid skew, rows keyed by a frequent word are
sharded by row hash instead, and their derived rows are aggregated in further, much smaller shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from feira.llm.arrays import hash_rows, find_run_offsets
from feira.llm.corpus import (
    persist_to_storage,
    iter_text_chunks,
    configure_arrow_batch_size,
)
from feira.llm.hash_arrays import HashArray
from feira.llm.ngram_excerpts import apply_with_distributed_lookup
from feira.llm.ngram_tables import (
    BEGIN_ID,
    MESSAGE_SCHEMA,
    MESSAGE_DDL,
    NGRAM_PORTION_BYTES,
    SHARD_KEY,
    VALUE_FIELDS,
    ShardLayout,
    NgramTables,
    to_message_batch,
    distribute_tables,
    hash_tokens,
    build_word_shard,
)
from feira.llm.parcels import (
    PAYLOAD_DDL,
    to_records,
    pack_by_shard,
    required_shard_count,
    unpack_records,
)
from feira.llm.texts import Texts
from feira.operators.frames import union_by_name
from feira.session import shuffles_released
from feira.sources.folders import create_scratch_folder, scratch_scope

# Approximate bytes of input text per word record after pre-aggregating each chunk.
_BYTES_PER_WORD_RECORD = 32
_COUNT_STATS_FIELDS = 6

# Maximum number of passes used to write the shards of a large model.
_NUM_PASSES = 8
_SHARDS_PER_WAVE = 64

# Payloads are large values that are already compressed.
_SHUFFLE_WRITE_OPTIONS = {"compression": "none", "parquet.block.size": 16 << 20}


def count_ngrams(
    texts: DataFrame, folder: str, order: int, shard_records: int, mapped_bytes: int
) -> tuple[ShardLayout, int, list[list[int]]]:
    """Write all tables to ``folder`` and return their layout, the token count and count statistics.

    For each n-gram length from 1, the statistics hold the number of n-grams with a count of 1, 2,
    3 and 4, the number of distinct n-grams, and the sum of their counts.
    """
    spark = texts.sparkSession
    configure_arrow_batch_size(spark)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    word_shards = required_shard_count(
        total_bytes // _BYTES_PER_WORD_RECORD, shard_records
    )
    layout = ShardLayout(folder, order, shard_records // 2, word_shards)
    with shuffles_released(spark):
        token_count, stats_by_length = _count_words(texts, layout), {}
    if token_count:
        layout = replace(
            layout, gram_shards=required_shard_count(token_count, shard_records)
        )
        layout = distribute_tables(spark, layout, "words", mapped_bytes)
        with scratch_scope(), shuffles_released(spark):
            messages_df = _build_highest_order_shards(texts, layout)
            for length in range(order - 1, 0, -1):
                messages_df = _build_shards_for_length(messages_df, layout, length)
            sums = [F.sum(col("tally")[field]) for field in range(_COUNT_STATS_FIELDS)]
            stats_by_length = {
                n: stats
                for n, *stats in messages_df.groupBy("length").agg(*sums).collect()
            }
        layout = distribute_tables(spark, layout, "grams", mapped_bytes)
    return (
        layout,
        token_count,
        [
            stats_by_length.get(n, [0] * _COUNT_STATS_FIELDS)
            for n in range(1, order + 1)
        ],
    )


def _count_words(texts: DataFrame, layout: ShardLayout) -> int:
    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_text_chunks(batches, 2 * NGRAM_PORTION_BYTES):
            records = to_records(np.unique(hash_tokens(chunk)[0], return_counts=True))
            yield pack_by_shard(records, records[0] % layout.word_shards)

    def write_word_shard(shard: pa.Table) -> pa.Table:
        records = unpack_records(shard["parcel"], 2)
        (hashes,), (counts,), _ = _sum_by_key(records[:1], records[1:])
        relative_path = layout.file("words", 1, shard["shard"][0].as_py())
        build_word_shard(hashes, counts).write(f"{layout.folder}/{relative_path}")
        return pa.table({"tokens": [int(counts.sum())]})

    shard_totals_df = (
        texts.mapInArrow(emit_partial_counts, PAYLOAD_DDL)
        .groupBy("shard")
        .applyInArrow(write_word_shard, "tokens bigint")
    )
    return shard_totals_df.agg(F.sum("tokens")).first()[0] or 0


def _partition_ngrams(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Extract each token's highest-order n-gram and pack the counts by destination shard."""

    def partition_chunk(tables: NgramTables, chunk: Texts) -> pa.RecordBatch:
        ids = tables.tokenise(chunk)[0]
        return _combine_and_partition(
            layout, "grams", ids, np.ones((1, ids.shape[1]), np.uint64)
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = NgramTables(layout)
        for _, chunk in iter_text_chunks(batches, NGRAM_PORTION_BYTES):
            yield partition_chunk(tables, chunk)

    if layout.mapped_whole:
        return texts.mapInArrow(partition_batches, MESSAGE_DDL)
    return apply_with_distributed_lookup(
        texts, layout, [NgramTables.words_needed], partition_chunk, MESSAGE_DDL
    )


def _build_highest_order_shards(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Build the highest-order shards in passes, deleting each pass's payloads to free space."""
    pass_count = min(
        _NUM_PASSES, required_shard_count(layout.gram_shards, _SHARDS_PER_WAVE)
    )
    if pass_count == 1:
        return _build_shards_for_length(
            _partition_ngrams(texts, layout), layout, layout.order
        )
    spark, pass_outputs = texts.sparkSession, []
    folder = create_scratch_folder(spark) / "mail"
    with scratch_scope():
        staged_df = _partition_ngrams(texts, layout).withColumn(
            "wave", col("shard") % pass_count
        )
        staged_df.write.options(**_SHUFFLE_WRITE_OPTIONS).parquet(
            folder.path, partitionBy="wave"
        )
    for pass_index in range(pass_count):
        if (pass_folder := folder / f"wave={pass_index}").exists():
            messages_df = spark.read.schema(MESSAGE_DDL).parquet(pass_folder.path)
            pass_outputs.append(
                persist_to_storage(
                    _build_shards_for_length(messages_df, layout, layout.order)
                )
            )
            pass_folder.remove()
    return union_by_name(pass_outputs)


def _build_shards_for_length(
    messages_df: DataFrame, layout: ShardLayout, length: int
) -> DataFrame:
    """Build the shards for ``length``. All of their payloads must already be in ``messages_df``."""

    def build_shard(messages: pa.Table) -> pa.Table:
        kind, ngram_length, shard_id = (messages[name][0].as_py() for name in SHARD_KEY)
        if kind == "tally" or ngram_length != length:
            return messages
        records = unpack_records(messages["parcel"], length + VALUE_FIELDS[kind])
        output_batches = _write_shard(
            layout, kind, shard_id, records[:length], records[length:]
        )
        return pa.Table.from_batches(output_batches, MESSAGE_SCHEMA)

    return messages_df.groupBy(*SHARD_KEY).applyInArrow(build_shard, MESSAGE_DDL)


def _write_shard(
    layout: ShardLayout, kind: str, shard: int, ids: np.ndarray, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Write a shard and derive lower-order rows, yielding count stats and payloads to shuffle."""
    ids, values, hashes = _sum_by_key(ids, values)
    length, counts = len(ids), values[0]
    # Repeated start-of-text markers are padding; the actual n-gram is the shorter suffix.
    is_unpadded = ids[1] != BEGIN_ID if length > 1 else np.ones(len(counts), bool)
    if is_unpadded.any():
        url = f"{layout.folder}/{layout.file(kind, length, shard)}"
        HashArray.of(hashes[is_unpadded], values[:, is_unpadded]).write(url)
    if kind == "contexts":
        return
    unpadded_counts = counts[is_unpadded]
    stats = [
        *(int(np.sum(unpadded_counts == count)) for count in range(1, 5)),
        len(unpadded_counts),
        int(unpadded_counts.sum()),
    ]
    yield pa.record_batch(
        [["tally"], [length], [shard], [None], [stats]], schema=MESSAGE_SCHEMA
    )
    if length == 1:
        return
    context_stats = to_records([counts, counts == 1, counts == 2, counts > 2])
    continuation_counts = np.where(ids[1] == BEGIN_ID, values, 1)
    for derived_kind, derived_ids, derived_values in (
        ("contexts", ids[:-1], context_stats),
        ("grams", ids[1:], continuation_counts),
    ):
        if shard < layout.gram_shards and (derived_kind == "contexts" or length > 2):
            yield from _write_shard(
                layout, derived_kind, shard, derived_ids, derived_values
            )
        else:
            yield _combine_and_partition(
                layout, derived_kind, derived_ids, derived_values
            )


def _combine_and_partition(
    layout: ShardLayout, kind: str, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pre-aggregate rows by key and pack them by shard, sorted to improve compression."""
    ids, values, hashes = _sum_by_key(ids, values)
    order = np.argsort(ids[-2:][0] << 32 | ids[-1])
    records = np.concatenate([ids, values]).take(order, axis=1)
    return to_message_batch(
        kind,
        len(ids),
        pack_by_shard(records, layout.shards_of(kind, ids, hashes)[order]),
    )


def _sum_by_key(
    ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by ``ids`` and return the distinct keys, their summed values and their hashes."""
    hashes = hash_rows(ids)
    order = np.argsort(hashes)
    starts = find_run_offsets(hashes[order])[:-1]
    sums = np.add.reduceat(values.take(order, axis=1), starts, axis=1)
    return ids.take(order[starts], axis=1), sums, hashes[order[starts]]
