"""Shuffle many small integer records as compressed binary payloads.

One Spark row per word would be several times larger than the corpus itself. Instead, a task packs
all records for the same shard into a single row, which Spark groups like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from feira.llm.arrays import (
    group_by_label,
    hash_rows,
    scatter_columns,
    find_run_offsets,
)
from feira.llm.texts import Texts

PAYLOAD_DDL = "shard bigint, parcel binary"

# Target number of records per shard, regardless of corpus size.
RECORDS_PER_SHARD = 1 << 20

# A key with more records than this in one chunk is a hot key; its records need not be co-located.
_COMMON = 8

# Payloads averaging fewer records than this are not worth compressing individually.
_COMPRESSION_THRESHOLD = 32


def required_shard_count(records: int, per_shard: int = RECORDS_PER_SHARD) -> int:
    """Return the number of shards needed for this many records, at least 1."""
    return max(1, -(-records // per_shard))


def pack(records: np.ndarray) -> bytes:
    """Compress a 64-bit (field, record) array, split into byte planes since most bytes are zero."""
    planes = np.ascontiguousarray(records).view(np.uint8).reshape(*records.shape, 8)
    return zstandard.compress(planes.transpose(0, 2, 1).ravel(), 1)


def unpack_records(payloads: pa.ChunkedArray, fields: int) -> np.ndarray:
    """Decode payloads into a (field, record) array, with records from compressed payloads first."""
    is_uncompressed = pc.starts_with(payloads, "\0")
    planes = [np.zeros((fields, 8, 0), np.uint8)]
    for i in np.flatnonzero(pc.invert(is_uncompressed)):
        data = zstandard.decompress(payloads[i].as_buffer())
        planes.append(np.frombuffer(data, np.uint8).reshape(fields, 8, -1))
    records = (
        np.concatenate(planes, axis=2)
        .transpose(0, 2, 1)
        .copy()
        .view(np.uint64)[:, :, 0]
    )
    uncompressed = Texts.of(payloads.filter(is_uncompressed).combine_chunks())
    values = np.delete(
        np.frombuffer(uncompressed.data, np.uint64), uncompressed.bounds[:-1] // 8
    )
    return (
        np.hstack([records, values.reshape(-1, fields).T])
        if uncompressed.size
        else records
    )


def pack_by_shard(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack records into one payload per non-empty shard, preserving their order.

    A large corpus has so many shards that each receives only a few records per chunk. These small
    payloads are left uncompressed, so the cost per record does not grow with the shard count.
    """
    positions, shard_ids, offsets = group_by_label(shards)
    grouped_records = scatter_columns(positions, records)
    if len(shards) >= _COMPRESSION_THRESHOLD * len(shard_ids):
        payloads = pa.array(
            [pack(grouped_records[:, start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )
    else:
        payloads = _pack_uncompressed(grouped_records, offsets)
    return pa.record_batch([shard_ids, payloads], ["shard", "parcel"])


def to_records(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Stack integer columns into a uint64 array of shape (field, record)."""
    return np.stack(fields, dtype=np.uint64, casting="unsafe")


def find_records_with_shared_keys(
    source_df: DataFrame,
    extract_records: Callable[
        [Iterator[pa.RecordBatch]], Iterator[Sequence[np.ndarray]]
    ],
    column_names: Sequence[str],
    estimated_records: int,
) -> DataFrame:
    """Return a superset of the records whose key (field 0) has multiple owners (field 1).

    ``extract_records`` converts a task's rows into chunks of records, about ``estimated_records``
    in total. To avoid skew, all records of a key that is hot within a chunk are kept and spread
    across shards. Only one goes to the key's own shard, to flag the key as shared there.
    """
    shard_count = required_shard_count(estimated_records)

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fields in extract_records(batches):
            order = np.argsort(fields[0])
            offsets = find_run_offsets(fields[0][order])
            is_hot = np.empty(len(order), bool)
            is_hot[order] = np.repeat(np.diff(offsets) > _COMMON, np.diff(offsets))
            records = to_records([*fields, is_hot])
            is_hot[order[offsets[:-1]]] = False
            partition_key = records[0].copy()
            partition_key[is_hot] = hash_rows(records[:, is_hot])
            yield pack_by_shard(records, partition_key % shard_count)

    def filter_shared_keys(shard: pa.Table) -> pa.Table:
        records = unpack_records(shard["parcel"], len(column_names) + 1)
        order = np.argsort(records[0])
        offsets = find_run_offsets(records[0, order])
        owners = records[1, order]
        sizes = np.diff(offsets)
        is_shared_or_hot = (owners != np.repeat(owners[offsets[:-1]], sizes)) | (
            records[-1, order] > 0
        )
        matched_indices = np.sort(
            order[
                np.repeat(np.logical_or.reduceat(is_shared_or_hot, offsets[:-1]), sizes)
            ]
        )
        return pa.table(
            list(records[:-1].take(matched_indices, axis=1).view(np.int64)),
            list(column_names),
        )

    schema = ", ".join(f"{name} bigint" for name in column_names)
    return (
        source_df.mapInArrow(partition_records, PAYLOAD_DDL)
        .groupBy("shard")
        .applyInArrow(filter_shared_keys, schema)
    )


def _pack_uncompressed(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split records into payloads, each with a zero prefix that no compressed payload can have."""
    starts = offsets * len(records)
    data = np.insert(records.T.ravel(), starts[:-1], 0)
    byte_offsets = (8 * (starts + np.arange(len(starts)))).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
