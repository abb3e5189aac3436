"""Distributed lookups for n-gram models too large to memory-map on every worker.

Texts are partitioned into chunks. Each chunk sends the distinct hashes it needs to their shards,
where a task maps one shard at a time and serves the requests. The responses are then cogrouped with
the chunk as its prefetched subset of the model. Responses preserve request order, so the hashes do
not need to be shuffled back.

Requests are several times larger than their texts. To limit disk usage, texts are processed in a
few passes, each of which retains only its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, pmod, xxhash64

from feira.llm.arrays import group_by_label, scatter_columns, find_run_offsets
from feira.llm.corpus import persist_to_storage, configure_arrow_batch_size
from feira.llm.ngram_tables import (
    RESPONSE_FIELDS,
    NGRAM_PORTION_BYTES,
    SHARD_KEY,
    ShardLayout,
    LookupRequest,
    NgramTables,
)
from feira.llm.parcels import required_shard_count
from feira.llm.texts import Texts
from feira.operators.frames import create_small_dataframe, union_by_name
from feira.sources.parquet import materialize, materialize_with_cleanup

LookupPlanner = Callable[[NgramTables, Texts], Iterator[LookupRequest]]

# Add a fixed per-row overhead so that empty texts also count towards the chunk size.
_TOTAL_BYTES_SQL = "coalesce(sum(16 + coalesce(octet_length(text), 0)), 0)"

# Cap the number of passes, since each one scans both the texts and the model.
_NUM_PASSES = 12
_PORTIONS_PER_WAVE = 48

# Split requests to a hot shard across tasks, in groups of this many chunks.
_CHUNKS_PER_TASK = 256

# Responses use one byte per value. This sentinel means the value is the next entry in ``large``.
_OVERFLOW_MARKER = 255

_ROUTING_KEY = (*SHARD_KEY, "portion")
_ROUTING_KEY_DDL = "kind string, length bigint, shard bigint, portion bigint"
_REQUESTS_DDL = f"{_ROUTING_KEY_DDL}, hashes binary"
_RESPONSES_DDL = f"{_ROUTING_KEY_DDL}, small binary, large binary"


class _PrefetchedTables(NgramTables):
    """Serves lookups from memory-mapped tables, or else from one chunk's prefetched responses."""

    def __init__(self, layout: ShardLayout, responses: pa.Table) -> None:
        super().__init__(layout)
        self._answers = responses

    def look_up(self, request: LookupRequest) -> np.ndarray:
        if self.layout.is_mapped(request.kind):
            return super().look_up(request)
        table_filter = (pc.field("kind") == request.kind) & (
            pc.field("length") == request.length
        )
        responses = self._answers.filter(table_filter).sort_by("shard")
        small, large = (
            Texts.of(responses[n].combine_chunks()).data for n in ("small", "large")
        )
        values = np.frombuffer(small, np.uint8).astype(np.int64)
        values[values == _OVERFLOW_MARKER] = np.frombuffer(large, np.int64)
        positions, hashes, _, _ = _group_hashes_by_shard(request)
        return (
            values.reshape(len(hashes), RESPONSE_FIELDS[request.kind])
            .take(positions, axis=0)
            .T
        )


def apply_with_distributed_lookup(
    rows: DataFrame,
    layout: ShardLayout,
    planners: Sequence[LookupPlanner],
    func: Callable[..., pa.RecordBatch],
    output_schema: str,
    *input_columns: str,
) -> DataFrame:
    """Apply ``func(tables, texts, *input_columns)`` per chunk, returning ``output_schema`` rows.

    ``planners`` must yield exactly the requests that ``func`` will make to unmapped tables, one per
    table. Each planner may use the responses to earlier ones. Chunks are assigned by materialized
    row id, so duplicate texts are spread evenly and chunks are stable across task retries. Every
    pass re-reads ``rows``, so its plan should be little more than a scan.
    """
    spark = rows.sparkSession
    configure_arrow_batch_size(spark)
    total_bytes = rows.selectExpr(_TOTAL_BYTES_SQL).first()[0]
    pass_count = min(
        _NUM_PASSES,
        required_shard_count(total_bytes, _PORTIONS_PER_WAVE * NGRAM_PORTION_BYTES),
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_df = rows.where(pmod(xxhash64("text"), lit(pass_count)) == pass_index)
        numbered_df = pass_df.select(
            "text", *input_columns, monotonically_increasing_id().alias("serial")
        )
        materialized = materialize(numbered_df, size=_TOTAL_BYTES_SQL)
        chunk_count = required_shard_count(
            materialized.figures["size"], NGRAM_PORTION_BYTES
        )
        responses_df = create_small_dataframe(spark, [], _RESPONSES_DDL)

        def map_chunks(chunk_func: Callable, schema: str, *columns: str) -> DataFrame:
            def process_chunk(portion: pa.Table, responses: pa.Table) -> pa.Table:
                portion = portion.sort_by("serial")
                texts, *extra_columns = (
                    portion[name].combine_chunks() for name in ("text", *columns)
                )
                return pa.table(
                    chunk_func(
                        _PrefetchedTables(layout, responses),
                        Texts.of(texts),
                        *extra_columns,
                    )
                )

            chunked_df = materialized.read().withColumn(
                "portion", pmod(xxhash64("serial"), lit(chunk_count))
            )
            cogrouped = chunked_df.groupBy("portion").cogroup(
                responses_df.groupBy("portion")
            )
            return cogrouped.applyInArrow(process_chunk, schema)

        for planner in planners:
            requests_df = map_chunks(
                partial(_build_lookup_requests, planner), _REQUESTS_DDL, "portion"
            )
            partitioned_df = requests_df.repartition(
                *SHARD_KEY, expr(f"portion div {_CHUNKS_PER_TASK}")
            ).sortWithinPartitions("shard", "length", "kind")
            new_responses_df = partitioned_df.mapInArrow(
                partial(_serve_lookup_requests, layout), _RESPONSES_DDL
            )
            responses_df = responses_df.union(persist_to_storage(new_responses_df))
        return map_chunks(func, output_schema, *input_columns)

    return union_by_name(
        materialize_with_cleanup(spark, partial(run_pass, pass_index))
        for pass_index in range(pass_count)
    )


def _group_hashes_by_shard(request: LookupRequest) -> tuple[np.ndarray, ...]:
    """Return inverse indices, the distinct hashes grouped by shard, shard ids and shard offsets."""
    codes, hashes = pd.factorize(request.hashes)
    shards = np.empty(len(hashes), request.shards.dtype)
    shards[codes] = request.shards
    positions, shard_ids, offsets = group_by_label(shards)
    return (
        positions[codes],
        scatter_columns(positions, hashes[None])[0],
        shard_ids,
        offsets,
    )


def _build_lookup_requests(
    needed: LookupPlanner, tables: NgramTables, texts: Texts, portion: pa.Array
) -> pa.Table:
    request_batches = []
    for request in needed(tables, texts):
        _, hashes, shard_ids, offsets = _group_hashes_by_shard(request)
        routing_values = request.kind, request.length, portion[0]
        kind, length, chunk_id = (
            pa.repeat(value, len(shard_ids)) for value in routing_values
        )
        columns = [kind, length, shard_ids, chunk_id, _to_binary_array(hashes, offsets)]
        request_batches.append(pa.record_batch(columns, [*_ROUTING_KEY, "hashes"]))
    return pa.Table.from_batches(request_batches)


def _serve_lookup_requests(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the values for each request row's hashes, in order. Expects rows sorted by shard."""
    tables = NgramTables(layout)
    for batch in batches:
        keys = [
            batch["kind"].dictionary_encode().indices,
            batch["length"],
            batch["shard"],
        ]
        responses = []
        for start, end in pairwise(find_run_offsets(*(key.to_numpy() for key in keys))):
            kind, length, shard = (batch[name][start].as_py() for name in SHARD_KEY)
            packed_hashes = Texts.of(batch["hashes"][start:end])
            hashes = np.frombuffer(packed_hashes.data, np.uint64)
            values = (
                tables.look_up_in(kind, length, shard, hashes).T.ravel().view(np.uint64)
            )
            offsets = packed_hashes.bounds // hashes.itemsize * RESPONSE_FIELDS[kind]
            overflow_indices = np.flatnonzero(values >= _OVERFLOW_MARKER)
            small = _to_binary_array(
                np.minimum(values, _OVERFLOW_MARKER).astype(np.uint8), offsets
            )
            responses.append(
                (
                    small,
                    _to_binary_array(
                        values[overflow_indices],
                        np.searchsorted(overflow_indices, offsets),
                    ),
                )
            )
        columns = [
            *(batch[name] for name in _ROUTING_KEY),
            *map(pa.concat_arrays, zip(*responses)),
        ]
        yield pa.record_batch(columns, [*_ROUTING_KEY, "small", "large"])


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array with one element per slice."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
