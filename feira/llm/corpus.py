"""Helpers for running vectorized code over a DataFrame of texts and joining the results back."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, sha2, struct, substring, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feira.llm.arrays import lengths_to_offsets, portions
from feira.llm.texts import Texts
from feira.operators.frames import unique_column_name
from feira.operators.joins import join_lookup
from feira.sources.parquet import materialize

T = TypeVar("T")

# Bytes of text a task processes at a time, which bounds memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

# Stay just under a power of two, where Arrow's buffers would double in size again.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

# Per-row overhead of a broadcast table, excluding the values.
_ROW_BYTES = 32


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    Spark's default is tuned for narrow rows. With documents, the JVM and Python buffers for one
    batch would use hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a task's rows and their texts in chunks of about ``chunk_bytes`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in portions(lengths_to_offsets(lengths), chunk_bytes):
            chunk = batch.slice(start, end - start)
            yield chunk, Texts.of(chunk["text"])
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    ddl: str,
    *inputs: Column | str,
    portion: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by calling ``compute(texts, *inputs)`` on each chunk."""
    configure_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk, texts in iter_text_chunks(
            map(pa.RecordBatch.from_struct_array, batches), portion
        ):
            values = compute(texts, *chunk.columns[1:])
            arrays = [
                pa.array(v, field.type) for v, field in zip(values, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so a later filter on an output column does not run the UDF twice.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    struct_col = unique_column_name(docs, "computed")
    computed = docs.withColumn(struct_col, compute_udf(struct("text", *inputs)))
    return computed.withColumns(
        {field: col(struct_col)[field] for field in schema.names}
    ).drop(struct_col)


def text_digest() -> Column:
    """Return a 128-bit digest of ``text``, used as a join key so duplicates share annotations."""
    return unhex(substring(sha2("text", 256), 1, 32))


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join documents to annotations that have at most one row per ``join_key``.

    The annotations are materialized and their uncompressed size is measured. If small enough, they
    are broadcast; otherwise the documents are shuffled, with hot keys spread over many tasks.
    """
    size_expr = f"coalesce(sum({_ROW_BYTES} + octet_length(to_json(struct(*)))), 0)"
    write_result = materialize(annotations_df, size=size_expr)
    return join_lookup(
        docs, write_result.read(), join_key, how, write_result.figures["size"]
    )


def join_by_text_digest(
    docs: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join annotations to documents on the text digest; unmatched documents get null.

    ``annotations_df`` has one row per digest in ``key``, and one value column. Return the joined
    DataFrame and the generated name of that column.
    """
    key_col = unique_column_name(docs, "text_key")
    value_col = unique_column_name(docs, "facts")
    lookup = annotations_df.select("key", *annotations_df.drop("key").columns).toDF(
        key_col, value_col
    )
    return (
        join_annotations(
            docs.withColumn(key_col, text_digest()), lookup, key_col, "left"
        ).drop(key_col),
        value_col,
    )


def persist_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss."""
    return materialize(df).read()


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model whose size is bounded by its parameters; return a lazy getter for tasks."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache = []

    def get_model() -> T:
        if not cache:
            cache.append(pickle.loads(broadcast.value))
        return cache[0]

    return get_model
