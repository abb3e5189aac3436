"""Join helpers for skewed or null join keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from feira.operators.frames import unique_column_name
from feira.sources.folders import Folder

BROADCAST_BYTES = 32 * 1024 * 1024

# Memory footprint of one broadcast row holding a 128-bit hash.
_HASH_ROW_BYTES = 64

# Target and maximum keys per 64-bit Bloom filter word. Above the maximum the filter is ineffective.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32

# Keys with more than 1% of the rows are salted across _NUM_SALTS buckets. All other keys rely on
# Spark's built-in skew join handling.
_MAX_HOT_KEYS = 100
_NUM_SALTS = 1000

# Fraction of rows sampled to estimate key frequencies. This affects partitioning, not results.
_SAMPLE_FRACTION = 0.01


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup table with one row per key, handling key skew.

    The lookup is broadcast if its in-memory ``size`` is at most ``BROADCAST_BYTES``. If ``size`` is
    omitted, the lookup must derive from a single table, whose file sizes are used. For larger
    lookups, hot keys are salted: their fact rows are spread across tasks and their lookup rows are
    replicated per salt. Detecting hot keys takes an extra pass over the join key, so ``fact_df``
    should be little more than a scan. ``how`` is "inner" or "left".
    """
    if (
        _input_files_within_limit(lookup_df, BROADCAST_BYTES)
        if size is None
        else size <= BROADCAST_BYTES
    ):
        return fact_df.join(broadcast(lookup_df), key, how)
    is_hot = col(key).isin(_find_hot_keys(fact_df, key))
    # Salt by partition ID rather than row hash so that duplicate rows are also spread out.
    salt = when(is_hot | isnull(key), spark_partition_id() % _NUM_SALTS).otherwise(0)
    salts = sequence(lit(0), when(is_hot, _NUM_SALTS - 1).otherwise(0))
    salt_col = unique_column_name(fact_df, "_salt")
    replicated_df = lookup_df.withColumn(salt_col, explode(salts))
    return (
        fact_df.withColumn(salt_col, salt)
        .join(replicated_df, [key, salt_col], how)
        .drop(salt_col)
    )


def restrict(table: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Semi-join ``table`` to ``keys``, which has at most ``count`` rows.

    Small key sets are broadcast as hashes, so a small batch filters the large table at scan time
    without shuffling it. For larger key sets, the candidate rows are shuffled.
    """
    candidates_df = narrowed(table, keys, count)
    if count * _HASH_ROW_BYTES > BROADCAST_BYTES:
        return join_null_safe(candidates_df, keys.distinct(), keys.columns, "left_semi")
    return candidates_df


def narrowed(table: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Prefilter ``table`` for a join without shuffling it, returning a superset of ``restrict``."""
    return split_by_bloom_filter(table, keys, count)[0]


def split_by_bloom_filter(
    table: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match ``keys`` (at most ``count`` rows) and the rest.

    Rows with equal keys land in the same split, and the table is not shuffled. Key sets too large
    to broadcast as hashes use a Bloom filter within the same size limit, allowing false positives.
    """
    max_broadcast_rows = BROADCAST_BYTES // _HASH_ROW_BYTES
    if count > max_broadcast_rows * _MAX_KEYS_PER_WORD:
        return table, table.limit(0)
    key_cols = keys.columns
    keys = keys.select(
        *[col(name).cast(table.schema[name].dataType) for name in key_cols]
    )
    # Two seeds give a 128-bit hash. xxhash64 skips nulls, so include explicit null indicators.
    hashes = [
        xxhash64(lit(seed), *key_cols, *map(isnull, key_cols)) for seed in range(2)
    ]
    if count <= max_broadcast_rows:
        filter_df = keys.select(*hashes)
        condition = (hashes[0] == col("_hash")) & (hashes[1] == col("_check"))
    else:
        word_index = pmod(
            hashes[0], lit(min(max_broadcast_rows, count // _KEYS_PER_WORD + 1))
        )
        mask = _bloom_bit_mask(hashes[1])
        filter_df = keys.groupBy(word_index).agg(bit_or(mask))
        condition = (word_index == col("_hash")) & (
            mask.bitwiseAND(bitwise_not("_check")) == 0
        )
    filter_df = broadcast(filter_df.toDF("_hash", "_check"))
    return table.join(filter_df, condition, "left_semi"), table.join(
        filter_df, condition, "left_anti"
    )


def left_join_salting_nulls(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Left join on a string key that is null in many fact rows.

    Null-key rows never match, and are partitioned by the string column ``salt_col`` to avoid skew.
    """
    right_key = f"_right_{key}"
    condition = (coalesce(key, salt_col) == col(right_key)) & isnotnull(key)
    return fact_df.join(
        lookup_df.withColumnRenamed(key, right_key), condition, "left"
    ).drop(right_key)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``key`` using null-safe equality, plus an optional extra ``condition``."""
    right_aliases = {name: f"_right_{name}" for name in key}
    keys_match = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    on = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(right_aliases), on, how).drop(
        *right_aliases.values()
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Derive a 64-bit mask with up to three bits set from ``key_hash``."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", expr("1L"), pos) for pos in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def _input_files_within_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files total at most ``max_bytes``; False for non-file sources."""
    files = df.inputFiles()
    sizes = (Folder(df.sparkSession, unquote(uri)).size() for uri in files)
    return bool(files) and all(total <= max_bytes for total in accumulate(sizes))


def _find_hot_keys(fact_df: DataFrame, key: str) -> list:
    sample_df = (
        fact_df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).toDF("key")
    )
    counts_df = sample_df.rollup("key").count().filter("count > 1")
    top_counts = dict(counts_df.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1))
    total = top_counts.pop(None, 0)
    return [
        value for value, count in top_counts.items() if count * _MAX_HOT_KEYS > total
    ]
