"""Length-bucketed batching of training documents with minimal padding.

Every sequence is padded to the upper boundary of its length bucket. The boundaries that minimize
padding are computed from the corpus's length histogram by dynamic programming, and each bucket is
then split into batches that fill a token budget.
"""

from __future__ import annotations

import base64
import os
import zlib
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    xxhash64,
)

from feira.llm.arrays import lengths_to_offsets
from feira.llm.corpus import share, persist_to_storage, with_computed_columns
from feira.llm.texts import Texts
from feira.operators.frames import create_small_dataframe
from feira.operators.joins import join_lookup, join_null_safe
from feira.operators.ranking import with_global_row_number

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched at most 1,000 characters at
# a time, because longer backtracking overflows the regex engine's stack.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,1000}(?!\S)|\s+"
)

_SEQUENCE_DDL = "token_start: bigint, n_tokens: int, tokens_crc32: bigint"

# Size of one broadcast plan row: nine numeric fields, the null bitmap and the hash table entry.
_PLAN_ROW_BYTES = 104


def load_tokenizer(path: str | os.PathLike | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file, by default the 50k one in ``$TOKENIZER_DIR``."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        path.stem,
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def plan_batches(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    *,
    max_length: int = 8192,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
    with_tokens: bool = False,
) -> DataFrame:
    """Assign every sequence of the documents (doc_id, text) to a batch and slot.

    Each document is tokenized, terminated with an end-of-text (EOT) token and split into sequences
    of at most ``max_length``; null or empty text yields only the EOT token. Every input row is
    assigned, including duplicates and rows with a null ID. Other columns are ignored, and empty
    input produces no rows.

    Return one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``tokens_crc32``,
    ``bucket``, ``padded_length``, ``batch_id`` and ``slot``, the last two zero-based. Sequences
    within a bucket are randomly ordered by ``seed``, and every batch but the bucket's last holds as
    many as ``batch_tokens`` allows. Only this metadata is sorted, never texts or tokens.

    ``with_tokens`` adds each sequence's unpadded ``tokens``, so ``gather_batches`` does not need
    the documents. Tokens are shuffled at most once, and only if the plan is too large to broadcast.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    tokenized = _tokenize_into_sequences(docs, tokenizer, max_length, with_tokens)
    sequences = persist_to_storage(
        tokenized.withColumn("serial", monotonically_increasing_id())
    )
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T

    boundaries = find_optimal_bucket_boundaries(lengths, counts, buckets)
    bucket_ids = np.searchsorted(boundaries, lengths)
    bucket_offsets = lengths_to_offsets(counts)[
        np.searchsorted(bucket_ids, np.arange(len(boundaries) + 1))
    ]
    batch_sizes = batch_tokens // boundaries
    batch_offsets = lengths_to_offsets(-(-np.diff(bucket_offsets) // batch_sizes))
    bucket_columns = (boundaries, batch_sizes, bucket_offsets + 1, batch_offsets)
    bucket_lookup = create_small_dataframe(
        docs.sparkSession,
        np.column_stack(
            [lengths, bucket_ids, *(column[bucket_ids] for column in bucket_columns)]
        ).tolist(),
        "n_tokens int, bucket int, padded_length int, capacity int, first bigint, batch bigint",
    )

    bucketed = sequences.drop("tokens").join(broadcast(bucket_lookup), "n_tokens")
    random_key = xxhash64("doc_id", "token_start", "tokens_crc32", lit(seed))
    plan = with_global_row_number(
        bucketed, ["bucket", random_key, "serial"], "position"
    ).selectExpr(
        "serial",
        *tokenized.drop("tokens").columns,
        "bucket",
        "padded_length",
        "batch + (position - first) div capacity AS batch_id",
        "int((position - first) % capacity) AS slot",
    )
    if with_tokens:
        tokens = sequences.select("serial", "tokens")
        plan_bytes = int(counts.sum()) * _PLAN_ROW_BYTES
        plan = join_lookup(tokens, plan, "serial", size=plan_bytes).select(
            *plan.columns, "tokens"
        )
    return plan.drop("serial")


def fill_batches(
    docs: DataFrame,
    plan: DataFrame,
    tokenizer: tiktoken.Encoding,
    *,
    max_length: int = 8192,
) -> DataFrame:
    """Like ``gather_batches``, but re-tokenize the source documents for a plan without tokens.

    Fail if a planned sequence is missing from the documents, for example because its text changed.
    """
    join_keys = ["doc_id", "token_start", "n_tokens", "tokens_crc32"]
    sequences = _tokenize_into_sequences(
        docs, tokenizer, max_length, with_tokens=True
    ).dropDuplicates(join_keys)
    joined = join_null_safe(plan.drop("tokens"), sequences, join_keys, "left")
    missing_error = raise_error(
        lit("the plan has a sequence that the documents do not hold")
    )
    return gather_batches(
        joined.withColumn("tokens", coalesce("tokens", missing_error)), tokenizer
    )


def gather_batches(plan: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Group a plan with tokens into rows of ``batch_id``, ``lengths`` and EOT-padded ``tokens``."""
    padding = array_repeat(lit(tokenizer.eot_token), expr("padded_length - n_tokens"))
    row = struct("slot", "n_tokens", concat("tokens", padding).alias("tokens"))
    batches = plan.groupBy("batch_id")
    return batches.agg(sort_array(collect_list(row)).alias("rows")).selectExpr(
        "batch_id", "rows.n_tokens AS lengths", "rows.tokens AS tokens"
    )


def find_optimal_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> np.ndarray:
    """Return the upper boundaries of at most ``max_buckets`` buckets that minimize padding.

    ``lengths`` and ``counts`` form a histogram in ascending order of length. ``cost[end]`` is the
    minimum padded size of the first ``end`` lengths using the buckets so far. The optimal start of
    the last bucket is non-decreasing in its end, which allows a divide-and-conquer search.
    """
    prefix_counts = lengths_to_offsets(counts).astype(float)
    cost = np.append(0.0, np.full(len(lengths), np.inf))
    starts = np.zeros((min(max_buckets, len(lengths)), len(lengths) + 1), np.int64)
    for best_start in starts:
        prev_cost = cost.copy()
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            first_end, last_end, low, high = stack.pop()
            if first_end <= last_end:
                end = (first_end + last_end) // 2
                candidates = slice(low, min(high + 1, end))
                costs = prev_cost[candidates] + lengths[end - 1] * (
                    prefix_counts[end] - prefix_counts[candidates]
                )
                best_start[end], cost[end] = low + costs.argmin(), costs.min()
                stack.append((first_end, end - 1, low, best_start[end]))
                stack.append((end + 1, last_end, best_start[end], high))
    ends = [len(lengths)]
    for best_start in starts[::-1]:
        ends.append(best_start[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def _tokenize_into_sequences(
    docs: DataFrame, tokenizer: tiktoken.Encoding, max_length: int, with_tokens: bool
) -> DataFrame:
    get_tokenizer = share(docs.sparkSession, tokenizer)

    def tokenize_and_split(text: bytes) -> list[tuple]:
        tokens = get_tokenizer().encode_to_numpy(
            text.decode(errors="replace"), disallowed_special=()
        )
        tokens = np.append(tokens, get_tokenizer().eot_token).astype("<i4")
        chunks = {
            start: tokens[start : start + max_length]
            for start in range(0, len(tokens), max_length)
        }
        return [
            (start, len(chunk), zlib.crc32(chunk), chunk if with_tokens else None)
            for start, chunk in chunks.items()
        ]

    def compute_sequences(texts: Texts) -> list:
        return [[tokenize_and_split(text) for text in texts.each()]]

    output_ddl = f"sequences array<struct<{_SEQUENCE_DDL}, tokens: array<int>>>"
    tokenized = with_computed_columns(
        docs.select("doc_id", "text"), compute_sequences, output_ddl
    )
    sequences = tokenized.select("doc_id", inline("sequences"))
    return sequences if with_tokens else sequences.drop("tokens")
