"""Approximate nearest neighbour search with a permutation index.

Nearby vectors have similar nearest pivots, in a similar order. Each vector is therefore represented
by its ranked nearest pivots and added, with the pivot's position, to each pivot's posting list in
an inverted index. A query reads only the posting lists of its own pivots, ranks the vectors by
Spearman footrule distance, and reranks the top candidates by exact distance.

The index is hash-partitioned by row into evenly sized shards, so neither popular pivots nor
duplicate embeddings cause skew. Queries run in blocks against every shard, so the cost is
proportional to the number of queries times the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feira.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from feira.llm.corpus import persist_to_storage
from feira.llm.learning import may_rank_in_top_n, estimate_rank_from_hash
from feira.llm.parcels import required_shard_count

_QUERIES_PER_BLOCK = 8192
_PIVOT_RANKING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, the number of pivots stored per vector, and a DataFrame of one row per shard."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int


class _Shard(NamedTuple):
    """Vectors sorted by id. The postings of pivot ``p`` span ``files[p]`` to ``files[p + 1]``."""

    ids: np.ndarray
    vectors: np.ndarray
    files: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


_SHARD_DDL = (
    "shard bigint, ids array<bigint>, vectors array<double>, files array<bigint>, "
    "rows array<int>, positions array<smallint>"
)


def build_index(
    vectors: DataFrame,
    *,
    pivots: int = 1024,
    prefix: int = 128,
    shard_values: int = 1 << 20,
) -> PermutationIndex:
    """Index all (vec_id, embedding) rows, sampling ``pivots`` distinct vectors as the pivots.

    Rows with a null id are dropped, as are vectors that are null, all zero, contain null or
    non-finite components, or differ from the most common dimension. Rows are deduplicated.
    ``shard_values`` is the target number of vector components per shard.
    """
    valid_df = persist_to_storage(_filter_valid_vectors(vectors))
    embedding_hash = xxhash64("embedding")
    dim_counts_df = valid_df.groupBy(size("embedding").alias("length")).agg(
        count("*").alias("count"), approx_count_distinct(embedding_hash)
    )
    dim, row_count, distinct_count = dim_counts_df.orderBy(
        desc("count"), "length"
    ).first() or (1, 0, 0)
    valid_df = valid_df.filter(size("embedding") == dim)
    # Halve the estimate to stay below the true distinct count, so the filter errs on keeping rows.
    candidates_df = valid_df.filter(
        may_rank_in_top_n(
            estimate_rank_from_hash(embedding_hash, distinct_count // 2), pivots
        )
    ).select("embedding")
    pivot_vectors = _to_embedding_matrix(
        candidates_df.distinct().orderBy(embedding_hash).limit(pivots).toArrow(), dim
    )
    prefix, shard_count = min(prefix, len(pivot_vectors)), required_shard_count(
        row_count * dim, shard_values
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        embeddings = _to_embedding_matrix(shard, dim)
        nearest = find_nearest_pivots(embeddings, pivot_vectors, prefix).ravel()
        rows, positions = np.divmod(np.argsort(nearest, kind="stable"), prefix)
        posting_offsets = lengths_to_offsets(
            np.bincount(nearest, minlength=len(pivot_vectors))
        )
        ids = shard["vec_id"].to_numpy()
        arrays = _Shard(
            ids,
            embeddings.ravel(),
            posting_offsets,
            rows.astype(np.int32),
            positions.astype(np.int16),
        )
        columns = [
            shard["shard"][:1],
            *(to_list_array([0, len(array)], array) for array in arrays),
        ]
        return pa.table(columns, ["shard", *arrays._fields])

    sharded_df = valid_df.withColumn("shard", _hash_partition_id(shard_count))
    index_df = persist_to_storage(
        sharded_df.groupBy("shard").applyInArrow(build_shard, _SHARD_DDL)
    )
    return PermutationIndex(pivot_vectors, prefix, index_df, shard_count)


def search(
    index: PermutationIndex, queries: DataFrame, *, k: int = 10, depth: int = 256
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per (vec_id, embedding) query, excluding its id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (exact Euclidean distance),
    with ties broken by the smaller id. Each shard reranks its top ``depth`` candidates by exact
    distance, doubling the depth until the results stop improving. Queries that are not valid for
    the index return no rows. Matches are deduplicated by id, keeping the minimum distance.
    """
    pivots = index.pivots
    prefix = index.prefix
    dim = index.pivots.shape[1]
    valid_queries_df = persist_to_storage(
        _filter_valid_vectors(queries).filter(size("embedding") == dim)
    )
    block_count = required_shard_count(valid_queries_df.count(), _QUERIES_PER_BLOCK)

    def search_block(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = list(_search_shards(shards, query_block, pivots, prefix, k, depth))
        columns = map(np.concatenate, zip(*matches)) if matches else [[]] * 3
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table(list(columns), schema=pa.schema(types))

    query_groups = valid_queries_df.withColumn("block", _hash_partition_id(block_count))
    query_groups = query_groups.withColumn(
        "shard", _explode_partition_ids(index.shard_count)
    ).groupBy("shard", "block")
    shard_groups = index.shards.withColumn(
        "block", _explode_partition_ids(block_count)
    ).groupBy("shard", "block")
    output_schema = "query_id bigint, vec_id bigint, score double"
    matches_df = shard_groups.cogroup(query_groups).applyInArrow(
        search_block, output_schema
    )
    matches_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    nearest = np.empty((len(vectors), prefix), np.min_scalar_type(len(pivots)))
    for start in range(0, len(vectors), _PIVOT_RANKING_BATCH_SIZE):
        batch = slice(start, start + _PIVOT_RANKING_BATCH_SIZE)
        distances = np.sum(pivots**2, axis=1) - 2 * vectors[batch] @ pivots.T
        closest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        order = np.argsort(np.take_along_axis(distances, closest, axis=1), axis=1)
        nearest[batch] = np.take_along_axis(closest, order, axis=1)
    return nearest


def footrule_distance(shard: _Shard, permutation: np.ndarray) -> np.ndarray:
    """Return the Spearman footrule distance from ``permutation`` to each vector's pivot ranking.

    A pivot missing from a ranking is placed just past its end. Disjoint rankings have the maximum
    distance, and each shared pivot reduces it by twice the gap from its later position to the end.
    """
    prefix = len(permutation)
    starts = shard.files[permutation]
    sizes = shard.files[1:][permutation] - starts
    postings = concat_ranges(starts, sizes)
    query_positions = np.repeat(np.arange(prefix, dtype=np.int16), sizes)
    max_positions = np.maximum(shard.positions[postings], query_positions)
    overlap_scores = np.bincount(
        shard.rows[postings], prefix - max_positions, len(shard.ids)
    )
    return (prefix * (prefix + 1) - 2 * overlap_scores).astype(
        np.min_scalar_type(prefix * (prefix + 1))
    )


def _hash_partition_id(partition_count: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(partition_count))


def _explode_partition_ids(partition_count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(partition_count - 1)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null_df = vectors.select(col("vec_id").cast("bigint"), "embedding").dropna()
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return non_null_df.filter(
        is_finite & exists("embedding", lambda x: x != 0)
    ).distinct()


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, dim)
    )


def _search_shards(
    shards: pa.Table,
    query_block: pa.Table,
    pivots: np.ndarray,
    prefix: int,
    k: int,
    depth: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    if not len(shards):
        return
    shard = _Shard(*(shards[name][0].values.to_numpy() for name in _Shard._fields))
    vectors = shard.vectors.reshape(len(shard.ids), -1)
    queries = _to_embedding_matrix(query_block, pivots.shape[1])
    permutations = find_nearest_pivots(queries, pivots, prefix)
    for query_id, query, permutation in zip(
        query_block["vec_id"].to_numpy(), queries, permutations
    ):
        ranking = np.argsort(footrule_distance(shard, permutation), kind="stable")
        ranking = ranking[shard.ids[ranking] != query_id]
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        scored_count = 0
        while scored_count < len(ranking):
            candidates = ranking[scored_count : max(2 * scored_count, depth)]
            distances = np.sqrt(np.sum((vectors[candidates] - query) ** 2, axis=1))
            previous_ids = ids
            scored_count = scored_count + len(candidates)
            ids, scores = _select_top_k(
                np.append(ids, shard.ids[candidates]), np.append(scores, distances), k
            )
            if len(ids) == k and np.array_equal(ids, previous_ids):
                break
        yield np.full(len(ids), query_id), ids, scores


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` lowest-scoring distinct ids and their scores."""
    order = np.lexsort([ids, scores])
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]
