"""Tests for the permutation index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from feira.llm.__main__ import main
from feira.llm.neighbours import build_index, search
from tests.llm.support import read, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(rows, vectors, query_ids):
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            n for n in np.argsort(distances, kind="stable") if n != query_id
        ][:10]
        results = sorted(row for row in rows if row.query_id == query_id)
        assert [row["rank"] for row in results] == list(range(1, 11))
        assert results == sorted(results, key=lambda row: (row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(distances[row.vec_id], 1e-12) for row in results
        )
        hits += len({row.vec_id for row in results} & set(nearest_ids))
    return hits / (10 * len(query_ids))


def test_recall_across_shards_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(12_000, 48))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, shard_values=200_000)
    results = search(index, df.filter("vec_id % 100 = 0")).collect()
    assert index.shard_count == 3
    assert recall(results, vectors, range(0, 12_000, 300)) == 1
    assert recall(results, vectors, [n for n in range(0, 12_000, 100) if n % 3]) > 0.95


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (4, [1, 2]),
        (3, [1, -2]),
        (5, [4, 4]),
        (5, [2, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 2, 3]]
    df = table(
        spark,
        [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    df = with_conflicting_columns(df)
    results = search(build_index(df), df.filter("vec_id = 0 OR vec_id >= 10")).collect()
    assert sorted(results) == [(0, 1, 5, 1.0), (0, 2, 3, 2.0), (0, 3, 4, 2.0)]


def test_empty_tables_and_single_vector_return_no_neighbours(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    for indexed_df, query_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert search(build_index(indexed_df), query_df).collect() == []


def test_cli_writes_nearest_neighbours_report(spark, corpus, tmp_path):
    vectors = np.array([row["embedding"] for row in read(corpus, "embeddings")])
    main(["nearest_neighbours", "--data", corpus, "--output", f"{tmp_path}/found"])
    results = spark.read.parquet(f"{tmp_path}/found").collect()
    assert recall(results, vectors, range(0, len(vectors), 100)) >= 0.9
