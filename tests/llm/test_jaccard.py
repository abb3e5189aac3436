"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from feira.llm import jaccard, queries, statements
from feira.llm.arrays import lengths_to_offsets
from feira.llm.components import connected_components
from feira.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from feira.llm.partenum import ShingleSets, compute_signatures
from feira.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_words,
    table,
    make_text,
    with_conflicting_columns,
)
from tests.support.compare import Result, assert_results_equal, run_sql
from tests.support.running import own_scratch


def shingles(content, width=5):
    words = (content or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width=5, percent=80):
    sets, cluster_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(sets[doc_id]), cluster_ids[doc_id]) for doc_id in range(len(sets))
    ]


def make_near_duplicates(seed):
    """Generate chains of edited copies, many near the threshold, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for base_seed in range(6):
        versions = [make_words(base_seed, rng.choice([12, 40, 90, 200]))]
        for _ in range(45):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 4)):
                i = rng.randrange(len(words) + 1)
                words[i : i + rng.randint(0, 1)] = make_words(
                    rng.randrange(5), rng.randint(0, 2)
                )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{make_text('passage', 80)} {make_text(f'own{n}', n // 2)}" for n in range(80)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_at_threshold_share_required_number_of_signatures(percent):
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 130), 400, 1000, 3000]:
        max_difference = overlap * 100 // percent - overlap
        for left_only in {0, max_difference // 2}:
            hashes = rng.integers(0, 2**64, overlap + max_difference, np.uint64)
            pair = np.sort(hashes[: left_only + overlap]), np.sort(hashes[left_only:])
            sets = ShingleSets(
                np.concatenate(pair), lengths_to_offsets([len(s) for s in pair])
            )
            signatures, set_ids, min_matches = compute_signatures(sets, percent)
            shared = np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1])
            assert len(shared) >= min_matches[np.isin(signatures, shared)].max()


def test_unrelated_sets_share_no_signature():
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, (500, 120), np.uint64))
    signatures, _, _ = compute_signatures(
        ShingleSets(hashes.ravel(), lengths_to_offsets([120] * 500)), 80
    )
    assert len(np.unique(signatures)) == len(signatures)


@pytest.mark.parametrize(
    ("width", "percent", "broadcast"), [(5, 80, True), (2, 85, False)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, broadcast):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = [
        *make_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    clusters = group_near_duplicates(
        docs, words=width, percent=percent, tile_shingles=1500
    )
    assert list(map(tuple, collect_sorted_by_id(clusters))) == brute_force_clusters(
        texts, width, percent
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = [*make_near_duplicates(1), None, ""]
    sets = list(map(shingles, texts))
    first_ids = [sets.index(s) if s else doc_id for doc_id, s in enumerate(sets)]
    expected = {
        (doc_id, first_id, 1.0)
        for doc_id, first_id in enumerate(first_ids)
        if first_id != doc_id
    }
    for a, b in combinations(sorted(set(first_ids)), 2):
        overlap = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if overlap and 100 * overlap >= 80 * union:
            expected.add((b, a, overlap / union))
    actual = find_similar_pairs(
        make_documents(spark, texts), tile_shingles=1500
    ).collect()
    assert sorted(actual) == sorted(expected)


def test_false_positive_candidates_are_rejected_and_intermediate_files_removed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jaccard, "_SPARE_BITS", 0)
    texts = make_near_duplicates(3)
    with own_scratch(spark, tmp_path):
        clusters = group_near_duplicates(make_documents(spark, texts))
    assert len(list(tmp_path.glob("*/scratch-*"))) == 1
    assert list(map(tuple, collect_sorted_by_id(clusters))) == brute_force_clusters(
        texts
    )


def test_null_and_duplicate_ids(spark):
    text_a = make_text(1, 30)
    text_b = make_text(2, 30)
    text_c = make_text(3, 30)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_b),
        (3, text_b),
        (9, text_a),
        *[(7, text_c)] * 2,
        (8, None),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    actual = Counter(
        (r.doc_id, r.component_id) for r in group_near_duplicates(docs).collect()
    )
    assert actual == {
        (None, None): 1,
        (5, 3): 2,
        (3, 3): 1,
        (9, 3): 1,
        (7, 7): 2,
        (8, 8): 1,
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated)] == [3, 7, 8, None]


def test_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    actual = dict(
        connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_report_matches_reference_sql(spark, corpus):
    expected = run_sql(statements.JACCARD_GROUPS_SQL, Path(corpus))
    assert_results_equal(Result.of(queries.jaccard_groups(spark, corpus)), expected)
