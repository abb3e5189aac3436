"""Tests for DataFrame operators against brute-force results, with hot keys, ties and nulls."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, percentile, spark_partition_id

from feira.operators import joins
from feira.operators.frames import (
    get_latest_per_key,
    count_rows_per_key,
    create_small_dataframe,
)
from feira.operators.joins import (
    join_lookup,
    left_join_salting_nulls,
    restrict,
    split_by_bloom_filter,
)
from feira.operators.profiles import compare_profiles, profile_columns
from feira.operators.quantiles import exact_quantiles, exact_quantiles_by_key
from feira.operators.ranking import with_global_row_number
from tests.support.compare import assert_results_equal
from tests.support.running import get_physical_plan

_RANDOM = np.random.default_rng(0)
DISTRIBUTIONS = {
    "prices": np.round(_RANDOM.lognormal(4, 1, 5000), 2),
    "one value holds most rows": np.r_[
        np.full(4000, 19.9), _RANDOM.normal(19.9, 1e-3, 1000)
    ],
    "neighbouring doubles": 1e9 + np.arange(5000) * np.spacing(1e9),
    "tiny and huge": _RANDOM.choice([-1, 1], 500)
    * 10.0 ** _RANDOM.uniform(-12, 300, 500),
    "single value": np.array([-0.0]),
}


@pytest.fixture
def no_broadcasts(spark):
    """Return a session that shuffles joins into eight partitions to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def skewed_facts(spark):
    """Return fact rows where 1/3 have key 0, 1/6 have a null key, and some have no lookup match."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 500 END"
    return spark.range(0, 12_000, 1, 64).selectExpr("id", f"string({key_expr}) AS key")


def lookup_rows(spark):
    return spark.range(400).selectExpr("string(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_quantiles_are_exact(spark, name):
    values = DISTRIBUTIONS[name]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    df = create_small_dataframe(
        spark, [(v,) for v in [*values.tolist(), None]], "v double"
    ).repartition(3)
    actual = exact_quantiles(df, ["v"], probabilities)["v"]
    assert actual == pytest.approx(
        np.quantile(values, probabilities).tolist(), rel=1e-15, abs=0
    )


def test_all_null_column_has_null_quantiles(spark):
    df = create_small_dataframe(spark, [(None, 4)], "a double, b int")
    assert exact_quantiles(df, ["a", "b"], [0.5]) == {"a": [None], "b": [4]}


def test_quantiles_by_group_are_exact(spark):
    df = skewed_facts(spark).selectExpr(
        "key", "IF(id % 7 > 0, id * 37 % 999 / 99 - 3, NULL) v"
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "greatest": 1.0,
    }
    agg_exprs = [percentile("v", p).alias(name) for name, p in probabilities.items()]
    expected_df = df.groupBy("key").agg(*agg_exprs)
    assert_results_equal(
        exact_quantiles_by_key(df, "key", "v", **probabilities), expected_df
    )


def test_global_row_numbers_are_consecutive_across_partitions(no_broadcasts):
    df = no_broadcasts.range(5000).selectExpr("id", "IF(id % 3 = 0, 7, id % 100) AS v")
    numbered_df = with_global_row_number(df, [desc("v"), "id"], "position")
    rows = numbered_df.collect()
    assert numbered_df.rdd.getNumPartitions() == 8
    assert rows == sorted(rows, key=lambda row: (-row.v, row.id))
    assert [row.position for row in rows] == list(range(1, 5001))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_preserves_rows_and_reduces_skew(no_broadcasts, how):
    facts_df = skewed_facts(no_broadcasts)
    lookup_df = lookup_rows(no_broadcasts)
    joined_df = join_lookup(facts_df, lookup_df, "key", how)
    assert_results_equal(joined_df, facts_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_is_broadcast_only_below_file_size_threshold(
    no_broadcasts, tmp_path, monkeypatch
):
    lookup_rows(no_broadcasts).write.parquet(str(tmp_path / "a lookup"))
    facts_df = skewed_facts(no_broadcasts)
    lookup_df = no_broadcasts.read.parquet(str(tmp_path / "a lookup"))
    assert "Broadcast" in get_physical_plan(join_lookup(facts_df, lookup_df, "key"))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(join_lookup(facts_df, lookup_df, "key"))


@pytest.mark.parametrize("count", [3, 10**9])
def test_batch_size_changes_restrict_join_strategy_but_not_result(no_broadcasts, count):
    df = create_small_dataframe(
        no_broadcasts, [(1, None), (None, 1), (1, 1), (2, 2)], "a int, b int"
    )
    keys_df = create_small_dataframe(
        no_broadcasts, [(1, None), (2, 2), (2, 2)], "a int, b int"
    )
    filtered_df = restrict(df, keys_df, count)
    assert sorted(filtered_df.collect()) == [(1, None), (2, 2)]
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (count == 3)


def test_bloom_filter_prunes_most_unmatched_rows_above_broadcast_threshold(
    no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    df = no_broadcasts.range(10_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    keys_df = df.filter("id % 20 = 0").select("key")
    expected_ids = set(range(0, 10_000, 20))
    candidate_ids, pruned_ids = (
        [row.id for row in part.collect()]
        for part in split_by_bloom_filter(df, keys_df, 500)
    )
    assert sorted(candidate_ids + pruned_ids) == list(range(10_000))
    assert expected_ids <= set(candidate_ids) and len(candidate_ids) < 700
    assert {row.id for row in restrict(df, keys_df, 500).collect()} == expected_ids


def test_uniformly_distributed_keys_are_not_salted(no_broadcasts):
    facts_df = no_broadcasts.range(300_000).selectExpr("string(id % 500) AS key")
    assert "INSET" not in get_physical_plan(
        join_lookup(facts_df, lookup_rows(no_broadcasts), "key")
    )


def test_null_join_keys_stay_unmatched_and_are_salted_across_partitions(no_broadcasts):
    facts_df = no_broadcasts.range(4000).selectExpr(
        "string(id)", "IF(id = 9, '7', NULL) AS key"
    )
    joined_df = left_join_salting_nulls(
        facts_df, lookup_rows(no_broadcasts), "key", "id"
    )
    assert joined_df.dropna(thresh=2).collect() == [("9", "7", 14)]
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_latest_per_key_drops_old_versions_before_shuffle(spark):
    latest_df = get_latest_per_key(skewed_facts(spark), ["key"], "id")
    expected_df = skewed_facts(spark).groupBy("key").agg(F.max("id").alias("id"))
    assert_results_equal(latest_df, expected_df.select("id", "key"))
    pre_shuffle_plan = get_physical_plan(latest_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_rows_are_counted_per_key_and_dataframe(spark):
    left_df = create_small_dataframe(spark, [("a",), ("a",), (None,)], "key string")
    right_df = create_small_dataframe(spark, [("a",), ("b",)], "key string")
    counts = count_rows_per_key({"l": left_df, "r": right_df}, "key").collect()
    assert set(map(tuple, counts)) == {("a", 2, 1), ("b", 0, 1), (None, 1, 0)}


@pytest.mark.parametrize(
    ("after", "passed"),
    [
        ([0.3, 0.2, 0.1, 0.0], True),
        ([0.1, 0.2, 0.3, None], False),
        ([0.1, 0.2, 0.3], False),
        ([0.1, 0.2, 0.31, 0.0], False),
    ],
    ids=["only the order of the sum", "a value lost", "a row lost", "a value changed"],
)
def test_profile_comparison_distinguishes_data_loss_from_rounding_error(
    spark, after, passed
):
    def build_profile(values):
        return profile_columns(
            create_small_dataframe(spark, [(v,) for v in values], "v double"), ["v"]
        )

    report_df = compare_profiles(
        build_profile([0.1, 0.2, 0.3, 0.0]), build_profile(after)
    )
    assert report_df.first().passed is passed
