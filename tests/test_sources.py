"""Tests for reading shop tables and publishing results safely."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from feira import CatalogShop, Shop, read_table
from feira.errors import SchemaMismatch
from feira.operators.frames import create_small_dataframe
from feira.plans.marts import basket_size_summary, count_marts_rebuild, sales_mart_build
from feira.sources.folders import Folder, shared_folder, resolve_work_folder
from feira.sources.parquet import materialize
from feira.sources.schemas import ITEMS, PAYMENTS, SILVER_TABLES
from feira.sources.shop import open_shop
from feira.sources.tables import TOMBSTONE_COLUMN, KeyedTable, StoredTable
from tests.support.compare import assert_results_equal, run_reference_query
from tests.support.running import get_file_mtimes
from tests.support.shops import append_files


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "table")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_draft_is_not_visible_until_published(spark, folder):
    table = StoredTable(folder)
    old_snapshot_df = table.replace(spark.range(2), "first")
    draft = table.draft(spark.range(5), total="sum(id)")
    assert draft.figures == {"rows": 5, "total": 10}
    assert ids(StoredTable(folder).read()) == [0, 1]
    table.publish(draft, "second")
    assert ids(StoredTable(folder).read()) == [0, 1, 2, 3, 4]
    assert ids(old_snapshot_df) == [0, 1]


def test_append_is_idempotent_per_batch(spark, folder, tmp_path):
    StoredTable(folder).append(spark.range(2), "a")
    StoredTable(folder).append(spark.range(1), "b")
    mtimes_before = get_file_mtimes(tmp_path)
    StoredTable(folder).append(spark.range(2), "a")
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert ids(StoredTable(folder).read()) == [0, 0, 1]


def test_conflicting_concurrent_write_is_rejected(spark, folder):
    first_writer = StoredTable(folder)
    second_writer = StoredTable(folder)
    assert not second_writer.exists()
    first_writer.append(spark.range(1), "one")
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(9), "other")
    assert ids(StoredTable(folder).read()) == [0]


def test_reading_unpublished_table_raises(folder):
    with pytest.raises(FileNotFoundError):
        StoredTable(folder).read()


def test_keyed_table_matches_reference_dict_after_upserts_and_deletes(spark, folder):
    rng = random.Random(0)
    table = KeyedTable(folder, ["key"], "string(key <=> 1)")
    reference = {}
    for batch_number in range(19):
        keys = rng.sample([None, *range(25)], 20 if batch_number == 0 else 2)
        rows = [(key, batch_number, rng.random() < 0.3) for key in keys]
        reference.update(
            {key: None if is_deleted else batch_number for key, _, is_deleted in rows}
        )
        table.upsert(
            create_small_dataframe(
                spark, rows, f"key int, v int, {TOMBSTONE_COLUMN} boolean"
            ),
            str(batch_number),
        )
    expected = {(key, value) for key, value in reference.items() if value is not None}
    assert len(table.parts) < 19
    assert set(read_table(spark, folder).collect()) == expected
    lookup_keys_df = create_small_dataframe(spark, [(None,), (1,), (2,)], "key int")
    matched_df = (
        table.matching(lookup_keys_df, 3)
        .filter(f"NOT {TOMBSTONE_COLUMN}")
        .drop(TOMBSTONE_COLUMN)
    )
    assert set(matched_df.collect()) == {
        row for row in expected if row[0] in (None, 1, 2)
    }
    assert table.rows == len(expected)


def test_compaction_preserves_base_part_and_batch_idempotency(spark, folder):
    table = StoredTable(folder, "string(id % 2)")
    table.append(spark.range(1000), "batch: 0")
    (base_part,) = table.parts
    for batch_number in range(1, 41):
        table.append(spark.range(1, numPartitions=1), f"batch: {batch_number}")
    assert table.partitions["1"] == {base_part: 500}
    assert table.partitions["0"][base_part] == 500 and len(table.partitions["0"]) < 16
    assert table.batches == ["batch: 40"]
    table.append(spark.range(7), "batch: 3")
    assert table.rows == table.read().count() == 1040


def test_upsert_does_not_duplicate_key_that_changes_partition(spark, folder):
    table = KeyedTable(folder, ["id"], "place")
    table.upsert(spark.range(3).selectExpr("id", "'home' AS place"), "batch: 0")
    for batch_number, partition in enumerate(["away", "home"] * 5, 1):
        update_df = create_small_dataframe(
            spark, [(1, partition)], "id bigint, place string"
        )
        table.upsert(
            update_df,
            f"batch: {batch_number}",
            table.matching(update_df.select("id"), 1),
        )
        assert sorted(table.read().collect()) == [
            (0, "home"),
            (1, partition),
            (2, "home"),
        ]
    assert read_table(spark, folder, ["away"]).isEmpty()


def test_folder_size_is_sum_of_file_sizes(folder):
    (folder / "inner").add_text("a", "x" * 5000)
    folder.add_text("b", "xyz")
    assert (folder.size(), (folder / "b").size()) == (5003, 3)


def test_work_folders_use_session_checkpoint_dir(spark, tmp_path):
    shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(materialize(session.range(1)).folder).is_relative_to(tmp_path)
    assert Path(resolve_work_folder(session, None)).is_relative_to(tmp_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_version_tracks_table_changes_but_is_stable_within_run(spark, tmp_path):
    append_files(tmp_path, order_items=[{"order_id": "a"}], order_payments=[])
    original_shop = open_shop(spark, tmp_path)
    original_version = original_shop.version(ITEMS, PAYMENTS)
    append_files(tmp_path, order_items=[{"order_id": "b"}])
    reopened_shop = open_shop(spark, tmp_path)
    assert reopened_shop.version(ITEMS, PAYMENTS) != original_version
    assert reopened_shop.version(ITEMS) != original_shop.version(ITEMS)
    assert reopened_shop.version(PAYMENTS) == original_shop.version(PAYMENTS)


def test_jobs_accept_dataframes_with_migrated_types_and_extra_columns(spark, shops):
    items_df = open_shop(spark, shops["awkward"]).table(ITEMS)
    items_df = items_df.withColumns(
        {"order_item_id": expr("double(order_item_id)"), "note": lit(1)}
    )
    summary_df = basket_size_summary(spark, Shop(spark, {"order_items": items_df}))
    assert_results_equal(
        summary_df, run_reference_query("basket_size_summary", shops["awkward"])
    )


def test_jobs_read_from_catalog_and_resume_on_explicit_version(spark, shops, tmp_path):
    name_overrides = {ITEMS.name: "sold_units"}
    for spec in SILVER_TABLES:
        table_df = open_shop(spark, shops["awkward"]).table(spec)
        table_df.createOrReplaceGlobalTempView(name_overrides.get(spec.name, spec.name))

    def rebuild():
        shop = CatalogShop(
            spark, "global_temp", name_overrides, version="2018/09/01 06:00"
        )
        return count_marts_rebuild(spark, shop, tmp_path)

    assert_results_equal(
        rebuild(), run_reference_query("count_marts_rebuild", shops["awkward"])
    )
    mtimes_before = get_file_mtimes(tmp_path)
    rebuild()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_missing_table_error_includes_table_name(spark):
    with pytest.raises(LookupError, match="order_items"):
        basket_size_summary(spark, Shop(spark, {}))


def test_schema_mismatch_fails_job_before_writing(spark, shops, tmp_path):
    empty_shop = open_shop(spark, shops["empty"])
    table_dfs = {spec.name: empty_shop.table(spec) for spec in SILVER_TABLES}
    table_dfs[ITEMS.name] = (
        table_dfs[ITEMS.name].withColumn("price", lit("9")).drop("seller_id")
    )
    with pytest.raises(SchemaMismatch, match="seller_id is missing.*price is string"):
        sales_mart_build(spark, Shop(spark, table_dfs), tmp_path)
    assert not get_file_mtimes(tmp_path)
