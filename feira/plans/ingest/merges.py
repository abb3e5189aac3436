"""Incremental merges of feed batches into a stored copy of a silver table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from feira.errors import require
from feira.functions.columns import is_lossy_cast, alias_columns
from feira.operators.frames import union_by_name
from feira.operators.joins import split_by_bloom_filter
from feira.operators.profiles import compare_profiles, profile_columns
from feira.plans.ingest.backlog import get_pending_batches
from feira.plans.ingest.feeds import (
    ITEM_EXPORT,
    ORDER_FEED,
    VERSION_COLUMN,
    Feed,
    filter_newer_than_stored,
)
from feira.session import cached, run_concurrently
from feira.sources.folders import Folder, WorkDir, resolve_work_folder
from feira.sources.parquet import ZSTD_OPTIONS, WriteResult, materialize
from feira.sources.schemas import get_policy_type
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import (
    KeyedTable,
    StoredTable,
    partition_by_bucket,
    partition_by_month,
)


class MergedTable:
    """A copy of a base silver table with a feed merged in, bucketed by key in ``<layer>/<table>``.

    The first batch writes the whole table. Later batches read only their keys' buckets and write
    only their changes, until the base table changes. A feed row replaces all silver rows with its
    key and is only superseded by a later version, so the result does not depend on how the feed is
    batched, ordered or replayed. The ``origin`` column records whether a row was kept, replaced
    existing rows or was added.
    """

    def __init__(
        self, shop: Shop, feed: Feed, work: Folder, layer: str = "silver"
    ) -> None:
        self._basis = f"silver {shop.version(feed.target)}"
        self._feed = feed
        self._key = list(feed.key)
        self._original = shop.table(feed.target)
        self.table = KeyedTable(
            work / layer / feed.target.name, feed.key, self._partitioning()
        )
        self.quarantine = StoredTable(work / "quarantine" / feed.target.name)

    @property
    def applied(self) -> list[str]:
        """The latest batch of each series that was merged into this version of the base table."""
        return self.table.batches[1:] if self.table.holds(self._basis) else []

    def catch_up(self, raw_df: DataFrame) -> None:
        """Merge the pending batches from the feed's full history."""
        for batch_id, batch_df in get_pending_batches(
            raw_df, self._feed.sequence, self.applied
        ).items():
            self.apply(batch_df, batch_id)

    def apply(self, raw_df: DataFrame, batch_id: str) -> None:
        """Merge raw rows in one commit and quarantine any new invalid rows."""
        if self.applied and self.table.holds(batch_id):
            return
        with cached(self._feed.screen(raw_df)) as validated_df:
            staged, _ = run_concurrently(
                raw_df.sparkSession,
                [
                    lambda: self._latest(validated_df),
                    lambda: self._set_aside(validated_df, batch_id),
                ],
            )
        if self.applied:
            self._merge_changes(staged, batch_id)
        else:
            self._merge_into_original(staged, batch_id)

    def conform(self) -> None:
        """Cast each column to its policy type if the cast is lossless for all its values."""
        stored_types = self._stored_types()
        to_cast = {
            name: dtype
            for name, dtype in stored_types.items()
            if dtype != get_policy_type(name, dtype)
        }
        if to_cast:
            count_exprs = [
                count_lossy_casts(name, dtype) for name, dtype in to_cast.items()
            ]
            lossy_counts = self.table.read().agg(*count_exprs).first()
            lossless_cols = [
                name for name, count in zip(to_cast, lossy_counts) if not count
            ]
            self._retype(
                {name: get_policy_type(name, to_cast[name]) for name in lossless_cols}
            )

    def read(self) -> DataFrame:
        """Read the current merged table without its internal columns."""
        df = self.table.read()
        return df.drop(*[name for name in df.columns if name.startswith("_")])

    def _partitioning(self) -> str:
        return partition_by_bucket(self._key[0])

    def _latest(self, validated_df: DataFrame) -> WriteResult:
        """Stage the latest valid row per key in the base schema; count lossy casts per column."""
        dtypes = dict(self._original.dtypes)
        latest_df = self._feed.latest(validated_df).withColumns(_build_casts(dtypes))
        lossy_counts = {
            name: count_lossy_casts(name, dtype) for name, dtype in dtypes.items()
        }
        partitions = f"collect_set({self.table.partitioning})"
        return materialize(
            latest_df, ZSTD_OPTIONS, partitions=partitions, **lossy_counts
        )

    def _set_aside(self, validated_df: DataFrame, batch_id: str) -> None:
        rejected_df = self._feed.rejects(validated_df).distinct()
        if self.quarantine.exists():
            if not (count := rejected_df.count()):
                return
            existing_df = self.quarantine.matching(
                rejected_df.select(self._feed.sequence), count
            )
            rejected_df = rejected_df.exceptAll(existing_df)
        self.quarantine.append(rejected_df, batch_id)

    def _merge_into_original(self, staged: WriteResult, batch_id: str) -> None:
        """Run the initial merge, writing rows whose key is not in the batch without a shuffle."""
        base_df = self._untouched(
            self._original.withColumn(VERSION_COLUMN, self._feed.silver_version())
        )
        candidates_df, unmatched_df = split_by_bloom_filter(
            base_df, staged.read().select(*self._key), staged.rows
        )
        changes_df = materialize(
            self._changes(staged.read(), candidates_df), ZSTD_OPTIONS
        ).read()
        unchanged_df = candidates_df.join(changes_df, self._key, "left_anti")
        draft = self.table.draft(
            union_by_name([changes_df, unchanged_df, unmatched_df]), gather=False
        )
        self.table.publish(draft, self._basis, batch_id)

    def _merge_changes(self, staged: WriteResult, batch_id: str) -> None:
        self._retype(
            {
                name: dtype
                for name, dtype in self._original.dtypes
                if staged.figures[name]
            }
        )
        latest_df = staged.read().withColumns(_build_casts(self._stored_types()))
        existing_df = materialize(
            self._former(latest_df.select(*self._key), staged)
        ).read()
        changes_df = materialize(self._changes(latest_df, existing_df)).read()
        self.table.upsert(
            changes_df, batch_id, existing_df.join(changes_df, self._key, "left_semi")
        )

    def _former(self, keys_df: DataFrame, staged: WriteResult) -> DataFrame:
        return self.table.matching(keys_df, staged.rows, staged.figures["partitions"])

    def _untouched(self, base_df: DataFrame) -> DataFrame:
        return base_df.withColumn("origin", lit("kept"))

    def _changes(self, latest_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return rows newer than ``existing_df``, with ``origin`` relative to the base table."""
        base_df = existing_df.filter("origin <> 'added'")
        base_keys_df = base_df.selectExpr(*self._key, "true AS _known").distinct()
        return (
            filter_newer_than_stored(latest_df, existing_df, self._key)
            .join(base_keys_df, self._key, "left")
            .selectExpr(*latest_df.columns, "IF(_known, 'replaced', 'added') AS origin")
        )

    def _stored_types(self) -> dict[str, str]:
        return dict(self.table.read([]).select(*self._original.columns).dtypes)

    def _retype(self, dtypes: Mapping[str, str]) -> None:
        """Rewrite the table if its types differ from ``dtypes``; fail if column profiles change."""
        stored_types = self._stored_types()
        if changed := {
            name: dtype for name, dtype in dtypes.items() if stored_types[name] != dtype
        }:
            draft = self.table.draft(
                self.table.read().withColumns(_build_casts(changed)), gather=False
            )
            before_df, after_df = (
                profile_columns(df, changed) for df in (self.table.read(), draft.read())
            )
            failures = (
                compare_profiles(before_df, after_df).filter("NOT passed").collect()
            )
            require(
                not failures,
                f"a change of type would alter {self._feed.target.name}: {failures}",
            )
            self.table.rewrite(draft)


class MergedOrders(MergedTable):
    """The merged orders table, partitioned by purchase month.

    The ``action`` column also distinguishes real updates from redelivered identical rows. To
    support this, each changed order stores its before-image from the base table.
    """

    def __init__(self, shop: Shop, work: Folder, layer: str = "silver") -> None:
        super().__init__(shop, ORDER_FEED, work, layer)
        self._row = f"struct({', '.join(self._original.columns)})"

    def _partitioning(self) -> str:
        return partition_by_month("data_compra")

    def _former(self, keys_df: DataFrame, staged: WriteResult) -> DataFrame:
        """Look up keys in all partitions, since an update can move an order out of any month."""
        return self.table.matching(keys_df, staged.rows)

    def _untouched(self, base_df: DataFrame) -> DataFrame:
        null_struct = f"IF(false, {self._row}, NULL)"
        return base_df.select(
            "*", *alias_columns(action="'unchanged'", _before=null_struct)
        )

    def _changes(self, latest_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        before_image = f"IF({VERSION_COLUMN} IS NULL, {self._row}, _before)"
        before_df = existing_df.select(*self._key, *alias_columns(_before=before_image))
        action = f"""
            CASE WHEN _before IS NULL THEN 'inserted'
                 WHEN _before <=> {self._row} THEN 'unchanged'
                 ELSE 'updated'
            END AS action"""
        newer_df = filter_newer_than_stored(latest_df, existing_df, self._key)
        return newer_df.join(before_df, self._key, "left").selectExpr(
            *latest_df.columns, action, "_before"
        )


def orders_silver_upsert(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Upsert the order feed into a copy of the silver orders table."""
    shop = open_shop(spark, source)
    orders = MergedOrders(shop, resolve_work_folder(spark, work_dir))
    orders.catch_up(ORDER_FEED.rows(shop))
    return orders.read()


def items_silver_merge(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Merge the landed item exports into a copy of the silver items; corrections replace lines."""
    shop = open_shop(spark, source)
    items = MergedTable(shop, ITEM_EXPORT, resolve_work_folder(spark, work_dir))
    items.catch_up(ITEM_EXPORT.rows(shop))
    return items.read()


def count_lossy_casts(name: str, dtype: str) -> Column:
    """Return an aggregate counting values that cannot be cast losslessly to the policy type."""
    return count_if(is_lossy_cast(name, dtype, get_policy_type(name, dtype)))


def _build_casts(dtypes: Mapping[str, str]) -> dict[str, Column]:
    return {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
