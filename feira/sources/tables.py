"""Write-audit-publish for Parquet: write a new directory, validate it, then commit a manifest.

Spark's built-in overwrite and append expose partial writes to readers and can duplicate rows on
reruns. This module never overwrites files, so a job that fails before committing leaves the table
unchanged. The manifest records committed batch IDs, which makes retries idempotent.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from feira.operators.frames import union_by_name
from feira.operators.joins import join_null_safe, narrowed, restrict
from feira.sources.folders import Folder
from feira.sources.parquet import (
    ZSTD_OPTIONS,
    PARTITION_COLUMN,
    WriteResult,
    write_parquet,
)

# Flags rows of a keyed table that are hidden from readers, such as delete markers.
TOMBSTONE_COLUMN = "_removed"

_PART_COLUMN = "_part"
_MOVED_COLUMN = "_moved"
_UNPARTITIONED = ""
_KEY_BUCKETS = 16

# Minimum number of recent parts in a partition to compact into one.
_MERGED_AT_ONCE = 8

# A batch counts as large if the ratio of stored rows to batch keys is at most this value.
_GOOD_SHARE = 16

# Maps each selected partition to its selected parts, oldest first.
_Selection = Mapping[str, Sequence[str]]

_logger = logging.getLogger(__name__)


def partition_by_month(timestamp_column: str) -> str:
    """Return a SQL partition expression for a column's calendar month, as ``yyyy-MM``."""
    return f"coalesce(date_format(date({timestamp_column}), 'yyyy-MM'), 'undated')"


def partition_by_bucket(key: str) -> str:
    """Return a SQL partition expression for a column's hash bucket."""
    return f"string(pmod(xxhash64({key}), {_KEY_BUCKETS}))"


class Manifest:
    """A single-writer commit log of numbered JSON files; the latest holds the current state."""

    def __init__(self, folder: Folder, as_of: int | None = None) -> None:
        self._folder = folder / "_manifest"
        self._as_of = as_of

    @cached_property
    def latest(self) -> dict[str, Any]:
        """The metadata of the latest commit or commit ``as_of``; empty before the first commit."""
        file_names = [name for name in self._folder.names() if name.endswith(".json")][
            : self._as_of
        ]
        return json.loads(self._folder.read_text(file_names[-1])) if file_names else {}

    def commit(self, **metadata: Any) -> None:
        """Commit new metadata; fails if another writer has committed concurrently."""
        metadata = {"number": self.latest.get("number", 0) + 1, **metadata}
        self._folder.add_text(f"{metadata['number']:010d}.json", json.dumps(metadata))
        self.latest = metadata


class StoredTable:
    """A table backed by the Parquet directories ("parts") listed in its manifest.

    ``partition_expr`` is a SQL expression yielding a short string, used to partition every part.
    A batch ID of the form ``series: marker`` replaces that series' previous ID in the manifest,
    and a numeric marker is a high-water mark that covers all lower numbers. This keeps the batch
    list short while still tracking every numbered batch.
    """

    def __init__(self, folder: Folder, partition_expr: str | None = None) -> None:
        self.folder = folder
        self.partitioning = partition_expr
        self.key: list[str] = []
        self._manifest = Manifest(folder)

    @staticmethod
    def open(folder: Folder, as_of: int | None = None) -> StoredTable:
        """Open the table in ``folder`` for reading, at commit ``as_of`` (default: latest)."""
        manifest = Manifest(folder, as_of)
        key = manifest.latest.get("key")
        table = KeyedTable(folder, key) if key else StoredTable(folder)
        table._manifest = manifest
        return table

    @property
    def partitions(self) -> dict[str, dict[str, int]]:
        """Row counts by partition and part, with the oldest part first."""
        return self._manifest.latest.get("partitions", {})

    @property
    def parts(self) -> list[str]:
        """The part names, oldest first."""
        return sorted({part for parts in self.partitions.values() for part in parts})

    @property
    def rows(self) -> int:
        """The number of rows in the table."""
        return sum(sum(parts.values()) for parts in self.partitions.values())

    @property
    def commits(self) -> int:
        """The number of commits to the table."""
        return self._manifest.latest.get("number", 0)

    @property
    def version(self) -> str:
        """A version string that changes with every commit."""
        return f"{self.folder.path} at commit {self.commits}"

    @property
    def batches(self) -> list[str]:
        """The batch IDs of the last overwrite, followed by those appended since."""
        return self._manifest.latest.get("batches", [])

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return "partitions" in self._manifest.latest

    def holds(self, batch_id: str) -> bool:
        """Return whether the table already contains the given batch."""
        series, _, marker = batch_id.partition(": ")
        return (
            batch_id in self.batches
            or marker.isdigit()
            and int(marker) <= self.high_water(series)
        )

    def high_water(self, series: str) -> int:
        """Return the last committed batch number in a series, or -1 if there is none."""
        markers = dict(batch_id.partition(": ")[::2] for batch_id in self.batches)
        return int(markers.get(series, -1))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or the given partitions, as of the latest commit."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        return self._content(self._selected(partitions))

    def latest_part(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        return self._content(dict.fromkeys(self.partitions, self.parts[-1:]))

    def matching(
        self,
        keys_df: DataFrame,
        max_keys: int,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return rows matching ``keys_df`` (at most ``max_keys`` keys), including tombstones.

        Only the given partitions are read, and small batches are filtered at scan time.
        In a keyed table, the lookup columns must not change between versions of the same key.
        """
        return self._content(
            self._selected(partitions), lambda df: restrict(df, keys_df, max_keys)
        )

    def around(
        self,
        keys_df: DataFrame,
        max_keys: int,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Like ``matching``, but the result may also include current rows for other keys.

        When the keys cover a large fraction of the table, this avoids the shuffles of exact filtering.
        """
        stored_row_count = sum(
            sum(parts.values()) for parts in self.partitions.values()
        )
        key_filter = (
            narrowed if max_keys * _GOOD_SHARE >= stored_row_count else restrict
        )
        return self._content(
            self._selected(partitions), lambda df: key_filter(df, keys_df, max_keys)
        )

    def draft(
        self,
        df: DataFrame,
        options: Mapping | None = None,
        /,
        *,
        gather: bool = True,
        **metrics: Column | str,
    ) -> WriteResult:
        """Stage rows in an uncommitted part so they can be validated before publishing.

        ``gather`` shuffles by partition, producing a few files per partition instead of one per task.
        """
        if self.partitioning and PARTITION_COLUMN not in df.columns:
            df = df.withColumn(PARTITION_COLUMN, expr(self.partitioning))
        if gather and PARTITION_COLUMN in df.columns:
            df = df.hint("rebalance", col(PARTITION_COLUMN))
        part_folder = self.folder.new_child(f"{_PART_COLUMN}={self.commits + 1:010d}")
        return write_parquet(
            df, part_folder, {**ZSTD_OPTIONS, **(options or {})}, **metrics
        )

    def publish(self, staged: WriteResult, *batch_ids: str) -> None:
        """Overwrite the table with a staged write, unless it already has exactly these batches."""
        if self.batches != list(batch_ids):
            self._commit(staged, self._selected(), list(batch_ids))

    def rewrite(self, staged: WriteResult) -> None:
        """Overwrite the table with a staged write, keeping the current batch IDs."""
        self._commit(staged, self._selected(), self.batches)

    def extend(self, staged: WriteResult, batch_id: str) -> None:
        """Append a staged write to the table."""
        series = batch_id.partition(": ")[0]
        other_batch_ids = [
            name for name in self.batches if name.partition(": ")[0] != series
        ]
        self._commit(staged, {}, [*other_batch_ids, batch_id])

    def replace(self, df: DataFrame, batch_id: str) -> DataFrame:
        """Overwrite the table with ``df`` unless it contains ``batch_id``, then read it back."""
        return self.refresh(lambda: df, batch_id)

    def refresh(self, build: Callable[[], DataFrame], batch_id: str) -> DataFrame:
        """Like ``replace``, but call the potentially expensive ``build`` only if needed."""
        if not self.holds(batch_id):
            self.publish(self.draft(build()), batch_id)
        return self.read()

    def append(self, df: DataFrame, batch_id: str, *, gather: bool = True) -> None:
        """Append rows unless the table already contains ``batch_id``."""
        if not self.holds(batch_id):
            self._merge_small_parts()
            self.extend(self.draft(df, gather=gather), batch_id)

    def _merge_small_parts(self) -> None:
        """Compact the recent parts of each partition that has accumulated enough of them.

        An older part is included only once the newer parts total at least as many rows. Each row is
        thus rewritten a logarithmic number of times, and small batches never rewrite a large base.
        """
        parts_to_compact = {}
        for partition, part_sizes in self.partitions.items():
            parts = list(part_sizes)
            row_counts = list(part_sizes.values())
            for start in range(len(parts) - _MERGED_AT_ONCE + 1):
                if row_counts[start] <= sum(row_counts[start + 1 :]):
                    parts_to_compact[partition] = parts[start:]
                    break
        if parts_to_compact:
            self._commit(
                self.draft(self._merged(parts_to_compact)),
                parts_to_compact,
                self.batches,
            )

    def _selected(self, partitions: Collection[str] | None = None) -> _Selection:
        requested = self.partitions if partitions is None else partitions
        return {
            name: list(parts)
            for name, parts in self.partitions.items()
            if name in requested
        }

    def _content(
        self, selection: _Selection, row_filter: Callable = lambda df: df
    ) -> DataFrame:
        df = self._merged(selection, row_filter).drop(PARTITION_COLUMN)
        return df.filter(isnull(_MOVED_COLUMN)).drop(_MOVED_COLUMN) if self.key else df

    def _merged(
        self, selection: _Selection, row_filter: Callable = lambda df: df
    ) -> DataFrame:
        return row_filter(self._scan(selection)).drop(_PART_COLUMN)

    def _scan(self, selection: _Selection) -> DataFrame:
        """Read the selected rows unmerged. Spark infers part and partition from directory names."""
        partitions_by_part: dict[str, list[str]] = {}
        for partition, parts in selection.items():
            for part in parts:
                partitions_by_part.setdefault(part, []).append(partition)
        schema = StructType.fromJson(self._manifest.latest["schema"])
        if self.key:
            schema.add(_MOVED_COLUMN, "boolean")
        schema.add(_PART_COLUMN, "string")
        if is_partitioned := _UNPARTITIONED not in self.partitions:
            schema.add(PARTITION_COLUMN, "string")
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*[(self.folder / part).path for part in partitions_by_part])
        predicates = (
            f"{_PART_COLUMN} = '{part.partition('=')[2]}' AND {PARTITION_COLUMN} IN ({', '.join(map(repr, partitions))})"
            for part, partitions in partitions_by_part.items()
        )
        return df.filter(" OR ".join(predicates) or "false") if is_partitioned else df

    def _commit(
        self, staged: WriteResult, replaced: _Selection, batch_ids: list[str]
    ) -> None:
        partitions: dict[str, dict[str, int]] = {}
        for name, parts in self.partitions.items():
            if retained_parts := {
                part: n
                for part, n in parts.items()
                if part not in replaced.get(name, ())
            }:
                partitions[name] = retained_parts
        row_counts = (
            staged.rows_by_partition()
            if self.partitioning
            else {_UNPARTITIONED: staged.rows}
        )
        for name, row_count in row_counts.items():
            partitions.setdefault(name, {})[staged.folder.name] = row_count
        schema = StructType(
            [
                f
                for f in staged.schema
                if f.name not in (PARTITION_COLUMN, _MOVED_COLUMN)
            ]
        )
        self._manifest.commit(
            batches=batch_ids,
            partitions=partitions,
            key=self.key,
            schema=schema.jsonValue(),
        )
        _logger.info(
            "%s: committed %d rows (%s)", self.folder.path, staged.rows, batch_ids[-1]
        )


class KeyedTable(StoredTable):
    """A merge-on-read table in which a batch replaces all earlier rows with the same keys.

    An upsert writes only the changed rows. Superseded rows are filtered out at read time, which
    requires a join only for partitions with multiple parts.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str], partition_expr: str | None = None
    ) -> None:
        super().__init__(folder, partition_expr)
        self.key = list(key)

    @property
    def rows(self) -> int:
        return self.read().count()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        df = super().read(partitions)
        return (
            df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: str,
        previous_df: DataFrame | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Insert or replace rows by key.

        If a key can move between partitions, pass its existing rows as ``previous_df`` so they
        are marked as deleted in their old partition.
        """
        if previous_df is not None:
            partition_expr = f"{self.partitioning} AS {PARTITION_COLUMN}"
            delete_markers = previous_df.selectExpr(
                *self.key, partition_expr, f"true AS {_MOVED_COLUMN}"
            )
            df = union_by_name([df.selectExpr("*", partition_expr), delete_markers])
        self.append(df, batch_id, gather=gather)

    def _merged(
        self, selection: _Selection, row_filter: Callable = lambda df: df
    ) -> DataFrame:
        """Return each key's rows from the latest selected part that contains it, per partition."""

        def scan_parts(part_slice: slice) -> DataFrame:
            return row_filter(
                self._scan(
                    {name: parts[part_slice] for name, parts in selection.items()}
                )
            )

        current_df = scan_parts(slice(-1, None))
        if any(len(parts) > 1 for parts in selection.values()):
            join_keys = [
                name
                for name in (*self.key, PARTITION_COLUMN)
                if name in current_df.columns
            ]
            newer_keys_df = scan_parts(slice(1, None)).selectExpr(
                *join_keys, f"{_PART_COLUMN} AS _later_part"
            )
            is_superseded = expr(f"_later_part > {_PART_COLUMN}")
            unchanged_df = join_null_safe(
                scan_parts(slice(-1)),
                newer_keys_df,
                join_keys,
                "left_anti",
                is_superseded,
            )
            current_df = union_by_name([unchanged_df, current_df])
        return current_df.drop(_PART_COLUMN)
