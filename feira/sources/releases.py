"""Publish multiple tables atomically and read published tables."""

from __future__ import annotations

import logging
import os
from collections.abc import Collection, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from feira.sources.folders import Folder
from feira.sources.tables import Manifest, StoredTable

_logger = logging.getLogger(__name__)


class Release:
    """A set of tables built from the same input version and published atomically.

    Each table is written as soon as it is built, so a rerun on the same version can reuse it.
    """

    def __init__(self, folder: Folder, version: str) -> None:
        self.version = version
        self._folder = folder

    def table(self, name: str) -> StoredTable:
        """Return the named table in this release."""
        return StoredTable(self._folder / self._location(name))

    def publish(self, tables: Mapping[str, StoredTable]) -> None:
        """Publish tables in one commit, exposing them to ``read_table`` as ``<folder>/<name>``."""
        publish_tables(self._folder, tables)

    def _location(self, name: str) -> str:
        return f"release-{quote(self.version, safe='')}/{name}"


def publish_tables(folder: Folder, tables: Mapping[str, StoredTable]) -> None:
    """Publish snapshots of tables under ``folder`` as ``<folder>/<name>`` for ``read_table``."""
    links = {
        name: [table.folder.path.removeprefix(f"{folder.path}/"), table.commits]
        for name, table in tables.items()
    }
    manifest = Manifest(folder)
    if manifest.latest.get("links") != links:
        manifest.commit(links=links)
        _logger.info("%s: put in force %s", folder.path, links)


def get_published_tables(folder: Folder) -> dict[str, StoredTable]:
    """Return the tables last published in a folder, each pinned to its published commit."""
    links = Manifest(folder).latest.get("links", {})
    return {
        name: StoredTable.open(folder / path, commit)
        for name, (path, commit) in links.items()
    }


def resolve_table(folder: Folder) -> StoredTable:
    """Return the table published under the folder's name, falling back to the one stored there."""
    return get_published_tables(folder.parent).get(folder.name) or StoredTable.open(
        folder
    )


def read_table(
    spark: SparkSession,
    path: str | os.PathLike,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read the table currently published at ``path``, excluding internal ``_``-prefixed columns.

    For a table partitioned by month, ``partitions=["2018-03"]`` reads only that month's files.
    """
    df = resolve_table(Folder(spark, path)).read(partitions)
    return df.select(*[name for name in df.columns if not name.startswith("_")])
