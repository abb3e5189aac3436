"""Column type migration steps: validate, profile, cast, compare and publish."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from feira.functions.columns import safe_cast
from feira.operators.profiles import compare_profiles, profile_columns
from feira.sources.folders import Folder
from feira.sources.releases import Release
from feira.sources.schemas import TableSpec, require_types
from feira.sources.shop import Shop


class Migration:
    """A column type migration, applied to copies of the table under ``migrations/<table>``.

    Each step persists its result under the input version, so a rerun after an interruption skips
    completed steps and validates against the original baseline profile.
    """

    def __init__(
        self,
        shop: Shop,
        spec: TableSpec,
        expected_types: Mapping[str, Collection[str]],
        work: Folder,
    ) -> None:
        """Validate the columns against ``expected_types`` and persist the baseline profile."""
        self._columns = list(expected_types)
        self._release = Release(work / "migrations" / spec.name, shop.version(spec))
        (self.original,) = shop.as_stored(spec)
        require_types(spec.name, self.original, expected_types)
        self.profile_before = self.store(
            "profile_before", profile_columns(self.original, self._columns)
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a step's result unless a previous run already did, and return the stored data."""
        return self._release.table(name).replace(df, self._release.version)

    def retype(self, stage: str, df: DataFrame, target_type: str) -> DataFrame:
        """Cast the columns to ``target_type``, write as ``stage`` and validate the stored types."""
        dtypes = dict(df.dtypes)
        stage_table = self._release.table(stage)
        if not stage_table.exists():
            cast_columns = {
                name: safe_cast(name, dtypes[name], target_type)
                for name in self._columns
            }
            staged = stage_table.draft(df.withColumns(cast_columns))
            require_types(
                stage, staged.inspect(), dict.fromkeys(self._columns, [target_type])
            )
            stage_table.publish(staged, self._release.version)
        return stage_table.read()

    def compare(self, df: DataFrame) -> DataFrame:
        """Compare the profile of ``df`` with the baseline, with a pass/fail result per column."""
        return compare_profiles(self.profile_before, profile_columns(df, self._columns))

    def publish(self, stage: str) -> DataFrame:
        """Publish the ``stage`` table as ``migrations/<table>/in_force`` and return its data."""
        stage_table = self._release.table(stage)
        self._release.publish({"in_force": stage_table})
        return stage_table.read()

    def refuse(self) -> None:
        """Reject the migration and publish the original as ``migrations/<table>/in_force``."""
        self.store("original", self.original)
        self.publish("original")


def all_passed(report: DataFrame) -> bool:
    """Return whether every row of a stored report passed validation."""
    return report.filter("NOT passed").isEmpty()
