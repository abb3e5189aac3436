"""Column type migrations that align the silver tables with the data type policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from feira.operators.frames import (
    create_small_dataframe,
    union_with_label,
    unpivot_metrics,
)
from feira.plans.marts.catalogue import get_dependent_item_marts
from feira.plans.marts.releases import ITEM_MART_INPUTS, build_item_marts
from feira.plans.migrations.checklist import Migration, all_passed
from feira.session import run_concurrently
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.releases import Release
from feira.sources.schemas import (
    ITEMS,
    PAYMENT_COUNTS,
    PAYMENTS,
    PRODUCT_MEASURES,
    PRODUCTS,
)
from feira.sources.shop import Shop, Source, open_shop

# Allowed source types per column, including the target type in case it was already migrated.
ITEM_TYPE_CHANGES = dict.fromkeys(
    ("order_item_id", "price", "freight_value"), ("bigint", "double")
)
PAYMENT_TYPE_CHANGES = dict.fromkeys(PAYMENT_COUNTS, ("bigint", "int"))
PRODUCT_TYPE_CHANGES = dict.fromkeys(PRODUCT_MEASURES, ("bigint", "int"))


def items_type_migration(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Cast the three numeric item columns to double and report their before and after profiles.

    If validation passes, the migrated table is published and the marts that depend on these
    columns are rebuilt from it.
    """
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    mart_release = Release(
        work / "marts/item_marts", f"{shop.version(*ITEM_MART_INPUTS)}-double"
    )
    migration = Migration(shop, ITEMS, ITEM_TYPE_CHANGES, work)
    dependent_marts = get_dependent_item_marts(ITEM_TYPE_CHANGES)
    mart_names_df = create_small_dataframe(
        spark, [(mart.name,) for mart in dependent_marts], "mart string"
    )
    migration.store("dependent_marts", mart_names_df)

    double_df = migration.retype("double", migration.original, "double")
    report = migration.store(
        "report",
        migration.compare(double_df).select(
            "column_name",
            _lookup_column_type(migration.original).alias("type_before"),
            _lookup_column_type(double_df).alias("type_after"),
            expr("* EXCEPT (column_name)"),
        ),
    )
    if all_passed(report):
        tables = {spec.name: shop.table(spec) for spec in ITEM_MART_INPUTS}
        migrated_shop = Shop(spark, {**tables, ITEMS.name: migration.publish("double")})
        mart_release.publish(
            build_item_marts(migrated_shop, dependent_marts, mart_release)
        )
    else:
        migration.refuse()
    return report


def payments_type_migration(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Downcast the payment count columns to 32-bit integers if no values are lost.

    Values that overflow become null in the migrated copy. In that case, the affected rows are
    written to ``lost_values`` and the original table stays active.
    """
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    migration = Migration(shop, PAYMENTS, PAYMENT_TYPE_CHANGES, work)
    overflow_condition = " OR ".join(
        f"{name} IS NOT NULL AND try_cast({name} AS int) IS NULL"
        for name in PAYMENT_TYPE_CHANGES
    )
    int_df, _ = run_concurrently(
        spark,
        [
            lambda: migration.retype("int", migration.original, "int"),
            lambda: migration.store(
                "lost_values", migration.original.filter(overflow_condition)
            ),
        ],
    )
    report = migration.store("report", migration.compare(int_df))
    if published := all_passed(report):
        migration.publish("int")
    else:
        migration.refuse()
    return report.withColumn("published", lit(published))


def products_type_round_trip(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Cast the product measures to double and then int, comparing each row with the original.

    The last stage that preserves every value is published.
    """
    shop = open_shop(spark, source)
    work = resolve_work_folder(spark, work_dir)
    migration = Migration(shop, PRODUCTS, PRODUCT_TYPE_CHANGES, work)
    double_df = migration.retype("double", migration.original, "double")
    stages = {"double": double_df, "int": migration.retype("int", double_df, "int")}
    profile_after = union_with_label(
        {
            name: _compare_with_original(df, migration.original)
            for name, df in stages.items()
        },
        "stage",
    )
    profile_before = migration.profile_before.selectExpr(
        "column_name", "nulls AS nulls_before", "total AS sum_before"
    )
    report = migration.store(
        "report",
        profile_after.join(profile_before, "column_name").selectExpr(
            "stage",
            "column_name",
            "row_count",
            "nulls_before",
            "nulls_after",
            "sum_before",
            "sum_after",
            "values_changed",
            "values_changed = 0 AS passed",
        ),
    )
    for stage in reversed(stages):
        if all_passed(report.filter(col("stage") == stage)):
            migration.publish(stage)
            break
    else:
        migration.refuse()
    return report


def _lookup_column_type(df: DataFrame) -> Column:
    """Return an expression that maps ``column_name`` to that column's data type in ``df``."""
    dtypes = dict(df.dtypes)
    cases = " ".join(
        f"WHEN '{name}' THEN '{dtypes[name]}'" for name in ITEM_TYPE_CHANGES
    )
    return expr(f"CASE column_name {cases} END")


def _compare_with_original(migrated: DataFrame, original: DataFrame) -> DataFrame:
    """Profile each measure in ``migrated`` and count the products whose value changed."""

    def build_metrics(name: str) -> dict[str, str]:
        # Compare as bigint, since coercing the original to double would lose precision too. The
        # largest bigints round to 2^63 as doubles, and casting back would silently hide that.
        is_unchanged = f"try_cast(new.{name} AS bigint) <=> old.{name}"
        return {
            "row_count": "count(*)",
            "nulls_after": f"count(*) - count(new.{name})",
            "sum_after": f"sum(CAST(new.{name} AS double))",
            "values_changed": f"count_if(NOT ({is_unchanged}) OR new.{name} >= {2.0**63!r}D)",
        }

    joined = migrated.alias("new").join(original.alias("old"), "product_id", "left")
    return unpivot_metrics(
        joined, {name: build_metrics(name) for name in PRODUCT_TYPE_CHANGES}
    )
