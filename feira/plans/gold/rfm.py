"""Recency, frequency and monetary value (RFM) per customer, the basis of all customer scoring."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, percentile_approx, transform, when

from feira.errors import require
from feira.functions.columns import as_int, alias_columns, sql_double
from feira.functions.moments import timestamp_literal, full_days_between
from feira.functions.money import to_money, round_cents
from feira.operators.frames import create_small_dataframe, unpivot_metrics
from feira.operators.quantiles import APPROXIMATE_ACCURACY, find_values_at_ranks
from feira.plans.orders import PURCHASE_TABLES, join_orders_with_payments, purchases
from feira.plans.rules import is_valid_sale
from feira.session import run_concurrently
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.parquet import materialize
from feira.sources.schemas import ORDERS
from feira.sources.shop import Source, open_shop
from feira.sources.tables import StoredTable

RFM_MEASURES = ("recency_days", "frequency", "monetary")
RFM_COLUMNS = ("customer_unique_id", *RFM_MEASURES)

# Frequency and spend are heavily skewed; log-transform them so a few resellers don't dominate the scale.
FEATURES = {
    "z_recency": "double(recency_days)",
    "z_frequency": "log1p(frequency)",
    "z_monetary": "log1p(greatest(monetary, 0))",
}

_QUINTILES = range(1, 5)


@dataclass(frozen=True)
class FeatureScaler:
    """The mean and sample standard deviation of each feature; a constant feature has deviation 0."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, rfm: DataFrame) -> FeatureScaler:
        """Compute the standardization parameters from the given customers."""
        metrics = {
            name: {
                "mean": f"coalesce(avg({expr}), 0)",
                "deviation": f"IF(min({expr}) < max({expr}), stddev_samp({expr}), 0)",
            }
            for name, expr in FEATURES.items()
        }
        rows = unpivot_metrics(rfm, metrics, label="feature").collect()
        return cls([row.mean for row in rows], [row.deviation for row in rows])

    def apply(self, rfm: DataFrame) -> DataFrame:
        """Add the standardized features."""
        standardized = {
            name: (
                f"({FEATURES[name]} - {sql_double(mean)}) / {sql_double(stddev)}"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        }
        return rfm.select("*", *alias_columns(**standardized))


def compute_customer_rfm(purchases_df: DataFrame) -> DataFrame:
    """Compute RFM measures for each customer in ``purchases_df``, materialized for reuse.

    Recency is relative to the latest purchase in the input, so results don't depend on the run date.
    Frequency and spend use wide types to avoid overflow; ``cast_to_output_types`` narrows them.
    """
    histories = materialize(
        _aggregate_purchase_history(purchases_df).drop("first_purchase"),
        latest="max(last_purchase)",
    )
    return _with_recency(histories.read(), histories.figures["latest"]).select(
        *RFM_COLUMNS
    )


def cast_to_output_types(customers: DataFrame) -> DataFrame:
    """Cast frequency and spend to their narrower output types. Call after applying rules and models."""
    casts = {"frequency": as_int("frequency"), "monetary": to_money("monetary * 1e2")}
    return customers.withColumns(casts)


def rfm_gold_build(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Write the gold RFM table, along with counts of excluded orders by reason."""
    shop = open_shop(spark, source)
    gold_folder = resolve_work_folder(spark, work_dir) / "gold"
    rfm_table = StoredTable(gold_folder / "rfm")
    version = shop.version(*PURCHASE_TABLES)
    if rfm_table.holds(version):
        return rfm_table.read()

    # Aggregate excluded orders by reason and valid purchases by customer in a single pass.
    classified_orders = (
        join_orders_with_payments(shop)
        .withColumn("reason", _exclusion_reason())
        .withColumn(
            "customer_unique_id", F.expr("IF(reason IS NULL, customer_unique_id, NULL)")
        )
    )
    aggregated = materialize(
        _aggregate_purchase_history(classified_orders, "reason"),
        latest="max(IF(reason IS NULL, last_purchase, NULL))",
    )
    customers = _with_recency(
        aggregated.read().filter("reason IS NULL"), aggregated.figures["latest"]
    ).select(
        "customer_unique_id",
        "first_purchase",
        "last_purchase",
        "reference_time",
        *RFM_MEASURES,
    )
    excluded_counts = (
        aggregated.read()
        .filter("reason IS NOT NULL")
        .selectExpr("reason", "frequency AS orders")
    )
    excluded_table = StoredTable(gold_folder / "rfm_orders_left_out")
    rfm_draft, excluded_draft, total_orders = run_concurrently(
        spark,
        [
            lambda: rfm_table.draft(
                cast_to_output_types(customers),
                orders="coalesce(sum(frequency), 0)",
                too_large="count_if(monetary IS NULL)",
            ),
            lambda: excluded_table.draft(
                excluded_counts, orders="coalesce(sum(orders), 0)"
            ),
            shop.table(ORDERS).count,
        ],
    )
    actual = rfm_draft.figures["orders"]
    expected = total_orders - excluded_draft.figures["orders"]
    require(
        actual == expected,
        f"the frequencies add up to {actual}, not to {expected} purchases",
    )
    require(
        not rfm_draft.figures["too_large"],
        "someone's spend is too large for the column monetary",
    )
    excluded_table.publish(excluded_draft, version)
    rfm_table.publish(rfm_draft, version)
    return rfm_table.read()


def rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer a quintile score from 1 to 5 on each RFM measure.

    Outranking k fifths of the customers is equivalent to exceeding the k-th cutoff, so four exact
    cutoffs per measure replace a global ranking, and ties get the same score.
    """

    def get_cutoff_ranks(num_customers: int) -> list[int]:
        """Return the rank of the last customer in each of the lower four quintiles, worst first."""
        return (
            [(quintile * num_customers - 1) // 5 for quintile in _QUINTILES]
            if num_customers
            else []
        )

    rfm = compute_customer_rfm(purchases(open_shop(spark, source)))
    rank_exprs = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    ranked = find_values_at_ranks(
        rfm.select(*alias_columns(**rank_exprs)), list(rank_exprs), get_cutoff_ranks
    )

    def build_score_expr(name: str) -> str:
        cutoffs = [
            sql_double(ranked[name].at[rank])
            for rank in get_cutoff_ranks(ranked[name].count)
        ]
        return " + ".join(
            [
                "1",
                *[f"int(double({rank_exprs[name]}) > {cutoff})" for cutoff in cutoffs],
            ]
        )

    scored = rfm.select(
        "*", *alias_columns(**{name: build_score_expr(name) for name in rank_exprs})
    )
    return cast_to_output_types(scored).selectExpr(
        "*", "concat(r_score, f_score, m_score) AS rfm_code"
    )


def approx_rfm_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quintile cutoffs of the three measures in one pass, for downstream scoring."""
    quantiles = [quintile / 5 for quintile in _QUINTILES]

    def estimate_cutoffs(expr: str, probabilities: list[float]) -> Column:
        return percentile_approx(F.expr(expr), probabilities, APPROXIMATE_ACCURACY)

    # Recency decreases as the last purchase time increases, so reverse the quantiles.
    time_cutoffs = estimate_cutoffs("last_purchase", quantiles[::-1])
    cutoffs = {
        "recency_days": transform(
            time_cutoffs, lambda ts: full_days_between(ts, "max(last_purchase)")
        ),
        "frequency": estimate_cutoffs("frequency", quantiles),
        "monetary": estimate_cutoffs("monetary", quantiles),
    }
    metrics = {
        measure: {"customers": "count(*)", "cutoffs": values.cast("array<double>")}
        for measure, values in cutoffs.items()
    }
    return (
        unpivot_metrics(
            _aggregate_purchase_history(purchases(open_shop(spark, source))),
            metrics,
            label="measure",
        )
        .selectExpr("*", "posexplode(cutoffs) AS (place, cutoff)")
        .selectExpr("measure", "place + 1 AS quintile", "customers", "cutoff")
    )


def rfm_scaled_features(
    spark: SparkSession, source: Source, work_dir: WorkDir = None
) -> DataFrame:
    """Write the standardized RFM features, and the scaler parameters needed for later scoring."""
    shop = open_shop(spark, source)
    gold_folder = resolve_work_folder(spark, work_dir) / "gold"
    features_table = StoredTable(gold_folder / "rfm_features")
    version = shop.version(*PURCHASE_TABLES)
    if not features_table.holds(version):
        rfm = compute_customer_rfm(purchases(shop))
        scaler = FeatureScaler.fit(rfm)
        scaler_params = create_small_dataframe(
            spark,
            zip(FEATURES, scaler.means, scaler.deviations),
            "feature string, mean double, deviation double",
        )
        draft, _ = run_concurrently(
            spark,
            [
                lambda: features_table.draft(cast_to_output_types(scaler.apply(rfm))),
                lambda: StoredTable(gold_folder / "rfm_scaling").replace(
                    scaler_params, version
                ),
            ],
        )
        features_table.publish(draft, version)
    return features_table.read()


def _aggregate_purchase_history(
    purchases_df: DataFrame, *extra_group_cols: str
) -> DataFrame:
    return purchases_df.groupBy("customer_unique_id", *extra_group_cols).agg(
        *alias_columns(
            first_purchase="min(data_compra)",
            last_purchase="max(data_compra)",
            frequency="count(*)",
            monetary=round_cents("coalesce(sum(paid_cents), 0)") / 100,
        )
    )


def _with_recency(histories: DataFrame, latest_purchase: datetime | None) -> DataFrame:
    reference_time = timestamp_literal(latest_purchase)
    return histories.withColumns(
        {
            "reference_time": reference_time,
            "recency_days": full_days_between("last_purchase", reference_time),
        }
    )


def _exclusion_reason() -> Column:
    """Return the first matching reason to exclude an order, or null for a valid purchase."""
    return (
        when(isnull("data_compra"), "no purchase time")
        .when(isnull("status_pedido"), "no status")
        .when(~is_valid_sale(), "canceled or unavailable")
        .when(~col("has_payments"), "no payment")
        .when(~col("has_customer"), "no customer row")
        .when(isnull("customer_unique_id"), "no person on the customer row")
    )
