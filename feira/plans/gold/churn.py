"""Churn risk for high-value customers: a rule-based flag, its backtest, and a trained model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, exp, lit

from feira.functions.columns import alias_columns
from feira.functions.moments import day_interval, timestamp_literal, full_days_between
from feira.functions.money import round_cents
from feira.operators.frames import create_small_dataframe
from feira.operators.quantiles import exact_quantiles
from feira.operators.ranking import with_global_row_number
from feira.plans.gold.rfm import FEATURES, cast_to_output_types, compute_customer_rfm
from feira.plans.orders import PURCHASE_TABLES, purchases
from feira.plans.rules import VIP_MIN_ORDERS
from feira.sources.folders import WorkDir, resolve_work_folder
from feira.sources.parquet import materialize
from feira.sources.shop import Shop, Source, open_shop
from feira.sources.tables import StoredTable

CHURN_DAYS = 180

# Split on a hash of the id, so the holdout is deterministic and independent of customer behaviour.
_IS_HELD_OUT = "pmod(xxhash64(customer_unique_id), 4) = 0"


@dataclass(frozen=True)
class PurchaseTimeline:
    """Materialized purchases (customer, time, amount) and the latest timestamp, for lookback jobs."""

    purchases: DataFrame
    latest: datetime | None

    @classmethod
    def of(cls, shop: Shop) -> PurchaseTimeline:
        """Build the timeline from the shop's purchases."""
        purchases_df = purchases(shop).select(
            "customer_unique_id", "data_compra", "paid_cents"
        )
        materialized = materialize(purchases_df, latest="max(data_compra)")
        return cls(materialized.read(), materialized.figures["latest"])

    def days_back(self, days: int) -> Column:
        """Return the timestamp ``days`` days before the latest purchase."""
        return timestamp_literal(self.latest) - day_interval(days)


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression on the unscaled RFM features, scored with a native column expression."""

    intercept: float
    weights: list[float]

    @classmethod
    def train(cls, customers: DataFrame) -> ChurnModel:
        """Fit on RFM measures and the ``churned`` label. With no input rows, the model predicts 0.5."""
        if customers.isEmpty():
            return cls(0.0, [0.0] * len(FEATURES))
        features = array_to_vector(array(*map(F.expr, FEATURES.values())))
        train_df = customers.select(
            *alias_columns(features=features, label="double(churned)")
        )
        model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            train_df
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    @classmethod
    def from_table(cls, model_df: DataFrame) -> ChurnModel:
        """Load a model serialized by ``as_table``."""
        return cls(*model_df.select("intercept", "weights").first())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single row, so it can be stored like any other table."""
        row = (list(FEATURES.values()), self.weights, self.intercept)
        ddl = "features array<string>, weights array<double>, intercept double"
        return create_small_dataframe(spark, [row], ddl)

    def score(self, rfm: DataFrame) -> DataFrame:
        """Add each customer's churn ``probability``."""
        terms = [
            F.expr(expr) * weight
            for expr, weight in zip(FEATURES.values(), self.weights)
        ]
        return rfm.withColumn("probability", 1 / (1 + exp(-sum(terms, self.intercept))))


def with_risk_flags(
    rfm: DataFrame, vip_orders: int = VIP_MIN_ORDERS, quantile: float = 0.5
) -> DataFrame:
    """Add the flags ``is_vip`` and ``at_risk`` (inactive for more than ``threshold_days``).

    The threshold is the exact ``quantile`` of recency across all customers, including non-VIPs.
    """
    (threshold,) = exact_quantiles(rfm, ["recency_days"], [quantile])["recency_days"]
    return rfm.withColumn("threshold_days", lit(threshold).cast("double")).select(
        "*",
        *alias_columns(
            is_vip=f"frequency >= {vip_orders:d}",
            at_risk="recency_days > threshold_days",
        ),
    )


def vips_at_risk(
    rfm: DataFrame, vip_orders: int = VIP_MIN_ORDERS, quantile: float = 0.5
) -> DataFrame:
    """Return the customers that ``with_risk_flags`` marks as both VIP and at risk."""
    flagged = with_risk_flags(rfm, vip_orders, quantile)
    return flagged.filter("is_vip AND at_risk").drop("is_vip", "at_risk")


def vip_churn_risk(
    spark: SparkSession,
    source: Source,
    *,
    vip_orders: int = VIP_MIN_ORDERS,
    quantile: float = 0.5,
) -> DataFrame:
    """Return VIPs inactive for longer than the recency ``quantile``, ranked by descending spend."""
    at_risk = vips_at_risk(
        compute_customer_rfm(purchases(open_shop(spark, source))), vip_orders, quantile
    )
    order_by = [desc("monetary"), "customer_unique_id"]
    return cast_to_output_types(with_global_row_number(at_risk, order_by, "priority"))


def churn_backtest(
    spark: SparkSession,
    source: Source,
    *,
    horizon_days: int = CHURN_DAYS,
    vip_orders: int = VIP_MIN_ORDERS,
    quantile: float = 0.5,
) -> DataFrame:
    """Report churn rates by VIP and at-risk flags as of ``horizon_days`` before the latest purchase."""
    customers = _label_churn_at_cutoff(open_shop(spark, source), horizon_days)
    outcomes = materialize(
        customers.select("recency_days", "frequency", "churned")
    ).read()
    return (
        with_risk_flags(outcomes, vip_orders, quantile)
        .groupBy("is_vip", "at_risk")
        .agg(*alias_columns(customers="count(*)", churned="count_if(churned)"))
        .selectExpr("*", "churned / customers AS churn_rate")
    )


def churn_probability(
    spark: SparkSession,
    source: Source,
    work_dir: WorkDir = None,
    *,
    horizon_days: int = CHURN_DAYS,
) -> DataFrame:
    """Predict each customer's probability of not buying again within ``horizon_days``.

    Features use only the data available ``horizon_days`` before the latest purchase. A quarter of
    the customers are held out of training, and the holdout metrics are stored alongside the model.
    """
    shop = open_shop(spark, source)
    models_folder = resolve_work_folder(spark, work_dir) / "models"
    version = f"{shop.version(*PURCHASE_TABLES)}, {horizon_days} days"
    labeled = _label_churn_at_cutoff(shop, horizon_days).withColumn(
        "held_out", F.expr(_IS_HELD_OUT)
    )
    customers = materialize(labeled).read()
    model_df = StoredTable(models_folder / "churn").refresh(
        lambda: ChurnModel.train(customers.filter("NOT held_out")).as_table(spark),
        version,
    )
    scored = ChurnModel.from_table(model_df).score(customers)
    StoredTable(models_folder / "churn_quality").refresh(
        lambda: _evaluate_predictions(scored.filter("held_out")), version
    )
    return cast_to_output_types(scored).drop("recency_days", "monetary")


def _label_churn_at_cutoff(shop: Shop, horizon_days: int) -> DataFrame:
    """Compute RFM measures as of the cutoff, and label customers with no later purchase ``churned``."""
    timeline = PurchaseTimeline.of(shop)
    cutoff = timeline.days_back(horizon_days)
    return (
        timeline.purchases.withColumn("known", col("data_compra") <= cutoff)
        .groupBy("customer_unique_id")
        .agg(
            *alias_columns(
                recency_days=full_days_between(
                    "max(data_compra) FILTER (WHERE known)", cutoff
                ),
                frequency="count_if(known)",
                monetary=round_cents(
                    "coalesce(sum(paid_cents) FILTER (WHERE known), 0)"
                )
                / 100,
                churned="every(known)",
            )
        )
        .filter("recency_days IS NOT NULL")
    )


def _evaluate_predictions(holdout_df: DataFrame) -> DataFrame:
    """Compute evaluation metrics on the holdout set, including ROC AUC and Brier score."""
    predictions = holdout_df.selectExpr("probability", "double(churned) AS label")
    metrics = predictions.selectExpr(
        "count(*)",
        "avg(label) AS rate",
        "avg(probability)",
        "avg(pow(probability - label, 2))",
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if metrics.rate in (None, 0, 1) else evaluator.evaluate(predictions)
    return create_small_dataframe(
        holdout_df.sparkSession,
        [(*metrics, auc)],
        "customers bigint, churn_rate double, mean_probability double, brier_score double,"
        " area_under_roc double",
    )
