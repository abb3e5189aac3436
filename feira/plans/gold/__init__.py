"""Per-customer measures, features and churn analysis."""

from feira.plans.gold.churn import churn_backtest, churn_probability, vip_churn_risk
from feira.plans.gold.features import customer_category_features, customer_gold_features
from feira.plans.gold.retention import (
    approx_active_customers,
    cohort_retention,
    repurchase_gaps,
)
from feira.plans.gold.rfm import (
    approx_rfm_cutoffs,
    rfm_gold_build,
    rfm_scaled_features,
    rfm_scores,
)

__all__ = [
    "approx_active_customers",
    "approx_rfm_cutoffs",
    "churn_backtest",
    "churn_probability",
    "cohort_retention",
    "customer_category_features",
    "customer_gold_features",
    "repurchase_gaps",
    "rfm_gold_build",
    "rfm_scaled_features",
    "rfm_scores",
    "vip_churn_risk",
]
