"""Data quality checks for silver tables: profiles, types, keys, join completeness and fan-out."""

from feira.plans.quality.conversions import (
    raw_type_conformance,
    rounding_cast_check,
    silver_type_conformance,
    type_inventory_export,
)
from feira.plans.quality.differences import (
    payment_reconciliation,
    sales_mart_layer_diff,
)
from feira.plans.quality.keys import key_hygiene, repeated_keys_report
from feira.plans.quality.profiles import dedup_profile_diff, numeric_profile
from feira.plans.quality.relations import (
    dropped_orders_by_status,
    fan_out_inflation,
    join_completeness,
    orphan_reconciliation,
)
from feira.plans.quality.repairs import (
    customer_history_loss,
    orphan_key_repair,
    recovered_orders,
)
from feira.plans.quality.values import label_spelling_variants, order_timeline_check

__all__ = [
    "customer_history_loss",
    "dedup_profile_diff",
    "dropped_orders_by_status",
    "fan_out_inflation",
    "join_completeness",
    "key_hygiene",
    "label_spelling_variants",
    "numeric_profile",
    "order_timeline_check",
    "orphan_key_repair",
    "orphan_reconciliation",
    "payment_reconciliation",
    "raw_type_conformance",
    "recovered_orders",
    "repeated_keys_report",
    "rounding_cast_check",
    "sales_mart_layer_diff",
    "silver_type_conformance",
    "type_inventory_export",
]
