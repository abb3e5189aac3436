"""Ingestion of the raw order feed and landed CSV files into typed silver tables."""

from feira.plans.ingest.intake import landing_file_audit
from feira.plans.ingest.loads import (
    customers_csv_to_silver,
    items_csv_to_silver,
    orders_raw_to_silver,
    payments_csv_to_silver,
    products_csv_to_silver,
    reviews_csv_to_silver,
)
from feira.plans.ingest.merges import items_silver_merge, orders_silver_upsert

__all__ = [
    "customers_csv_to_silver",
    "items_csv_to_silver",
    "items_silver_merge",
    "landing_file_audit",
    "orders_raw_to_silver",
    "orders_silver_upsert",
    "payments_csv_to_silver",
    "products_csv_to_silver",
    "reviews_csv_to_silver",
]
