"""Lossless column type migrations."""

from feira.plans.migrations.changes import (
    items_type_migration,
    payments_type_migration,
    products_type_round_trip,
)

__all__ = [
    "items_type_migration",
    "payments_type_migration",
    "products_type_round_trip",
]
