"""Business rules and report labels shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when

from feira.functions.columns import to_column
from feira.functions.moments import full_days_between

# Order statuses that need special handling.
DELIVERED = "delivered"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"

# Punctuality classes.
LATE = "Com Atraso"
ON_TIME = "No Prazo"
NOT_DELIVERED = "Sem informação de entrega / Retido"

# Loyalty classes and their minimum order counts.
VIP_MIN_ORDERS = 5
LOYALTY_CLASSES = {
    "VIP": VIP_MIN_ORDERS,
    "Recorrente frequente": 3,
    "Retornou uma vez": 2,
}
SINGLE_PURCHASE = "Compra única"


def is_delivered() -> Column:
    """Return whether the order status exactly matches ``DELIVERED``."""
    return col("status_pedido") == DELIVERED


def is_valid_sale() -> Column:
    """Return whether the order status is non-null and neither canceled nor unavailable."""
    status = col("status_pedido")
    return status.isNotNull() & ~status.isin(CANCELED, UNAVAILABLE)


def is_dated_sale() -> Column:
    """Return whether the order is a valid sale with a purchase timestamp."""
    return is_valid_sale() & isnotnull("data_compra")


def has_customer_unique_id() -> Column:
    """Return whether ``customer_unique_id`` is non-null."""
    return isnotnull("customer_unique_id")


def is_customer_purchase() -> Column:
    """Return whether a paid order joined to its customer is a dated sale to a known customer."""
    return is_dated_sale() & has_customer_unique_id()


def delivery_days() -> Column:
    """Return the full days from purchase to delivery, or null if either timestamp is missing."""
    return full_days_between("data_compra", "data_entrega_cliente")


def delay_days() -> Column:
    """Return the full days from estimated to actual delivery, or 0 if early or unknown."""
    return greatest(
        full_days_between("prazo_estimado_entrega", "data_entrega_cliente"), lit(0)
    )


def is_late() -> Column:
    """Return whether the order was delivered at least one full day after the estimated time."""
    return delay_days() > 0


def punctuality_class() -> Column:
    """Return the order's punctuality class. A delay of less than one day counts as on time."""
    return (
        when(is_late(), LATE)
        .when(delivery_days().isNotNull(), ON_TIME)
        .otherwise(NOT_DELIVERED)
    )


def loyalty_class(order_count: Column | str) -> Column:
    """Return the loyalty class for an order count, or null for non-repeat customers."""
    order_count = to_column(order_count)
    return coalesce(
        *[
            when(order_count >= min_orders, name)
            for name, min_orders in LOYALTY_CLASSES.items()
        ]
    )
