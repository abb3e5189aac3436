"""Input table schemas and the type policy for silver columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feira.errors import SchemaMismatch

ORDER_TIMESTAMPS = (
    "data_compra",
    "data_aprovacao_pagamento",
    "data_envio_transportadora",
    "data_entrega_cliente",
    "prazo_estimado_entrega",
)
REVIEW_TIMESTAMPS = (
    "review_creation_date",
    "review_answer_timestamp",
    "created_at",
    "updated_at",
)
PAYMENT_COUNTS = ("payment_sequential", "payment_installments")
PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Type policy: counts are integers, metrics are doubles and timestamps have no time zone.
# Identifiers, categories and all other columns are strings.
_TYPE_POLICY = {
    **dict.fromkeys(PAYMENT_COUNTS + PRODUCT_MEASURES, "int"),
    "review_score": "smallint",
    **dict.fromkeys(
        ("order_item_id", "price", "freight_value", "payment_value"), "double"
    ),
    **dict.fromkeys(ORDER_TIMESTAMPS + REVIEW_TIMESTAMPS, "timestamp_ntz"),
}


def get_policy_type(column: str, stored_type: str) -> str:
    """Return the data type that the policy requires for a silver column."""
    is_temporal = stored_type in ("date", "timestamp", "timestamp_ntz")
    return _TYPE_POLICY.get(column, "timestamp_ntz" if is_temporal else "string")


def require_types(
    table_name: str, df: DataFrame, allowed_types: Mapping[str, Collection[str]]
) -> None:
    """Raise ``SchemaMismatch`` if a required column is missing or its type is not allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {' or '.join(sorted(types))}"
        for column, types in allowed_types.items()
        if actual_types.get(column) not in types
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")


def _allowed_types(column: str, declared_type: str) -> set[str]:
    if declared_type != "bigint":
        return {declared_type}
    allowed = {declared_type, _TYPE_POLICY.get(column, declared_type)}
    return allowed | {"double"} if column in PRODUCT_MEASURES else allowed


@dataclass(frozen=True, eq=False)
class TableSpec:
    """An input table's name and column types, in storage order."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The declared schema as a Spark DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate and select the declared columns, accepting declared or migrated types."""
        allowed_types = {
            name: _allowed_types(name, dtype) for name, dtype in self.columns.items()
        }
        require_types(self.name, df, allowed_types)
        return df if df.columns == list(self.columns) else df.select(*self.columns)


ORDERS = TableSpec(
    "orders_silver",
    {
        "order_id": "string",
        "customer_id": "string",
        "status_pedido": "string",
        **dict.fromkeys(ORDER_TIMESTAMPS, "timestamp_ntz"),
    },
)
CUSTOMERS = TableSpec(
    "order_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
)
ITEMS = TableSpec(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
)
PAYMENTS = TableSpec(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
)
REVIEWS = TableSpec(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "smallint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        **dict.fromkeys(REVIEW_TIMESTAMPS, "timestamp_ntz"),
    },
)
PRODUCTS = TableSpec(
    "products_silver",
    {
        "product_id": "string",
        "product_category_name": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "bigint"),
    },
)
ORDER_CHANGES = TableSpec(
    "orders_raw",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
        **dict.fromkeys(ORDERS.columns, "string"),
    },
)
LANDING = TableSpec(
    "landing_records",
    {
        "record_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "loaded_at": "timestamp_ntz",
        "csv_text": "string",
    },
)

SILVER_TABLES = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS)
RAW_TABLES = (ORDER_CHANGES, LANDING)
