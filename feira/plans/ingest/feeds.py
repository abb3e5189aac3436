"""Raw feed definitions, and their validation into typed rows, headers and rejected rows.

Validation never drops a row. It adds ``STATUS_COLUMN``, a rejection reason, and ``VERSION_COLUMN``,
which orders the rows of each key regardless of late or duplicate delivery.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower, struct

from feira.functions.columns import alias_columns
from feira.functions.text import (
    split_csv_record,
    get_csv_field,
    trim_to_null,
    to_amount,
    to_integer,
    to_moment,
    to_nearest_int,
    to_utc_moment,
)
from feira.operators.frames import get_latest_per_key
from feira.sources import schemas
from feira.sources.schemas import TableSpec
from feira.sources.shop import Shop

VERSION_COLUMN = "_version"
STATUS_COLUMN = "_verdict"
GOOD, BAD, HEADER = "good", "bad", "header"

_RAW_COLUMN = "_raw"
_REASON_COLUMN = "_reason"


@dataclass(frozen=True, kw_only=True)
class Feed(ABC):
    """Base class for the raw input of one silver table.

    ``conversions`` maps columns to parsers for their trimmed text; other columns remain strings. A
    row is invalid if a ``key`` or ``required`` value is missing or a conversion fails. Valid rows
    are deduplicated by key, keeping the latest ``recency`` and then the highest ``sequence``.
    """

    source: ClassVar[TableSpec]
    sequence: ClassVar[str]

    target: TableSpec
    key: tuple[str, ...]
    conversions: Mapping[str, Callable[[Column], Column]]
    recency: str
    required: tuple[str, ...] = ()

    def rows(self, shop: Shop) -> DataFrame:
        """Read the feed's raw rows."""
        return shop.table(self.source)

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Parse every raw row into the target schema and add its validation status and version.

        Cache the result before filtering it, or Spark parses each row again for the filter.
        """
        columns = self.target.columns
        parsed = {
            c: self.conversions.get(c, _identity)(col(f"_text_{c}")) for c in columns
        }
        checks = [
            (f"_text_{c} IS NULL", f"{c} is missing") for c in self.key + self.required
        ]
        checks += [
            (f"_text_{name} IS NOT NULL AND {name} IS NULL", f"{name} does not convert")
            for name in self.conversions
        ]
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{reason}'" for condition, reason in checks
        )
        return (
            self._with_texts(raw_df)
            .withColumns({_RAW_COLUMN: struct(*self.source.columns), **parsed})
            .selectExpr(
                "*", f"coalesce(_fault, CASE {when_clauses} END) AS {_REASON_COLUMN}"
            )
            .selectExpr(
                *columns,
                f"struct({self.recency} AS at, {self.sequence} AS sequence) AS {VERSION_COLUMN}",
                f"IF(_header, '{HEADER}', IF({_REASON_COLUMN} IS NULL, '{GOOD}', '{BAD}')) AS {STATUS_COLUMN}",
                _REASON_COLUMN,
                f"IF({_REASON_COLUMN} IS NULL, NULL, {_RAW_COLUMN}) AS {_RAW_COLUMN}",
            )
        )

    def rejects(self, validated_df: DataFrame) -> DataFrame:
        """Return the invalid rows in their raw form, each with its rejection ``reason``."""
        invalid_df = validated_df.filter(f"{STATUS_COLUMN} = '{BAD}'")
        return invalid_df.selectExpr(f"{_RAW_COLUMN}.*", f"{_REASON_COLUMN} AS reason")

    def latest(self, validated_df: DataFrame) -> DataFrame:
        """Return the latest valid row for each key, with its version."""
        valid_df = validated_df.filter(f"{STATUS_COLUMN} = '{GOOD}'").select(
            *self.target.columns, VERSION_COLUMN
        )
        return get_latest_per_key(
            valid_df, self.key, f"{VERSION_COLUMN}.at", f"{VERSION_COLUMN}.sequence"
        )

    def silver_version(self) -> Column:
        """Return the version expression for rows that were in silver before the feed was merged.

        Any feed row supersedes such a row, unless the target table has its own recency column.
        """
        if self.recency in self.target.columns:
            return expr(f"struct({self.recency} AS at, {-(2**63)}L AS sequence)")
        return lit(None).cast("struct<at: timestamp_ntz, sequence: bigint>")

    @abstractmethod
    def _with_texts(self, raw_df: DataFrame) -> DataFrame:
        """Add cleaned ``_text_<column>`` fields, ``_header``, and format errors as ``_fault``."""


@dataclass(frozen=True, kw_only=True)
class ChangeFeed(Feed):
    """A change data capture (CDC) feed of full after-images, with every column as a string."""

    source: ClassVar[TableSpec] = schemas.ORDER_CHANGES
    sequence: ClassVar[str] = "change_id"

    def _with_texts(self, raw_df: DataFrame) -> DataFrame:
        text_cols = {
            f"_text_{name}": trim_to_null(name) for name in self.target.columns
        }
        return raw_df.select(
            "*", *alias_columns(**text_cols, _header="false", _fault="string(NULL)")
        )


@dataclass(frozen=True, kw_only=True)
class CsvExport(Feed):
    """The landed CSV records of one dataset, whose fields are the target's columns in order.

    A record is a header if it lists the column names, or just the first ``header_fields`` of them.
    """

    source: ClassVar[TableSpec] = schemas.LANDING
    sequence: ClassVar[str] = "record_id"

    dataset: str
    recency: str = "loaded_at"
    header_fields: int | None = None

    def rows(self, shop: Shop) -> DataFrame:
        return super().rows(shop).filter(col("dataset") == self.dataset)

    def _with_texts(self, raw_df: DataFrame) -> DataFrame:
        columns = list(self.target.columns)
        is_header = " AND ".join(
            f"_text_{c} <=> '{c}'" for c in columns[: self.header_fields]
        )
        format_error = f"""
            CASE WHEN csv_text IS NULL THEN 'the record is null'
                 WHEN _all IS NULL THEN 'the quoting is broken'
                 WHEN size(_all) <> {len(columns)} THEN size(_all) || ' fields, not {len(columns)}'
            END"""
        return (
            raw_df.withColumn("_all", split_csv_record(col("csv_text")))
            .withColumns(
                {f"_text_{c}": get_csv_field("_all", i) for i, c in enumerate(columns)}
            )
            .select("*", *alias_columns(_header=is_header, _fault=format_error))
        )


def filter_newer_than_stored(
    latest_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``latest_df`` that are newer than every stored version of their key."""
    max_versions_df = (
        stored_df.filter(f"{VERSION_COLUMN}.sequence IS NOT NULL")
        .groupBy(*key)
        .agg(*alias_columns(_stored=f"max({VERSION_COLUMN})"))
    )
    is_newer = f"_stored IS NULL OR {VERSION_COLUMN} > _stored"
    return (
        latest_df.join(max_versions_df, list(key), "left")
        .filter(is_newer)
        .select(*latest_df.columns)
    )


def _identity(text: Column) -> Column:
    return text


def _lowercase_conversions(*columns: str) -> dict[str, Callable[[Column], Column]]:
    return dict.fromkeys(columns, lower)


ORDER_FEED = ChangeFeed(
    target=schemas.ORDERS,
    key=("order_id",),
    required=("data_compra",),
    recency="changed_at",
    conversions={
        **_lowercase_conversions("order_id", "customer_id", "status_pedido"),
        **dict.fromkeys(schemas.ORDER_TIMESTAMPS, to_moment),
    },
)
ITEM_EXPORT = CsvExport(
    dataset="items",
    target=schemas.ITEMS,
    key=("order_id", "order_item_id"),
    conversions={
        **_lowercase_conversions("order_id", "product_id", "seller_id"),
        "order_item_id": partial(to_integer, data_type="bigint"),
        "shipping_limit_date": to_moment,
        "price": to_amount,
        "freight_value": to_amount,
    },
)
PAYMENT_EXPORT = CsvExport(
    dataset="payments",
    target=schemas.PAYMENTS,
    key=("order_id", "payment_sequential"),
    conversions={
        **_lowercase_conversions("order_id"),
        **dict.fromkeys(schemas.PAYMENT_COUNTS, to_integer),
        "payment_value": to_amount,
    },
)
CUSTOMER_EXPORT = CsvExport(
    dataset="customers",
    target=schemas.CUSTOMERS,
    key=("customer_id",),
    conversions=_lowercase_conversions("customer_id", "customer_unique_id"),
    # All fields are strings, so a header with a renamed column would otherwise load as a customer.
    header_fields=1,
)
PRODUCT_EXPORT = CsvExport(
    dataset="products",
    target=schemas.PRODUCTS,
    key=("product_id",),
    conversions={
        **_lowercase_conversions("product_id"),
        **dict.fromkeys(schemas.PRODUCT_MEASURES, to_nearest_int),
    },
)
REVIEW_EXPORT = CsvExport(
    dataset="reviews",
    target=schemas.REVIEWS,
    key=("review_id", "order_id"),
    recency="updated_at",
    conversions={
        **_lowercase_conversions("review_id", "order_id"),
        "review_score": partial(to_integer, data_type="smallint"),
        "review_creation_date": to_moment,
        "review_answer_timestamp": to_moment,
        "created_at": to_utc_moment,
        "updated_at": to_utc_moment,
    },
)

CSV_EXPORTS = (
    ITEM_EXPORT,
    PAYMENT_EXPORT,
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
    REVIEW_EXPORT,
)
