"""Helpers for building test rows and writing them as a shop dataset's Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feira.sources.schemas import RAW_TABLES, SILVER_TABLES

TABLES = {spec.name: spec for spec in SILVER_TABLES + RAW_TABLES}
START = datetime(2017, 1, 1)

# Streaming source tables for each job; all other tables are treated as static.
STREAMED_TABLES = {
    "stream_category_revenue": ["order_items"],
    "stream_customer_rfm": ["order_payments"],
    "stream_delay_impact": ["orders_raw"],
    "stream_feed_quality": ["orders_raw"],
    "stream_incomplete_orders": [spec.name for spec in SILVER_TABLES[:4]],
    "stream_orders_by_hour_state": ["orders_silver"],
    "stream_outlier_alerts": ["landing_records"],
    "stream_reviews_upsert": ["order_reviews"],
    "stream_sales_mart": ["orders_silver", "order_items", "order_payments"],
    "stream_vip_silence_alerts": ["orders_silver"],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Sequence[Mapping]


def day(offset_days: float, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2017-01-01."""
    return START + timedelta(days=offset_days, **timedelta_kwargs)


def write_shop(folder: Path, **tables: Rows) -> Path:
    """Write each table as one Parquet file. Omitted tables are empty; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {**TABLES, **tables}:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def append_files(folder: Path, **tables: Rows) -> Path:
    """Append one Parquet file to each given table's directory, simulating an upstream load."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"delivery-{file_index:03d}.parquet",
        )
    return folder


def make_paid_orders(*purchases: tuple[str, datetime, float]) -> dict[str, list[dict]]:
    """Build tables of delivered single-item orders from (customer_unique_id, timestamp, amount)."""
    tables = {
        "orders_silver": [],
        "order_customers": [],
        "order_payments": [],
        "order_items": [],
    }
    product = {"product_id": "p"}
    for i, (unique_id, purchased_at, amount) in enumerate(purchases):
        order = {"order_id": f"o{i}"}
        customer = {"customer_id": f"c{i}"}
        order_fields = {"status_pedido": "delivered", "data_compra": purchased_at}
        tables["orders_silver"].append({**order, **customer, **order_fields})
        tables["order_customers"].append({**customer, "customer_unique_id": unique_id})
        tables["order_payments"].append({**order, "payment_value": amount})
        tables["order_items"].append(
            {**order, **product, "order_item_id": 1, "price": amount}
        )
    return {**tables, "products_silver": [product]}


def make_landing_records(dataset: str, *texts: str | None, file: int = 1) -> list[dict]:
    """Build the records of one landing file. A higher ``file`` number has a later load time."""
    source = {
        "dataset": dataset,
        "file_name": f"{dataset}-{file}.csv",
        "loaded_at": day(file),
    }
    return [
        {**source, "record_id": 1000 * file + i, "csv_text": text}
        for i, text in enumerate(texts)
    ]


def _to_arrow_table(name: str, rows: Rows) -> pa.Table:
    columns = TABLES[name].columns
    unknown_columns = {column for row in rows for column in row} - set(columns)
    assert not unknown_columns, f"{name} has no column {unknown_columns}"
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)
