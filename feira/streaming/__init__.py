"""Structured Streaming jobs that incrementally update stored results."""

from feira.streaming.completeness import stream_incomplete_orders
from feira.streaming.customers import (
    stream_customer_rfm,
    stream_reviews_upsert,
    stream_vip_silence_alerts,
)
from feira.streaming.order_feed import stream_delay_impact, stream_feed_quality
from feira.streaming.sales import (
    stream_category_revenue,
    stream_orders_by_hour_state,
    stream_outlier_alerts,
    stream_sales_mart,
)

__all__ = [
    "stream_category_revenue",
    "stream_customer_rfm",
    "stream_delay_impact",
    "stream_feed_quality",
    "stream_incomplete_orders",
    "stream_orders_by_hour_state",
    "stream_outlier_alerts",
    "stream_reviews_upsert",
    "stream_sales_mart",
    "stream_vip_silence_alerts",
]
