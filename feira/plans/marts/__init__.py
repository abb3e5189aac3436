"""Order-level and customer-level marts over the silver tables."""

from feira.plans.marts.activity import (
    dashboard_summary,
    delay_impact,
    delay_review_scores,
    monthly_seasonality,
    orders_by_hour_state,
)
from feira.plans.marts.baskets import (
    basket_size_distribution,
    basket_size_summary,
    cart_average,
    cart_profile,
    order_multi_item,
)
from feira.plans.marts.customers import (
    customer_recency,
    customers_split_by_place,
    recurring_customers,
    revenue_concentration,
)
from feira.plans.marts.freight import freight_share, freight_share_ranking
from feira.plans.marts.outliers import (
    approx_outlier_fences,
    item_outliers,
    seller_outlier_share,
)
from feira.plans.marts.products import (
    approx_price_distribution,
    category_revenue,
    category_revenue_without_outliers,
    product_price_distribution,
)
from feira.plans.marts.refresh import sales_mart_incremental_refresh
from feira.plans.marts.releases import count_marts_rebuild, item_marts_rebuild
from feira.plans.marts.sales import (
    sales_analytics,
    sales_mart_all_orders,
    sales_mart_build,
    sales_mart_true_totals,
)

__all__ = [
    "approx_outlier_fences",
    "approx_price_distribution",
    "basket_size_distribution",
    "basket_size_summary",
    "cart_average",
    "cart_profile",
    "category_revenue",
    "category_revenue_without_outliers",
    "count_marts_rebuild",
    "customer_recency",
    "customers_split_by_place",
    "dashboard_summary",
    "delay_impact",
    "delay_review_scores",
    "freight_share",
    "freight_share_ranking",
    "item_marts_rebuild",
    "item_outliers",
    "monthly_seasonality",
    "order_multi_item",
    "orders_by_hour_state",
    "product_price_distribution",
    "recurring_customers",
    "revenue_concentration",
    "sales_analytics",
    "sales_mart_all_orders",
    "sales_mart_build",
    "sales_mart_incremental_refresh",
    "sales_mart_true_totals",
    "seller_outlier_share",
]
