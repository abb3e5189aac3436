"""Product marts: revenue by category and product price distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    inline,
    percentile_approx,
    when,
)

from feira.functions.columns import alias_columns
from feira.functions.money import to_money
from feira.operators.frames import create_small_dataframe
from feira.operators.quantiles import (
    APPROXIMATE_ACCURACY,
    exact_quantiles,
    exact_quantiles_by_key,
)
from feira.plans.marts.outliers import ItemBounds
from feira.plans.orders import join_item_categories, category_measures
from feira.plans.rules import is_delivered
from feira.sources.parquet import materialize
from feira.sources.schemas import ITEMS, ORDERS, PRODUCTS
from feira.sources.shop import Shop, Source, open_shop

_QUARTILES = (0.25, 0.5, 0.75)


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, revenue and mean item price per category for delivered orders."""
    return aggregate_revenue_by_category(
        _aggregate_delivered_sales(open_shop(spark, source), **category_measures())
    )


def category_revenue_of(carts: DataFrame) -> DataFrame:
    """Compute ``category_revenue`` from the output of ``build_order_carts``."""
    return aggregate_revenue_by_category(
        carts.filter(is_delivered()).select(inline("by_category"))
    )


def aggregate_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate ``category_measures`` from one row per order and category to one per category."""
    return sales.groupBy("categoria_produto").agg(
        *alias_columns(
            quantidade_vendas="count(*)",
            receita_total_produtos="sum(goods)",
            preco_medio_produto=to_money("sum(goods_cents)", per="sum(prices)"),
        )
    )


def category_revenue_without_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return category revenue with and without outlier items, to show their impact."""
    shop = open_shop(spark, source)
    is_outlier = ItemBounds.of(shop.table(ITEMS)).is_outlier()
    clean_price = when(is_outlier, None).otherwise(col("price"))
    sales = _aggregate_delivered_sales(
        shop,
        rows="count(*)",
        outliers=count_if(is_outlier),
        goods="sum(price)",
        clean_goods=F.sum(clean_price),
        clean_prices=count(clean_price),
    )
    return sales.groupBy("categoria_produto").agg(
        *alias_columns(
            items="sum(rows)",
            outlier_items="sum(outliers)",
            revenue="sum(goods)",
            clean_revenue="sum(clean_goods)",
            clean_mean_price="try_divide(sum(clean_goods), sum(clean_prices))",
        )
    )


def product_price_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, exact quartiles, minimum and maximum of the average product prices.

    Each product is weighted equally, regardless of sales volume.
    """
    prices = materialize(
        _compute_avg_product_prices(open_shop(spark, source).table(ITEMS)).select(
            "price"
        ),
        mean="avg(price)",
        least="min(price)",
        greatest="max(price)",
    )
    q1, median, q3 = exact_quantiles(prices.read(), ["price"], _QUARTILES)["price"]
    metrics = prices.figures
    return create_small_dataframe(
        spark,
        [(metrics["mean"], median, q1, q3, metrics["least"], metrics["greatest"])],
        "media double, mediana double, q1 double, q3 double, minimo double, maximo double",
    )


def live_price_distribution(shop: Shop) -> DataFrame:
    """Build ``product_price_distribution`` as a single query, so it reflects table updates."""
    prices = _compute_avg_product_prices(shop.table(ITEMS))
    probabilities = {"mediana": 0.5, "q1": 0.25, "q3": 0.75, "minimo": 0, "maximo": 1}
    quantiles = exact_quantiles_by_key(
        prices.unpivot([], "price", "of", "value"), "of", "value", **probabilities
    )
    summary = quantiles.agg(*[F.max(name).alias(name) for name in probabilities])
    return summary.select(prices.agg(avg("price")).scalar().alias("media"), "*")


def approx_price_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate price quartiles per category and overall in a single pass.

    Only products present in the products table are included.
    """
    items, products = open_shop(spark, source).tables(ITEMS, PRODUCTS)
    return (
        _compute_avg_product_prices(items)
        .join(products, "product_id")
        .withColumnRenamed("product_category_name", "categoria_produto")
        .rollup("categoria_produto")
        .agg(
            *alias_columns(
                is_total="grouping(categoria_produto) = 1",
                products="count(*)",
                media="avg(price)",
                minimo="min(price)",
                maximo="max(price)",
                quartiles=percentile_approx("price", _QUARTILES, APPROXIMATE_ACCURACY),
            )
        )
        .selectExpr(
            "is_total",
            "* EXCEPT (is_total, quartiles)",
            "quartiles[0] AS q1",
            "quartiles[1] AS mediana",
            "quartiles[2] AS q3",
        )
    )


def _compute_avg_product_prices(items: DataFrame) -> DataFrame:
    """Compute the average sale price of each product."""
    return (
        items.filter("price IS NOT NULL")
        .groupBy("product_id")
        .agg(*alias_columns(price="avg(price)"))
    )


def _aggregate_delivered_sales(shop: Shop, **measures: Column | str) -> DataFrame:
    """Aggregate ``measures`` by delivered order and category.

    At this grain, a category's row count equals its distinct order count.
    """
    delivered_orders = shop.table(ORDERS).filter(is_delivered())
    # Use an inner join: Catalyst would push a semi join below the products join, causing a second
    # shuffle on order_id.
    delivered_items = join_item_categories(shop).join(
        delivered_orders.select("order_id"), "order_id"
    )
    group_keys = ["order_id", *alias_columns(categoria_produto="product_category_name")]
    return delivered_items.groupBy(*group_keys).agg(*alias_columns(**measures))
