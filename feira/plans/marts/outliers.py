"""Outlier detection for item price and freight using IQR bounds (Tukey's fences)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from feira.functions.columns import alias_columns
from feira.operators.frames import unpivot_metrics
from feira.operators.joins import join_null_safe
from feira.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    exact_quantiles_by_key,
)
from feira.sources.schemas import ITEMS
from feira.sources.shop import Shop, Source, open_shop

# Outlier reason labels used in reports, in order of precedence.
PRICE_ABOVE = "Preço Acima do Limite"
PRICE_BELOW = "Preço Abaixo do Limite"
FREIGHT_ABOVE = "Frete Acima do Limite"
FREIGHT_BELOW = "Frete Abaixo do Limite"

_AMOUNTS = ("price", "freight_value")
_IQR_QUANTILES = (0.25, 0.75)

# Prevents a value exactly on a bound from being flagged due to floating-point error in the bound.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IqrBounds:
    """Outlier bounds at Q1 - 1.5 * IQR and Q3 + 1.5 * IQR; both None if there are no values."""

    lower: Column | float | None
    upper: Column | float | None

    @classmethod
    def around(cls, q1: Column | float | None, q3: Column | float | None) -> IqrBounds:
        """Compute the bounds from the first and third quartiles."""
        if q1 is None or q3 is None:
            return cls(None, None)
        return cls(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))

    def below(self, column: str, tolerance: float = _TOLERANCE) -> Column:
        """Return whether the value is below the lower bound."""
        return col(column) < _double_literal(self.lower) - tolerance

    def above(self, column: str, tolerance: float = _TOLERANCE) -> Column:
        """Return whether the value is above the upper bound."""
        return col(column) > _double_literal(self.upper) + tolerance


@dataclass(frozen=True)
class ItemBounds:
    """IQR bounds for price and freight. Literal bounds allow Parquet predicate pushdown."""

    price: IqrBounds
    freight: IqrBounds

    @classmethod
    def of(cls, items: DataFrame) -> ItemBounds:
        """Compute the bounds from the exact quartiles of all item rows."""
        quartiles = exact_quantiles(items, _AMOUNTS, _IQR_QUANTILES)
        return cls(*(IqrBounds.around(*quartiles[name]) for name in _AMOUNTS))

    def price_outside(self) -> Column:
        """Return whether the price is out of bounds, or null if the price is null."""
        return self.price.above("price") | self.price.below("price")

    def freight_outside(self) -> Column:
        """Return whether the freight is out of bounds, or null if the freight is null."""
        return self.freight.above("freight_value") | self.freight.below("freight_value")

    def is_outlier(self) -> Column:
        """Return true if price or freight is out of bounds, otherwise false or null."""
        return self.price_outside() | self.freight_outside()

    def reason(self) -> Column:
        """Return the first matching outlier reason, or null if none applies."""
        return (
            when(self.price.above("price"), PRICE_ABOVE)
            .when(self.price.below("price"), PRICE_BELOW)
            .when(self.freight.above("freight_value"), FREIGHT_ABOVE)
            .when(self.freight.below("freight_value"), FREIGHT_BELOW)
        )


def item_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return order items with an outlier price or freight, plus the reason and upper bounds."""
    items = open_shop(spark, source).table(ITEMS)
    return _filter_outliers(items, ItemBounds.of(items))


def live_item_outliers(shop: Shop) -> DataFrame:
    """Build ``item_outliers`` with the bounds in a subquery, so they reflect table updates."""
    items = shop.table(ITEMS)
    amounts = items.unpivot([], list(_AMOUNTS), "amount", "value")
    quartiles = exact_quantiles_by_key(amounts, "amount", "value", q1=0.25, q3=0.75)
    quartile_exprs = {
        name: f"max(struct(q1, q3)) FILTER (WHERE amount = '{name}')"
        for name in _AMOUNTS
    }
    with_quartiles = items.withColumn(
        "_of", quartiles.agg(struct(*alias_columns(**quartile_exprs))).scalar()
    )
    bounds = (
        IqrBounds.around(col(f"_of.{name}.q1"), col(f"_of.{name}.q3"))
        for name in _AMOUNTS
    )
    return _filter_outliers(with_quartiles, ItemBounds(*bounds)).drop("_of")


def seller_outlier_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return outlier counts, outlier share and median price per seller.

    The median helps distinguish high-priced product ranges from data entry errors.
    """
    items = open_shop(spark, source).table(ITEMS)
    bounds = ItemBounds.of(items)
    seller_stats = items.groupBy("seller_id").agg(
        *alias_columns(
            items="count(*)",
            orders="count(DISTINCT order_id)",
            price_outliers=count_if(bounds.price_outside()),
            freight_outliers=count_if(bounds.freight_outside()),
            outlier_share=count_if(bounds.is_outlier()) / count("*"),
        )
    )
    medians = exact_quantiles_by_key(items, "seller_id", "price", median_price=0.5)
    return join_null_safe(seller_stats, medians, ["seller_id"], "left")


def approx_outlier_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bounds from approximate quartiles, with an exact count of items outside each.

    The approximation depends on task completion order, so it is collected before counting.
    """
    items = open_shop(spark, source).table(ITEMS)
    metrics = {}
    for name, (q1, q3) in approx_quantiles(items, _AMOUNTS, _IQR_QUANTILES).items():
        bounds = IqrBounds.around(q1, q3)
        metrics[name] = {
            "value_count": count(name),
            "q1": _double_literal(q1),
            "q3": _double_literal(q3),
            "lower_fence": _double_literal(bounds.lower),
            "upper_fence": _double_literal(bounds.upper),
            "below": count_if(bounds.below(name, tolerance=0)),
            "above": count_if(bounds.above(name, tolerance=0)),
        }
    return unpivot_metrics(items, metrics)


def _filter_outliers(items: DataFrame, bounds: ItemBounds) -> DataFrame:
    return items.filter(bounds.is_outlier()).withColumns(
        {
            "motivo_outlier": bounds.reason(),
            "teto_preco": _double_literal(bounds.price.upper),
            "teto_frete": _double_literal(bounds.freight.upper),
        }
    )


def _double_literal(value: Column | float | None) -> Column:
    return lit(value).cast("double")
