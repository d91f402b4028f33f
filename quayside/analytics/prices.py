"""Unit prices and price indices derived from reported monetary values and quantities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    lit,
    map_from_arrays,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from quayside.functions.numbers import is_positive, rounded_sum, share_of
from quayside.operators.cleaning import ALL_UNIT_RULES, MONEY, QUANTITY_UNITS, clean
from quayside.operators.marts import TOTAL


def _money_and_quantity(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Sum monetary value and `quantity` per group and quantity unit without a join, keeping rows with both."""
    totals = [
        rounded_sum(when(col("uom") == unit, col("foodvalue")))
        for unit in (MONEY, *QUANTITY_UNITS)
    ]
    quantities = map_from_arrays(lit(list(QUANTITY_UNITS)), array(totals[1:]))
    return (
        clean(raw, ALL_UNIT_RULES)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(totals[0].alias(TOTAL), quantities.alias("quantities"))
        .select(*keys, TOTAL, explode("quantities").alias("uom", "quantity"))
        .filter(col(TOTAL).isNotNull() & col("quantity").isNotNull())
    )


def unit_values(raw: DataFrame) -> DataFrame:
    """Compute the USD price per tonne or liter for each commodity, country and year."""
    keys = ["commodity", "country", "yearnum"]
    price = when(is_positive(TOTAL), share_of(1000 * col(TOTAL), "quantity"))
    return _money_and_quantity(raw, keys).select(
        *keys, "uom", TOTAL, "quantity", price.alias("usd_per_unit")
    )


def import_price_index(raw: DataFrame) -> DataFrame:
    """Compute Laspeyres, Paasche and chained Fisher price indices per category and year.

    Only items priced in two consecutive years are included, so volume or mix changes alone do not affect the index.
    """
    item_keys = ["category", "commodity", "country"]
    price = col("price")
    quantity = col("quantity")
    previous = col("earlier")
    item_window = Window.partitionBy(*item_keys, "uom").orderBy("yearnum")
    yearly_indices = (
        _money_and_quantity(raw, [*item_keys, "yearnum"])
        .filter(is_positive(TOTAL) & is_positive(quantity))
        .withColumn("price", try_divide(TOTAL, quantity))
        .withColumn(
            "earlier", lag(struct("yearnum", price, quantity)).over(item_window)
        )
        .filter(previous["yearnum"] == col("yearnum").cast("long") - 1)
        .groupBy("category", "yearnum")
        .agg(
            count("*").alias("matched_items"),
            *(
                try_divide(
                    F.sum(price * weight), F.sum(previous["price"] * weight)
                ).alias(name)
                for name, weight in (
                    ("laspeyres", previous["quantity"]),
                    ("paasche", quantity),
                )
            ),
        )
    )
    fisher = sqrt(col("laspeyres") * col("paasche"))
    cumulative_window = Window.partitionBy("category").orderBy("yearnum")
    return yearly_indices.withColumn(
        "chained_index", 100 * product(fisher).over(cumulative_window)
    )
