"""Checks of unit prices against what a product usually costs."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.medians import middle_sums
from salescope.schemas import CLEAN_COLUMNS, MONEY


def unit_price_cents(amount, quantity):
    """Amount by quantity in hundredths, rounded half up in whole numbers."""
    cents = (amount * 100).cast("bigint")
    rest = cents % quantity
    return ((cents - rest) / quantity.cast("decimal(20,0)")).cast("bigint") + F.when(
        rest >= quantity - rest, 1).otherwise(0)


def suspicious_sales_prices(clean: DataFrame, max_deviations=5) -> DataFrame:
    """Sales whose unit price is more than `max_deviations` usual deviations from the usual price of
    their product: mistyped amounts, wrong currencies, wrong quantities.

    The usual price is the median over all sales of a product, the usual deviation the median distance
    from it, so the errors themselves hardly move either. A product that always has one price has a
    deviation of 0, and any other price is reported. Sales without a rupee amount take no part.
    `clean` is read twice; pass a stored table where it is costly to compute.
    """
    priced = clean.where(F.col("sales_amount_inr").isNotNull()).select(
        *CLEAN_COLUMNS, unit_price_cents(F.col("sales_amount_inr"), F.col("sales_qty")).alias("cents"))
    prices = priced.groupBy("product_code", "cents").agg(F.count("*").alias("count")).checkpoint()
    # Distances are in half cents and deviations in quarter cents, the units in which they are whole.
    usual = middle_sums(prices, "product_code", "cents").withColumnRenamed("middle_sum", "half_cents")
    distance = F.abs(2 * F.col("cents") - F.col("half_cents"))
    # One row per product is hashed in both joins, so the sales and their prices needn't be sorted.
    distances = prices.join(usual.hint("shuffle_hash"), "product_code").select(
        "product_code", distance.alias("distance"), "count")
    limits = usual.join(middle_sums(distances, "product_code", "distance"), "product_code")
    allowed = F.col("middle_sum").cast("decimal(20,0)") * F.lit(Decimal(str(max_deviations)))
    return (priced.join(limits.hint("shuffle_hash"), "product_code").where(2 * distance > allowed)
            .select(*CLEAN_COLUMNS, (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("unit_price"),
                    (F.col("half_cents").cast("decimal(20,0)") / 200).cast("decimal(19,3)").alias("usual_price"),
                    (F.col("middle_sum").cast("decimal(20,0)") / 400).cast("decimal(20,4)").alias("usual_deviation")))
