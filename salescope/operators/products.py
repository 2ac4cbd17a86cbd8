"""Product analyses: performance ranking and the audit of sales with no usable product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.numeric import half_up_percent, mean
from salescope.functions.ranking import rank_descending
from salescope.schemas import MONEY_SUM


def product_performance(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Per product code in the fact (NULL, empty and unknown included): distinct customers and
    markets, quantity, revenue, mean per-line unit price and rank by revenue."""
    # Per-line price as an exact decimal, so the mean does not depend on summation order.
    unit_price = F.when(F.col("sales_qty") != 0,
                        (F.col("sales_amount") / F.col("sales_qty")).cast("decimal(30,10)"))
    per_product = tx.groupBy("product_code").agg(
        F.count_distinct("customer_code").alias("unique_customers"),
        F.count_distinct("market_code").alias("unique_markets"),
        F.sum("sales_qty").alias("total_quantity"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("total_revenue"),
        mean(unit_price).alias("avg_unit_price"))
    labelled = per_product.join(products.select("product_code", "product_type"), "product_code",
                                "left")
    ranked = rank_descending(labelled, "total_revenue", "product_code", rank="revenue_rank")
    return ranked.select("product_code", "product_type", "unique_customers", "unique_markets",
                         "total_quantity", "total_revenue", "avg_unit_price", "revenue_rank")


def orphan_product_audit(tx: DataFrame, products: DataFrame) -> DataFrame:
    """One labelled row over sales whose product code is blank, unknown, or of a product with
    no type. Sales are first reduced to one row per product code, so the anti join against the
    master sees each code once however skewed the sales are, and never becomes a nested-loop
    NOT IN."""
    per_code = tx.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("sales_qty").alias("_qty"),
        F.sum("sales_amount").alias("_revenue"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"))
    usable = products.where(F.col("product_type").isNotNull() & (F.col("product_code") != "")) \
        .select("product_code")
    affected = per_code.join(usable, "product_code", "left_anti")
    return affected.agg(
        F.lit("Blank Products").alias("issue"),
        F.count("product_code").alias("affected_products"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("transaction_count"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"))


def product_type_mix(star: DataFrame) -> DataFrame:
    """Per (year, zone, product type) of the clean star: rupee revenue, units, and the type's
    share of the (year, zone) rupee revenue. Unknown markets and blank types are groups too."""
    per_type = star.groupBy("year", "zone", "product_type").agg(
        F.sum("sales_amount_inr").cast(MONEY_SUM).alias("revenue_inr"),
        F.sum("sales_qty").alias("sales_qty"))
    # One row per type within (year, zone): the window stays small.
    in_group = F.sum("revenue_inr").over(Window.partitionBy("year", "zone"))
    return per_type.withColumn("share_pct", half_up_percent(F.col("revenue_inr"), in_group))
