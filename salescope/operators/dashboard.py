"""The datasets behind the one-page sales dashboard, computed from the clean star."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import in_years
from salescope.schemas import MONEY_SUM


def _kpis():
    return [F.sum("sales_amount_inr").cast(MONEY_SUM).alias("total_revenue_inr"),
            F.sum("sales_qty").alias("total_sales_qty"),
            F.count_distinct(F.when(F.col("sales_amount") > 0, F.col("customer_code")))
            .alias("active_customers")]


def kpi_summary(star: DataFrame, where=None) -> DataFrame:
    """Headline cards: rupee revenue, units sold and customers with a positive sale."""
    rows = star if where is None else star.where(where)
    return rows.agg(*_kpis())


def kpis_by_year(star: DataFrame, years=None) -> DataFrame:
    """The headline figures per selected year plus one total row (year NULL, is_total true)
    whose distinct customers are counted over all selected years at once."""
    rows = star if years is None else star.where(F.col("year").isin(list(years)))
    rolled = (rows.rollup("year").agg(*_kpis(), F.grouping("year").alias("_g"))
              .select(F.col("year").cast("int").alias("year"),
                      (F.col("_g") == 1).alias("is_total"),
                      "total_revenue_inr", "total_sales_qty", "active_customers"))
    # A rollup over no rows has no total row; merge in the total of nothing (NULL sums, no
    # customers), which the real total replaces whenever there are rows.
    empty_total = rows.sparkSession.createDataFrame([(None, True, None, None, 0)], rolled.schema)
    return (rolled.unionByName(empty_total)
            .groupBy("year", "is_total")
            .agg(F.max("total_revenue_inr").alias("total_revenue_inr"),
                 F.max("total_sales_qty").alias("total_sales_qty"),
                 F.max("active_customers").alias("active_customers"))
            .orderBy("is_total", "year"))


def revenue_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Rupee revenue of every customer code in the sales, known or not, with its name. Sales
    are aggregated before the names are attached."""
    per_customer = sales.groupBy("customer_code").agg(
        F.sum("sales_amount_inr").cast(MONEY_SUM).alias("revenue_inr"))
    names = customers.select("customer_code", "customer_name")
    return (per_customer.join(names, "customer_code", "left")
            .select("customer_code", "customer_name", "revenue_inr"))


def _top(per_entity: DataFrame, code: str, n: int) -> DataFrame:
    order = [F.col("revenue_inr").desc_nulls_last(), F.col(code).asc()]
    top = per_entity.orderBy(*order).limit(n)
    # At most n rows: the numbering window is small by construction.
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(by_customer: DataFrame, n: int = 5) -> DataFrame:
    """The n customers with the highest rupee revenue (NULL last, ties by code)."""
    return (_top(by_customer, "customer_code", n)
            .select("rank_no", "customer_code", "customer_name", "revenue_inr")
            .orderBy("rank_no"))


def top_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the highest rupee revenue, labelled after the top n is chosen."""
    per_product = sales.groupBy("product_code").agg(
        F.sum("sales_amount_inr").cast(MONEY_SUM).alias("revenue_inr"))
    top = _top(per_product, "product_code", n)
    labels = products.select("product_code", "product_type").join(
        F.broadcast(top.select("product_code")), "product_code")
    return (top.join(F.broadcast(labels), "product_code", "left")
            .select("rank_no", "product_code", "product_type", "revenue_inr")
            .orderBy("rank_no"))


def quantity_by_market_zone(star: DataFrame) -> DataFrame:
    """Units sold per (zone, market name); unknown markets form the group with both NULL."""
    return (star.groupBy("zone", "market_name").agg(F.sum("sales_qty").alias("sales_qty"))
            .orderBy("zone", "market_name"))


def revenue_trend(sales: DataFrame, start_year: int, end_year: int,
                  grain: str = "month") -> DataFrame:
    """Rupee revenue per period (month, quarter or year) over whole years start..end."""
    period = F.trunc("order_date", grain).alias("period_start")
    return (sales.where(in_years(F.col("order_date"), start_year, end_year))
            .groupBy(period).agg(F.sum("sales_amount_inr").cast(MONEY_SUM).alias("revenue_inr"))
            .orderBy("period_start"))
