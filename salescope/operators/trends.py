"""Revenue over time: monthly and yearly totals compared with the previous period present.

The compared tables hold one row per month or year, so their windows are small by
construction; periods without sales are skipped, not filled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import in_year, month_name
from salescope.functions.numeric import half_up_percent, percent_change


def _with_previous(per_period: DataFrame, order_cols, value: str = "revenue",
                   previous: str = "previous_revenue") -> DataFrame:
    return per_period.withColumn(previous, F.lag(value).over(Window.orderBy(*order_cols)))


def yearly_revenue_growth(tx: DataFrame, critical_pct: float = -20) -> DataFrame:
    """Per year with dated rows: revenue, previous year's revenue (a missing year is skipped),
    change, unrounded growth % and a status; NULL growth counts as growth."""
    per_year = (tx.where(F.col("order_date").isNotNull())
                .groupBy(F.year("order_date").cast("int").alias("year"))
                .agg(F.sum("sales_amount").alias("total_revenue")))
    out = _with_previous(per_year, ["year"], "total_revenue")
    growth = percent_change(F.col("total_revenue"), F.col("previous_revenue"))
    return (out.withColumn("revenue_change", F.col("total_revenue") - F.col("previous_revenue"))
            .withColumn("growth_pct", growth)
            .withColumn("status", F.when(F.col("growth_pct") < critical_pct, "CRITICAL DECLINE")
                        .when(F.col("growth_pct") < 0, "DECLINE").otherwise("GROWTH"))
            .orderBy("year"))


def monthly_revenue_trend(tx: DataFrame) -> DataFrame:
    """Per (year, month) with rows: reach, volume, revenue and growth over the previous month
    present, across year ends."""
    per_month = (tx.where(F.col("order_date").isNotNull())
                 .groupBy(F.year("order_date").cast("int").alias("year"),
                          F.month("order_date").cast("int").alias("month"))
                 .agg(F.count_distinct("customer_code").alias("unique_customers"),
                      F.count(F.lit(1)).alias("transaction_count"),
                      F.sum("sales_qty").alias("total_quantity"),
                      F.sum("sales_amount").alias("total_revenue")))
    out = _with_previous(per_month, ["year", "month"], "total_revenue")
    return (out.select("year", "month",
                       month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
                       "unique_customers", "transaction_count", "total_quantity",
                       "total_revenue", "previous_revenue",
                       percent_change(F.col("total_revenue"), F.col("previous_revenue"))
                       .alias("growth_pct"))
            .orderBy("year", "month"))


def _months_of_year(tx: DataFrame, year: int, **aggs) -> DataFrame:
    return (tx.where(in_year(F.col("order_date"), year))
            .groupBy(F.month("order_date").cast("int").alias("month"))
            .agg(F.sum("sales_amount").alias("revenue"), *[c.alias(n) for n, c in aggs.items()])
            .withColumn("month_name", month_name(F.make_date(F.lit(year), "month", F.lit(1)))))


def monthly_revenue_change(tx: DataFrame, year: int, month_order: str = "calendar") -> DataFrame:
    """Per month of `year` with rows: revenue, the previous month present in the same year,
    signed change and unrounded change %. `month_order="name"` orders and lags months by
    their English names instead, as the original analysis did."""
    per_month = _months_of_year(tx, year)
    order = ["month"] if month_order == "calendar" else ["month_name"]
    out = _with_previous(per_month, order)
    cols = ["month_name", "revenue", "previous_revenue",
            (F.col("revenue") - F.col("previous_revenue")).alias("revenue_change"),
            percent_change(F.col("revenue"), F.col("previous_revenue")).alias("change_pct")]
    if month_order == "calendar":
        return out.select(F.lit(year).cast("int").alias("year"), "month", *cols).orderBy("month")
    return out.select(*cols).orderBy("month_name")


def monthly_decline_status(tx: DataFrame, year: int, critical_pct: float = -10) -> DataFrame:
    """Per month of `year`: revenue, quantity, customers, change over the previous month
    present, change % rounded to 2 places, and a status judged on the unrounded %."""
    per_month = _months_of_year(tx, year, quantity=F.sum("sales_qty"),
                                active_customers=F.count_distinct("customer_code"))
    out = _with_previous(per_month, ["month"])
    raw_pct = percent_change(F.col("revenue"), F.col("previous_revenue"))
    return (out.select(
        "month", "month_name", "revenue", "quantity", "active_customers", "previous_revenue",
        (F.col("revenue") - F.col("previous_revenue")).alias("revenue_change"),
        half_up_percent(F.col("revenue") - F.col("previous_revenue"),
                        F.col("previous_revenue")).alias("change_pct"),
        F.when(raw_pct < critical_pct, "CRITICAL").when(raw_pct < 0, "DECLINE")
        .otherwise("GROWTH").alias("status"))
        .orderBy("month"))
