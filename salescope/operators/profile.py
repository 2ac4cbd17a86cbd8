"""Profiling and data-quality reports over the raw fact, taken as given (no cleaning)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.cleaning import is_blank, space_trimmed
from salescope.functions.numeric import mean, ratio
from salescope.schemas import BUSINESS_KEY, MONEY_SUM


def dataset_overview(tx: DataFrame) -> DataFrame:
    """Six (metric, value) rows: row count, distinct customers, products and markets, and the
    first and last order date. Values are text so that counts and dates share a column."""
    one = tx.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_code").alias("customers"),
        F.count_distinct("product_code").alias("products"),
        F.count_distinct("market_code").alias("markets"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"))
    return one.selectExpr(
        "stack(6, 'Total Transactions', cast(rows as string),"
        " 'Total Customers', cast(customers as string),"
        " 'Total Products', cast(products as string),"
        " 'Total Markets', cast(markets as string),"
        " 'Date Range - Min', date_format(first_day, 'yyyy-MM-dd'),"
        " 'Date Range - Max', date_format(last_day, 'yyyy-MM-dd')) as (metric, value)")


def yearly_snapshot(tx: DataFrame) -> DataFrame:
    """Per order year (NULL dates form their own row): volume, reach, quantity, revenue, mean
    line value and unit price as revenue / quantity."""
    per_year = tx.groupBy(F.year("order_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("customer_code").alias("unique_customers"),
        F.count_distinct("product_code").alias("unique_products"),
        F.count_distinct("market_code").alias("unique_markets"),
        F.sum("sales_qty").alias("total_quantity"),
        F.sum("sales_amount").alias("total_revenue"),
        mean("sales_amount").alias("avg_transaction_value"))
    return per_year.withColumn(
        "avg_unit_price", ratio(F.col("total_revenue"), F.col("total_quantity"))).orderBy("year")


def currency_distribution(tx: DataFrame) -> DataFrame:
    """Rows and amounts per currency with only spaces trimmed, so other spelling noise shows."""
    return (tx.groupBy(space_trimmed(F.col("currency")).alias("currency_clean")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("sales_amount").alias("total_amount"),
        mean("sales_amount").alias("avg_amount"),
        F.min("sales_amount").alias("min_amount"),
        F.max("sales_amount").alias("max_amount"))
        .orderBy(F.desc("transaction_count"), "currency_clean"))


def duplicate_groups(tx: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Each business key held by more than one row, with its number of rows."""
    return (tx.groupBy(*key).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def data_quality_counts(tx: DataFrame) -> DataFrame:
    """One row counting rows with a blank code or currency, or a non-positive quantity or
    amount. Over no rows every count is NULL, as a SQL sum over nothing is."""
    def flagged(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return tx.agg(
        flagged(is_blank(F.col("customer_code"))).alias("missing_customer"),
        flagged(is_blank(F.col("product_code"))).alias("missing_product"),
        flagged(is_blank(F.col("market_code"))).alias("missing_market"),
        flagged(F.col("sales_qty") <= 0).alias("zero_negative_qty"),
        flagged(F.col("sales_amount") <= 0).alias("zero_negative_amount"),
        flagged(is_blank(F.col("currency"))).alias("missing_currency"))


def reference_integrity_report(tx: DataFrame, customers: DataFrame, products: DataFrame,
                               markets: DataFrame) -> DataFrame:
    """Per dimension: rows with a blank code, rows and distinct codes unknown to the master,
    and the unconverted revenue of unknown rows. Sales are aggregated per code before the
    master lookup, so a hot code never skews the join."""
    def audit(name, code, master):
        per_code = tx.groupBy(code).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("sales_amount").alias("revenue"))
        known = master.select(code).withColumn("_known", F.lit(True))
        looked_up = per_code.join(known, code, "left")
        blank = is_blank(F.col(code))
        unknown = ~blank & F.col("_known").isNull()
        return looked_up.agg(
            F.lit(name).alias("dimension"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint")
            .alias("blank_rows"),
            F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint")
            .alias("unknown_rows"),
            F.count(F.when(unknown, 1)).cast("bigint").alias("unknown_codes"),
            F.sum(F.when(unknown, F.col("revenue"))).cast(MONEY_SUM).alias("unknown_revenue"))
    return (audit("customer", "customer_code", customers)
            .unionByName(audit("product", "product_code", products))
            .unionByName(audit("market", "market_code", markets)))


def load_lag_report(tx: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per load day: rows loaded, dated rows, rows loaded more than `late_after_days` after
    their order date, the largest lag in days and the number of export files."""
    load_date = F.to_date("loaded_at")
    lag = F.datediff(F.col("load_date"), F.col("order_date"))
    return (tx.select(load_date.alias("load_date"), "order_date", "source_file")
            .groupBy("load_date").agg(
                F.count(F.lit(1)).alias("rows_loaded"),
                F.count("order_date").alias("dated_rows"),
                F.count(F.when(lag > late_after_days, 1)).alias("late_rows"),
                F.max(lag).cast("int").alias("max_lag_days"),
                F.count_distinct("source_file").alias("files"))
            .orderBy("load_date"))
