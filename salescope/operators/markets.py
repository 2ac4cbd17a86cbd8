"""Market analyses: performance ranking, revenue share within zones, underperformers and
expansion candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import in_year
from salescope.functions.numeric import half_up_percent, mean, percent_change, ratio
from salescope.schemas import MONEY_SUM


def market_performance(tx: DataFrame, markets: DataFrame) -> DataFrame:
    """Per market code in the fact (NULL, empty and unknown codes included): reach, volume,
    revenue, mean line value, revenue / quantity, and ranks by revenue and by quantity."""
    per_market = tx.groupBy("market_code").agg(
        F.count_distinct("customer_code").alias("unique_customers"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("sales_qty").alias("total_quantity"),
        F.sum("sales_amount").cast(MONEY_SUM).alias("total_revenue"),
        mean("sales_amount").alias("avg_transaction_value"))
    labelled = per_market.join(markets.select("market_code", "market_name", "zone"),
                               "market_code", "left")

    def rank(value):
        # One row per market, however many sales there are: a window over all of them is small.
        return F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())).cast("int")

    return labelled.select(
        "market_code", "market_name", "zone", "unique_customers", "transaction_count",
        "total_quantity", "total_revenue", "avg_transaction_value",
        ratio(F.col("total_revenue"), F.col("total_quantity")).alias("avg_unit_price"),
        rank("total_revenue").alias("revenue_rank"), rank("total_quantity").alias("quantity_rank"))


def _known_market_sales(tx: DataFrame, markets: DataFrame, year: int) -> DataFrame:
    return tx.where(in_year(F.col("order_date"), year)).join(
        markets.select("market_code", "market_name", "zone"), "market_code")


def market_share(tx: DataFrame, markets: DataFrame, year: int) -> DataFrame:
    """Per (zone, market name) in `year`: revenue, its % of all known markets' revenue, and the
    % accumulated within the zone over markets with at least this revenue (ties included)."""
    per_market = (_known_market_sales(tx, markets, year)
                  .groupBy("zone", "market_name").agg(F.sum("sales_amount").alias("revenue")))
    total = per_market.agg(F.sum("revenue").alias("_total"))
    # One row per market: a window within each zone stays small.
    in_zone = Window.partitionBy("zone").orderBy(F.col("revenue").desc())
    return (per_market.crossJoin(F.broadcast(total))
            .withColumn("_zone_cumulative", F.sum("revenue").over(in_zone))
            .select("zone", "market_name", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
                    half_up_percent(F.col("revenue"), F.col("_total")).alias("share_pct"),
                    half_up_percent(F.col("_zone_cumulative"), F.col("_total"))
                    .alias("cumulative_zone_share_pct"))
            .orderBy(F.desc("revenue"), "zone", "market_name"))


def underperforming_markets(tx: DataFrame, markets: DataFrame, year: int,
                            min_qty: int = 5000) -> DataFrame:
    """Known (market name, zone) groups whose units sold in `year` are below `min_qty`."""
    per_market = (_known_market_sales(tx, markets, year)
                  .groupBy("market_name", "zone").agg(
                      F.sum("sales_qty").alias("quantity"),
                      F.sum("sales_amount").cast(MONEY_SUM).alias("revenue"),
                      F.count_distinct("customer_code").alias("unique_customers"),
                      F.count(F.lit(1)).alias("transaction_count"),
                      F.max("order_date").alias("last_sale")))
    return (per_market.where(F.col("quantity") < min_qty)
            .withColumn("status", F.lit("URGENT ATTENTION"))
            .orderBy("quantity", "market_name"))


def market_expansion_candidates(star: DataFrame) -> DataFrame:
    """Per year and known market with clean sales that year: rupee revenue, active customers
    (a positive sale), the previous year's active customers, revenue per active customer and
    customer growth %, each beside the median over the markets of its zone that year. A market
    is a candidate when both figures exceed their zone medians; a market without customers the
    year before has no growth figure and is not a candidate.

    The star is reduced to one row per (year, market, customer) first, so a customer holding a
    large share of all rows is collapsed map-side. Each market-year row then counts towards its
    own year and, as the previous year, towards the next one, so the star is read once.
    """
    market = ("zone", "market_code", "market_name")
    activity = (star.where(F.col("market_name").isNotNull())
                .groupBy("year", *market, "customer_code")
                .agg(F.sum("sales_amount_inr").alias("_inr"),
                     F.max(F.col("sales_amount") > 0).alias("_positive")))
    per_market = activity.groupBy("year", *market).agg(
        F.sum("_inr").alias("_inr"),
        F.count(F.when(F.col("_positive"), 1)).alias("_active"))
    this_year = F.struct(F.col("year").alias("year"), F.col("_inr").alias("inr"),
                         F.col("_active").alias("cur"), F.lit(0).cast("bigint").alias("prev"),
                         F.lit(True).alias("sold"))
    next_year = F.struct((F.col("year") + 1).alias("year"), F.lit(None).alias("inr"),
                         F.lit(0).cast("bigint").alias("cur"), F.col("_active").alias("prev"),
                         F.lit(False).alias("sold"))
    figures = (per_market.select(*market, F.explode(F.array(this_year, next_year)).alias("c"))
               .groupBy(F.col("c.year").alias("year"), *market)
               .agg(F.sum("c.inr").cast(MONEY_SUM).alias("revenue_inr"),
                    F.sum("c.cur").alias("active_customers"),
                    F.sum("c.prev").alias("customers_previous_year"),
                    F.max("c.sold").alias("_sold"))
               .where(F.col("_sold"))
               .withColumn("revenue_per_customer",
                           ratio(F.col("revenue_inr"), F.col("active_customers")))
               .withColumn("customer_growth_pct",
                           percent_change(F.col("active_customers"),
                                          F.col("customers_previous_year"))))
    # One row per market: the zone's window holds a handful of rows.
    zone_year = Window.partitionBy("year", "zone")
    above = (lambda c, m: F.coalesce(F.col(c) > F.col(m), F.lit(False)))
    return (figures
            .withColumn("zone_median_revenue_per_customer",
                        F.median("revenue_per_customer").over(zone_year))
            .withColumn("zone_median_customer_growth_pct",
                        F.median("customer_growth_pct").over(zone_year))
            .withColumn("is_candidate",
                        above("revenue_per_customer", "zone_median_revenue_per_customer")
                        & above("customer_growth_pct", "zone_median_customer_growth_pct"))
            .select("year", *market, "revenue_inr", "active_customers",
                    "customers_previous_year", "revenue_per_customer", "customer_growth_pct",
                    "zone_median_revenue_per_customer", "zone_median_customer_growth_pct",
                    "is_candidate")
            .orderBy("year", "zone", "market_code"))
