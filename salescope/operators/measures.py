"""Business measures that work at any grain.

Each measure takes the star (clean sales with the attributes it groups by), the grouping
columns `by`, and an optional row predicate `where` on non-date attributes. Measures that
compare a year with the one before need "year" in `by`; they shift only the year and keep
every other grouping and filter, so a group with sales only in the prior year still appears.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.bands import QTY_BANDS, QTY_DEFAULT, TIER_DEFAULT, TIERS, band_above
from salescope.functions.dates import month_index
from salescope.functions.joins import null_safe_join
from salescope.functions.numeric import ratio_or_zero
from salescope.schemas import MONEY_SUM

YEAR_ZONE = ("year", "zone")
MARKET_ATTRIBUTES = ("market_code", "market_name", "zone")


def _rows(star: DataFrame, where=None) -> DataFrame:
    return star if where is None else star.where(where)


def _positive_customer():
    return F.when(F.col("sales_amount") > 0, F.col("customer_code"))


def measure_revenue(star: DataFrame, by=YEAR_ZONE, where=None) -> DataFrame:
    """Sum of line amounts in their own currencies, unconverted."""
    return _rows(star, where).groupBy(*by).agg(
        F.sum("sales_amount").cast(MONEY_SUM).alias("revenue"))


def measure_sales_qty(star: DataFrame, by=YEAR_ZONE, where=None) -> DataFrame:
    return _rows(star, where).groupBy(*by).agg(F.sum("sales_qty").alias("sales_qty"))


def measure_revenue_inr(star: DataFrame, by=YEAR_ZONE, where=None) -> DataFrame:
    """Sum of rupee amounts; NULL when no row of the group has one."""
    return _rows(star, where).groupBy(*by).agg(
        F.sum("sales_amount_inr").cast(MONEY_SUM).alias("revenue_inr"))


def measure_active_customers(star: DataFrame, by=YEAR_ZONE, where=None) -> DataFrame:
    """Distinct customers having a row with a positive amount."""
    return _rows(star, where).groupBy(*by).agg(
        F.count_distinct(_positive_customer()).alias("active_customers"))


def _year_over_year(star: DataFrame, years: DataFrame, by, where) -> DataFrame:
    """Per reported group: customers_previous_year, customers_current_year and retained.

    The star is read once: it is reduced to one row per (group, customer) with a flag for a
    positive sale, a window over each customer's few years marks presence in the year before,
    and every row then counts towards its own year and, as prior-year activity, the next one.
    A group is reported when it has rows in the year or the year before, for calendar years.
    """
    others = [c for c in by if c != "year"]
    activity = _rows(star, where).groupBy(*by, "customer_code").agg(
        F.max(F.col("sales_amount") > 0).cast("int").alias("_positive"))
    history = Window.partitionBy(*others, "customer_code").orderBy("year")
    activity = activity.withColumn(
        "_kept", F.coalesce(F.lag("year").over(history) == F.col("year") - 1,
                            F.lit(False)).cast("int"))
    this_year = F.struct(F.col("year").alias("year"), F.col("_positive").alias("cur"),
                         F.lit(0).alias("prev"), F.col("_kept").alias("ret"))
    next_year = F.struct((F.col("year") + 1).cast("int").alias("year"), F.lit(0).alias("cur"),
                         F.col("_positive").alias("prev"), F.lit(0).alias("ret"))
    contributions = activity.select(*others, F.explode(F.array(this_year, next_year)).alias("c"))
    return (contributions.groupBy(F.col("c.year").alias("year"), *others)
            .agg(F.sum("c.prev").cast("bigint").alias("customers_previous_year"),
                 F.sum("c.cur").cast("bigint").alias("customers_current_year"),
                 F.sum("c.ret").cast("bigint").alias("retained"))
            .join(F.broadcast(years.select("year")), "year")
            .select(*by, "customers_previous_year", "customers_current_year", "retained"))


def measure_customers_previous_year(star: DataFrame, years: DataFrame, by=YEAR_ZONE,
                                    where=None) -> DataFrame:
    """Active customers of the same group one year earlier; 0 when none. `years` lists the
    calendar years to report."""
    return _year_over_year(star, years, by, where).select(*by, "customers_previous_year")


def measure_customers_current_year(star: DataFrame, years: DataFrame, by=YEAR_ZONE,
                                   where=None) -> DataFrame:
    """Active customers of the group's own year, over the previous-year measure's groups."""
    return _year_over_year(star, years, by, where).select(*by, "customers_current_year")


def _churned():
    return (F.col("customers_previous_year") - F.col("retained")).cast("bigint")


def measure_churned_customers(star: DataFrame, years: DataFrame, by=YEAR_ZONE,
                              where=None) -> DataFrame:
    """Previous-year customers minus those retained, where retained means any row, whatever
    the amount, in both the year and the year before within the group."""
    return _year_over_year(star, years, by, where).select(
        *by, _churned().alias("churned_customers"))


def measure_churn_rate(star: DataFrame, years: DataFrame, by=YEAR_ZONE,
                       where=None) -> DataFrame:
    """Churned customers / previous-year customers as a fraction; 0 when there were none."""
    return _year_over_year(star, years, by, where).select(
        *by, ratio_or_zero(_churned(), F.col("customers_previous_year")).alias("churn_rate"))


def measure_customer_tier(star: DataFrame, by=("customer_code",), where=None,
                          tiers=TIERS) -> DataFrame:
    """Rupee revenue per group banded into tiers (strict bounds; NULL revenue is the default)."""
    return (measure_revenue_inr(star, by, where)
            .withColumn("customer_tier", band_above(F.col("revenue_inr"), tiers, TIER_DEFAULT)))


def measure_customer_ltv(star: DataFrame, by=("customer_code",), where=None) -> DataFrame:
    """Rupee revenue per month of tenure, where tenure counts the month boundaries between
    the first and last sale plus one; 0 when there is no rupee revenue."""
    per = _rows(star, where).groupBy(*by).agg(
        F.min(month_index(F.col("order_date"))).alias("_first"),
        F.max(month_index(F.col("order_date"))).alias("_last"),
        F.sum("sales_amount_inr").alias("_inr"))
    tenure = (F.col("_last") - F.col("_first") + 1).cast("int")
    return per.select(*by, tenure.alias("tenure_months"),
                      ratio_or_zero(F.col("_inr"), tenure).alias("customer_ltv"))


def measure_market_share(star: DataFrame, by=("year", "market_code"), where=None,
                         market_where=None) -> DataFrame:
    """Rupee revenue of the group over that of the same group with every market grouping and
    market filter removed, as a fraction; 0 when the denominator is 0 or NULL. Unknown
    markets count. `market_where` filters markets for the numerator only."""
    rows = _rows(star, where)
    outer = [c for c in by if c not in MARKET_ATTRIBUTES]
    if market_where is None:
        # One aggregate per group; the market-free total is a window over that small table.
        parts = measure_revenue_inr(rows, by).withColumnRenamed("revenue_inr", "_part")
        whole = F.sum("_part").over(Window.partitionBy(*outer))
        return parts.select(*by, ratio_or_zero(F.col("_part"), whole).alias("market_share"))
    numerator = measure_revenue_inr(_rows(rows, market_where), by) \
        .withColumnRenamed("revenue_inr", "_part")
    denominator = measure_revenue_inr(rows, outer).withColumnRenamed("revenue_inr", "_whole")
    joined = (null_safe_join(numerator, denominator, outer) if outer
              else numerator.crossJoin(F.broadcast(denominator)))
    return joined.select(*by, ratio_or_zero(F.col("_part"), F.col("_whole"))
                         .alias("market_share"))


def measure_market_status(star: DataFrame, markets: DataFrame, where=None,
                          bands=QTY_BANDS) -> DataFrame:
    """Every market of the master banded by units sold; markets without sales show NO SALES."""
    sold = _rows(star, where).groupBy("market_code").agg(F.sum("sales_qty").alias("sales_qty"))
    return (markets.select("market_code", "market_name", "zone")
            .join(sold, "market_code", "left")
            .withColumn("market_status", band_above(F.col("sales_qty"), bands, QTY_DEFAULT)))
