"""Any selected range of days against the same days one year earlier.

Both periods are read from one scan of the sales, filtered to the two date ranges, and told apart by a
flag. Distinct customers are counted from one row per group and customer, so a customer with many sales
is collapsed before anything is exchanged.
"""

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import as_date
from salescope.functions.numeric import percent_change, ratio, ratio_or_zero
from salescope.schemas import MONEY_DIFF, MONEY_SUM


def year_before(first, last) -> tuple[dt.date, dt.date]:
    """The same days one year earlier. A range that starts on 29 February starts on the 28th there;
    one that ends on February's last day ends on its last day there, whichever that is."""
    first, last = as_date(first), as_date(last)
    if first > last:
        raise ValueError(f"the range of days ends before it starts: {first} to {last}")
    start = first.replace(year=first.year - 1, day=28 if (first.month, first.day) == (2, 29) else first.day)
    end_day = last.day
    if last.month == 2 and last.day == calendar.monthrange(last.year, 2)[1]:
        end_day = calendar.monthrange(last.year - 1, 2)[1]
    return start, last.replace(year=last.year - 1, day=end_day)


def in_days(day: Column, first: dt.date, last: dt.date) -> Column:
    return (day >= F.lit(first)) & (day <= F.lit(last))


def both_periods(sales: DataFrame, first, last) -> DataFrame:
    """The sales of the selected days and of the same days one year earlier, each with the flags
    `is_current` and `is_prior`. In a range longer than a year, a sale can belong to both periods."""
    first, last = as_date(first), as_date(last)
    prior_first, prior_last = year_before(first, last)
    day = F.col("order_date")
    return (sales.where(in_days(day, first, last) | in_days(day, prior_first, prior_last))
            .withColumn("is_current", in_days(day, first, last))
            .withColumn("is_prior", in_days(day, prior_first, prior_last)))


def customer_periods(star: DataFrame, first, last, by=("zone",)) -> DataFrame:
    """One row per group and customer active in either period, with revenue and units of both and
    whether the customer bought in each."""
    rows = both_periods(star, first, last)
    now, before = F.col("is_current"), F.col("is_prior")

    def total(flag, column):
        return F.sum(F.when(flag, F.col(column)))

    return rows.groupBy(*by, "customer_code").agg(
        total(now, "sales_amount_inr").alias("revenue_inr"), total(before, "sales_amount_inr").alias("revenue_inr_prior"),
        total(now, "sales_qty").alias("sales_qty"), total(before, "sales_qty").alias("sales_qty_prior"),
        F.max(now).alias("is_current"), F.max(before).alias("is_prior"))


def _summary(customers: DataFrame, by) -> DataFrame:
    """The reported figures of each group from one row per customer."""
    now, before = F.col("is_current"), F.col("is_prior")

    def total(column, kind):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    sums = customers.groupBy(*by).agg(
        total("revenue_inr", MONEY_SUM), total("revenue_inr_prior", MONEY_SUM),
        total("sales_qty", "bigint"), total("sales_qty_prior", "bigint"),
        F.count(F.when(now, F.col("customer_code"))).alias("active_customers"),
        F.count(F.when(before, F.col("customer_code"))).alias("active_customers_prior"),
        F.count(F.when(before & ~now, F.col("customer_code"))).alias("churned_customers"))
    return sums.select(
        *by, "revenue_inr", "revenue_inr_prior",
        percent_change(F.col("revenue_inr").cast(MONEY_DIFF), F.col("revenue_inr_prior")).alias("revenue_growth_pct"),
        "sales_qty", "sales_qty_prior", "active_customers", "active_customers_prior", "churned_customers",
        ratio_or_zero(F.col("churned_customers"), F.col("active_customers_prior")).alias("churn_rate"))


def period_vs_last_year(star: DataFrame, first, last, by=("zone",)) -> DataFrame:
    """Revenue, units, active customers and churn of the days first..last (both included) against the
    same days one year earlier: one row per group with sales in either period (`is_total` false; NULL is
    a group of its own), and one over everything (`is_total` true, groups NULL).

    A customer churned who bought in the earlier period and not in the selected one, within the group or,
    in the total, anywhere.
    """
    customers = customer_periods(star, first, last, by)
    anywhere = customers.groupBy("customer_code").agg(
        *[F.sum(c).alias(c) for c in ("revenue_inr", "revenue_inr_prior", "sales_qty", "sales_qty_prior")],
        F.max("is_current").alias("is_current"), F.max("is_prior").alias("is_prior"))
    groups = _summary(customers, by).withColumn("is_total", F.lit(False))
    total = _summary(anywhere, ()).select(
        *[F.lit(None).cast(star.schema[name].dataType).alias(name) for name in by], "*", F.lit(True).alias("is_total"))
    figures = [name for name in groups.columns if name not in (*by, "is_total")]
    return groups.unionByName(total).select(*by, "is_total", *figures)


def revenue_change_drivers(clean: DataFrame, first, last) -> DataFrame:
    """Why each market's rupee revenue changed against the same days one year earlier, in five parts
    that add up to the change: customers lost and won, and for customers who bought in both periods the
    products that they dropped or took up, the quantities and the prices of those that they kept.

    A customer is judged by the sales in that market alone. Quantities are valued at the earlier price,
    prices at the later quantity. Sales without a rupee amount are left out.
    """
    rows = both_periods(clean.where(F.col("sales_amount_inr").isNotNull()), first, last)

    def total(flag, column, kind):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col(column))), F.lit(0)).cast(kind)

    products = rows.groupBy("market_code", "customer_code", "product_code").agg(
        total("is_prior", "sales_amount_inr", MONEY_SUM).alias("r0"), total("is_current", "sales_amount_inr", MONEY_SUM).alias("r1"),
        total("is_prior", "sales_qty", "bigint").alias("q0"), total("is_current", "sales_qty", "bigint").alias("q1"),
        F.max("is_prior").alias("had"), F.max("is_current").alias("has"))
    kept = F.col("had") & F.col("has")
    old_price = ratio(F.col("r0"), F.col("q0"))
    # (p1 - p0) * q1 is the later revenue less what the later quantity would have cost before.
    revalued = old_price * F.col("q1")
    customers = products.groupBy("market_code", "customer_code").agg(
        F.sum("r0").alias("r0"), F.sum("r1").alias("r1"), F.max("had").alias("had"), F.max("has").alias("has"),
        F.sum(F.when(~kept, F.col("r1") - F.col("r0"))).alias("range"),
        F.sum(F.when(kept, revalued - F.col("r0").cast("double"))).alias("quantity"),
        F.sum(F.when(kept, F.col("r1").cast("double") - revalued)).alias("price"))
    stayed = F.col("had") & F.col("has")

    def part(condition, value, kind):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(kind)

    return customers.groupBy("market_code").agg(
        F.sum("r0").cast(MONEY_SUM).alias("revenue_prior"), F.sum("r1").cast(MONEY_SUM).alias("revenue_current"),
        F.sum(F.col("r1") - F.col("r0")).cast(MONEY_DIFF).alias("revenue_change"),
        part(~F.col("has"), -F.col("r0"), MONEY_SUM).alias("lost_customers"),
        part(~F.col("had"), F.col("r1"), MONEY_SUM).alias("new_customers"),
        part(stayed, F.col("range"), MONEY_DIFF).alias("range_change"),
        part(stayed, F.col("quantity"), "double").alias("quantity_effect"),
        part(stayed, F.col("price"), "double").alias("price_effect"))
