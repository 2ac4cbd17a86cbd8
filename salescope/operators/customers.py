"""Customer analyses: activity windows, profiles, Pareto ranking, churn and cohorts.

Sales are aggregated per customer before customer names are attached, so the one national
account that holds a large share of all rows is collapsed map-side instead of skewing a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.bands import (RECENCY_BANDS, RECENCY_DEFAULT, TIER_DEFAULT, TIERS,
                                       band_above, band_at_most)
from salescope.functions.dates import as_date, in_year, in_years, month_name
from salescope.functions.numeric import half_up_percent, mean
from salescope.functions.ranking import rank_descending
from salescope.schemas import MONEY_SUM



def _zero_money():
    return F.lit(0).cast(MONEY_SUM)


def _as_of(as_of):
    """The reference date: a given date, else today."""
    return F.current_date() if as_of is None else F.lit(as_date(as_of))


def _names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_code", "customer_name")


def active_customers_in_year(tx: DataFrame, year: int) -> DataFrame:
    """One labelled row for `year`: distinct customers, revenue, quantity, mean line value."""
    return tx.where(in_year(F.col("order_date"), year)).agg(
        F.lit(f"Active Customers {year}").alias("metric"),
        F.count_distinct("customer_code").alias("active_customers"),
        F.sum("sales_amount").alias("revenue"),
        F.sum("sales_qty").alias("quantity"),
        mean("sales_amount").alias("avg_transaction_value"))


def active_customers_since(tx: DataFrame, days: int, as_of=None) -> DataFrame:
    """One labelled row: distinct customers and revenue dated on or after as_of - days. There
    is no upper bound, so rows after as_of count too."""
    since = F.date_sub(_as_of(as_of), days)
    return tx.where(F.col("order_date") >= since).agg(
        F.lit(f"Active Customers - Last {days} Days").alias("metric"),
        F.count_distinct("customer_code").alias("active_customers"),
        F.sum("sales_amount").alias("revenue"))


def active_customers_30d(tx: DataFrame, as_of=None) -> DataFrame:
    return active_customers_since(tx, 30, as_of)


def active_customers_90d(tx: DataFrame, as_of=None) -> DataFrame:
    return active_customers_since(tx, 90, as_of)


def monthly_active_customers(tx: DataFrame, year: int) -> DataFrame:
    """Per month of `year` with rows: distinct customers, revenue, quantity, mean line value."""
    return (tx.where(in_year(F.col("order_date"), year))
            .groupBy(F.month("order_date").cast("int").alias("month"))
            .agg(F.count_distinct("customer_code").alias("active_customers"),
                 F.sum("sales_amount").alias("revenue"),
                 F.sum("sales_qty").alias("quantity"),
                 mean("sales_amount").alias("avg_transaction_value"))
            .select("month", month_name(F.make_date(F.lit(year), "month", F.lit(1)))
                    .alias("month_name"), "active_customers", "revenue", "quantity",
                    "avg_transaction_value")
            .orderBy("month"))


def customer_profiles(tx: DataFrame, customers: DataFrame, as_of=None, recency=RECENCY_BANDS,
                      tiers=TIERS) -> DataFrame:
    """Per known customer with sales: dated rows, distinct years, quantity, lifetime revenue,
    first and last purchase, days since the last, recency band and revenue tier."""
    # Two steps: (customer, year) collapses rows map-side, then years are counted exactly.
    per_year = (tx.where(F.col("customer_code").isNotNull())
                .groupBy("customer_code", F.year("order_date").alias("y"))
                .agg(F.count("order_date").alias("dated"), F.sum("sales_qty").alias("qty"),
                     F.sum("sales_amount").alias("revenue"),
                     F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    per_customer = per_year.groupBy("customer_code").agg(
        F.sum("dated").alias("total_transactions"),
        F.count("y").alias("active_years"),
        F.sum("qty").alias("total_quantity"),
        F.sum("revenue").cast(MONEY_SUM).alias("lifetime_revenue"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"))
    days = F.datediff(_as_of(as_of), F.col("last_purchase")).cast("int")
    return (per_customer.join(_names(customers), "customer_code")
            .select("customer_code", "customer_name", "total_transactions", "active_years",
                    "total_quantity", "lifetime_revenue", "first_purchase", "last_purchase",
                    days.alias("days_since_last"))
            .withColumn("recency_status",
                        band_at_most(F.col("days_since_last"), recency, RECENCY_DEFAULT))
            .withColumn("revenue_tier",
                        band_above(F.col("lifetime_revenue"), tiers, TIER_DEFAULT)))


PARETO_SEGMENTS = ("Top 20% Customers", "Middle 30% Customers", "Bottom 50% Customers")


def customer_pareto(tx: DataFrame, customers: DataFrame, year: int,
                    rank_cutoffs=None) -> DataFrame:
    """Known customers of `year` ranked by revenue (ties by code): share and cumulative share
    of the year's total over those customers, rounded after accumulating, and a segment.
    Segments end at ranks ceil(N/5) and ceil(N/2) unless `rank_cutoffs` gives two ranks."""
    per_customer = (tx.where(in_year(F.col("order_date"), year))
                    .groupBy("customer_code").agg(F.sum("sales_amount").alias("revenue")))
    matched = per_customer.join(_names(customers), "customer_code")
    out = rank_descending(matched, "revenue", "customer_code", row_number="rank_no",
                          running_sum="_cumulative", total_rows="_n", total_sum="_total")
    if rank_cutoffs is None:
        top, middle = F.ceil(F.col("_n") / 5), F.ceil(F.col("_n") / 2)
    else:
        top, middle = F.lit(rank_cutoffs[0]), F.lit(rank_cutoffs[1])
    segment = (F.when(F.col("rank_no") <= top, PARETO_SEGMENTS[0])
               .when(F.col("rank_no") <= middle, PARETO_SEGMENTS[1])
               .otherwise(PARETO_SEGMENTS[2]))
    return out.select(
        "customer_code", "customer_name", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        half_up_percent(F.col("revenue"), F.col("_total")).alias("share_pct"),
        half_up_percent(F.col("_cumulative"), F.col("_total")).alias("cumulative_share_pct"),
        "rank_no", segment.alias("customer_segment"))


def _years_per_customer(tx: DataFrame, drop_null_customer: bool) -> DataFrame:
    dated = tx.where(F.col("order_date").isNotNull())
    if drop_null_customer:
        dated = dated.where(F.col("customer_code").isNotNull())
    # A customer's set of years is bounded by the date span, never by its number of rows.
    return dated.groupBy("customer_code").agg(
        F.collect_set(F.year("order_date").cast("int")).alias("years"))


def yearly_churn(tx: DataFrame) -> DataFrame:
    """Per consecutive year pair Y-(Y+1) from the first to the last year present: customers
    active in Y, in Y+1, lost (in Y but not Y+1) and the loss as a rounded % of Y. A NULL
    customer counts as one customer."""
    years = _years_per_customer(tx, drop_null_customer=False)
    per_year = (years.select(F.explode("years").alias("year"), "years")
                .groupBy("year").agg(
                    F.count(F.lit(1)).alias("customers"),
                    F.count(F.when(~F.array_contains("years", F.col("year") + 1), 1))
                    .alias("lost")))
    span = per_year.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    # Only spans of two or more years have pairs (a descending sequence would invent some).
    pairs = (span.where(F.col("hi") > F.col("lo"))
             .select(F.explode(F.sequence("lo", F.col("hi") - 1)).alias("year")))
    this = per_year.select("year", "customers", "lost")
    following = per_year.select((F.col("year") - 1).alias("year"),
                                F.col("customers").alias("customers_next"))
    out = (pairs.join(this, "year", "left").join(following, "year", "left")
           .select("year",
                   F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers_year"),
                   F.coalesce("customers_next", F.lit(0)).cast("bigint").alias("customers_next"),
                   F.coalesce("lost", F.lit(0)).cast("bigint").alias("churned")))
    return (out.select(F.concat_ws("-", F.col("year").cast("string"),
                                   (F.col("year") + 1).cast("string")).alias("period"),
                       "customers_year", "customers_next", "churned",
                       half_up_percent(F.col("churned"), F.col("customers_year"))
                       .alias("churn_pct"), "year")
            .orderBy("year").drop("year"))


def cohort_retention(tx: DataFrame, horizon: int = 3) -> DataFrame:
    """Per first-purchase year: cohort size and the customers active 1..horizon years later
    (continuity not required; NULL rather than 0 when none), with rounded retention %."""
    years = _years_per_customer(tx, drop_null_customer=True)
    with_cohort = years.select(F.array_min("years").alias("cohort_year"), "years")
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    for k in range(1, horizon + 1):
        active = F.count(F.when(F.array_contains("years", F.col("cohort_year") + k), 1))
        aggs.append(F.when(active > 0, active).alias(f"active_{k}"))
    out = with_cohort.groupBy("cohort_year").agg(*aggs)
    pct = [half_up_percent(F.col(f"active_{k}"), F.col("cohort_size"))
           .alias(f"retention_{k}_pct") for k in range(1, horizon + 1)]
    return out.select("cohort_year", "cohort_size",
                      *[f"active_{k}" for k in range(1, horizon + 1)], *pct).orderBy("cohort_year")


def _two_year_activity(tx: DataFrame, year: int) -> DataFrame:
    prior, current = in_year(F.col("order_date"), year - 1), in_year(F.col("order_date"), year)
    return (tx.where(F.col("customer_code").isNotNull())
            .groupBy("customer_code").agg(
                F.max("order_date").alias("last_purchase"),
                F.count("order_date").alias("_dated"),
                F.count(F.when(prior, 1)).alias("_prior_rows"),
                F.count(F.when(current, 1)).alias("_current_rows"),
                F.coalesce(F.sum(F.when(prior, F.col("sales_amount"))), _zero_money())
                .cast(MONEY_SUM).alias("revenue_prior"),
                F.coalesce(F.sum(F.when(current, F.col("sales_amount"))), _zero_money())
                .cast(MONEY_SUM).alias("revenue_current"),
                F.sum("sales_amount").cast(MONEY_SUM).alias("lifetime_revenue")))


def _churn_status(year: int):
    prior, current = F.col("_prior_rows") > 0, F.col("_current_rows") > 0
    return (F.when(prior & ~current, f"Churned in {year}")
            .when(~prior & current, "Reactivated")
            .when(prior & current, "Retained")
            .otherwise("Other"))


def customer_churn_status(tx: DataFrame, customers: DataFrame, year: int,
                          as_of=None) -> DataFrame:
    """Every known customer with a dated row, classified by activity in year - 1 and year."""
    activity = _two_year_activity(tx, year).where(F.col("_dated") > 0)
    return (activity.join(_names(customers), "customer_code")
            .select("customer_code", "customer_name", "revenue_prior", "revenue_current",
                    "last_purchase",
                    F.datediff(_as_of(as_of), F.col("last_purchase")).cast("int")
                    .alias("days_since_last"),
                    _churn_status(year).alias("churn_status")))


def churned_customer_list(tx: DataFrame, customers: DataFrame, year: int, as_of=None,
                          churned_only: bool = True) -> DataFrame:
    """Known customers active in year - 1 but not in year, with the revenue lost. With
    churned_only=False every known customer is listed with its status."""
    activity = _two_year_activity(tx, year)
    if churned_only:
        activity = activity.where((F.col("_prior_rows") > 0) & (F.col("_current_rows") == 0))
    return (activity.join(_names(customers), "customer_code")
            .select("customer_code", "customer_name", "last_purchase",
                    F.datediff(_as_of(as_of), F.col("last_purchase")).cast("int")
                    .alias("days_since_last"),
                    "revenue_prior", "revenue_current", "lifetime_revenue",
                    (F.col("revenue_prior") - F.col("revenue_current")).alias("revenue_lost"),
                    _churn_status(year).alias("churn_status")))


def top_declining_customers(tx: DataFrame, customers: DataFrame, year: int,
                            n: int = 10) -> DataFrame:
    """The n known customers with revenue in year - 1 whose revenue changed least (most
    negative) in `year`, ties by code. Growers fill the list when fewer than n declined."""
    prior, current = in_year(F.col("order_date"), year - 1), in_year(F.col("order_date"), year)
    per_customer = (tx.where(in_years(F.col("order_date"), year - 1, year))
                    .groupBy("customer_code").agg(
                        F.sum(F.when(prior, F.col("sales_amount"))).alias("revenue_prior"),
                        F.coalesce(F.sum(F.when(current, F.col("sales_amount"))), _zero_money())
                        .cast(MONEY_SUM).alias("revenue_current"))
                    .where(F.col("revenue_prior") > 0))
    change = F.col("revenue_current") - F.col("revenue_prior")
    top = (per_customer.join(_names(customers), "customer_code")
           .withColumn("revenue_change", change)
           .orderBy(F.col("revenue_change").asc(), F.col("customer_code").asc())
           .limit(n))
    # At most n rows remain, so a global window here is trivially small.
    order = Window.orderBy(F.col("revenue_change").asc(), F.col("customer_code").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank_no"), "customer_code",
        "customer_name", F.col("revenue_prior").cast(MONEY_SUM).alias("revenue_prior"),
        "revenue_current", "revenue_change",
        half_up_percent(F.col("revenue_change"), F.col("revenue_prior")).alias("change_pct"))


def customer_concentration(star: DataFrame, top: int = 5) -> DataFrame:
    """Per year of the clean star: customers with rupee revenue, total rupee revenue, the share
    of the largest customer and of the `top` largest (ties by code), and the Herfindahl index
    (sum of squared percentage shares, 0 to 10,000). The top-n filter is a per-year window
    limit, which Spark applies map-side before the shuffle."""
    per_customer = (star.groupBy("year", "customer_code")
                    .agg(F.sum("sales_amount_inr").alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    totals = per_customer.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue_inr"),
        F.sum(F.pow(F.col("revenue").cast("double"), 2)).alias("_squares"))
    order = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("customer_code"))
    leaders = (per_customer.withColumn("_rn", F.row_number().over(order))
               .where(F.col("_rn") <= top)
               .groupBy("year")
               .agg(F.sum(F.when(F.col("_rn") == 1, F.col("revenue"))).alias("_top1"),
                    F.sum("revenue").alias("_top_n")))
    whole = F.col("revenue_inr").cast("double")
    return (totals.join(leaders, "year")
            .select("year", "customers", "revenue_inr",
                    half_up_percent(F.col("_top1"), F.col("revenue_inr")).alias("top1_share_pct"),
                    half_up_percent(F.col("_top_n"), F.col("revenue_inr"))
                    .alias(f"top{top}_share_pct"),
                    F.when(whole != 0, F.col("_squares") / (whole * whole) * 10000.0).alias("hhi"))
            .orderBy("year"))
