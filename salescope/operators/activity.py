"""When activity fades: recently active customers day by day, and the month a decline began."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import as_date, in_years
from salescope.schemas import MONEY_SUM

# A decline needs this many months on either side.
LEAST_MONTHS = 3


def _activity_changes(days: DataFrame, window: int) -> DataFrame:
    """day and change: customers that become active, and those that cease to be, on a day. A customer
    is active on the day of a sale and the `window` days after it; sales within that time prolong one
    spell of activity and change nothing."""
    history = Window.partitionBy("customer_code").orderBy("order_date")
    days = days.select(F.col("order_date").alias("day"), F.lag("order_date").over(history).alias("before"),
                       F.lead("order_date").over(history).alias("after"))
    day, before, after = F.col("day"), F.col("before"), F.col("after")
    begins = F.when(before.isNull() | (F.date_diff(day, before) > window), F.struct(day.alias("day"), F.lit(1).alias("change")))
    ends = F.when(after.isNull() | (F.date_diff(after, day) > window),
                  F.struct(F.date_add(day, window + 1).alias("day"), F.lit(-1).alias("change")))
    return (days.select(F.explode(F.array_compact(F.array(begins, ends))).alias("c"))
            .groupBy("c.day").agg(F.sum("c.change").alias("change")))


def rolling_active_customers(raw: DataFrame, windows=(30, 90)) -> DataFrame:
    """For every day from the first to the last sale: distinct customers, and revenue as given, of that
    day and each number of days before it.

    Every customer's sales days become spells of activity, whose starts and ends are summed up over the
    calendar, so the fact isn't read once per day. Sales without a customer add revenue alone.
    """
    sold = raw.where(F.col("order_date").isNotNull())
    daily = sold.groupBy("order_date").agg(F.sum("sales_amount").alias("revenue"))
    days = sold.where(F.col("customer_code").isNotNull()).select("customer_code", "order_date").distinct()
    calendar = (daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    result = calendar.join(daily, F.col("day") == F.col("order_date"), "left").select("day", "revenue")
    # From here on there is one row per calendar day.
    columns = ["day"]
    for window in windows:
        changes = _activity_changes(days, window).withColumnRenamed("change", f"change_{window}")
        result = result.join(changes, "day", "left")
        so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        recent = Window.orderBy("day").rowsBetween(-window, Window.currentRow)
        columns += [F.coalesce(F.sum(f"change_{window}").over(so_far), F.lit(0)).alias(f"active_customers_{window}d"),
                    F.sum("revenue").over(recent).cast(MONEY_SUM).alias(f"revenue_{window}d")]
    return result.select(*columns)


def decline_onset(clean: DataFrame, first_month, last_month, min_share: float = 0.5) -> DataFrame:
    """The month from which each customer and each market sold less, if there is one.

    Every month that leaves at least three on either side splits the series of monthly rupee revenue in
    two. Among those after which the mean is lower, the one whose halves lie closest to their own means
    is `decline_start` (the earliest of equals). `explained_share` is the part of the series' variance
    that this step explains, and `is_decline` tells whether it reaches `min_share`.
    """
    first, last = as_date(first_month), as_date(last_month)
    day, month = F.col("order_date"), F.trunc("order_date", "month")
    sales = clean.where(in_years(day, first.year, last.year) & (month >= F.lit(first)) & (month <= F.lit(last)))
    # Customers and markets are summed apart, so no sale is copied before it is collapsed.
    sums = None
    for level in ("customer", "market"):
        own = sales.groupBy(F.lit(level).alias("level"), F.col(f"{level}_code").alias("code"), month.alias("month")).agg(
            F.coalesce(F.sum("sales_amount_inr"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
        sums = own if sums is None else sums.unionByName(own)
    grid = sums.select("level", "code").distinct().withColumn(
        "month", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))))
    series = grid.join(sums, ["level", "code", "month"], "left").fillna(0, ["revenue"])
    whole = Window.partitionBy("level", "code")
    earlier = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counted = series.select(
        "level", "code", "month", "revenue", F.count("*").over(whole).alias("n"), F.count("*").over(earlier).alias("n0"),
        F.sum("revenue").over(whole).alias("total"), F.coalesce(F.sum("revenue").over(earlier), F.lit(0)).alias("s0"))
    n0, n1 = F.col("n0"), F.col("n") - F.col("n0")
    s0, s1 = F.col("s0"), F.col("total") - F.col("s0")
    mean = F.col("total").cast("double") / F.col("n")
    # What a split explains is the squared distance of its means, weighted; the sums are exact.
    step = (s0 * n1 - s1 * n0).cast("double")
    split = F.when((n0 >= LEAST_MONTHS) & (n1 >= LEAST_MONTHS) & (step > 0), F.struct(
        (step * step / (n0 * n1 * F.col("n"))).alias("explained"), (-F.unix_date("month")).alias("earliest"), "month",
        (s0.cast("double") / n0).alias("before"), (s1.cast("double") / n1).alias("after")))
    best = counted.select("level", "code", F.pow(F.col("revenue").cast("double") - mean, 2).alias("spread"), split.alias("split")) \
        .groupBy("level", "code").agg(F.sum("spread").alias("spread"), F.max("split").alias("split"))
    share = F.col("split.explained") / F.col("spread")
    return best.select("level", "code", F.col("split.month").alias("decline_start"), F.col("split.before").alias("monthly_before"),
                       F.col("split.after").alias("monthly_after"), share.alias("explained_share"),
                       F.coalesce(share >= min_share, F.lit(False)).alias("is_decline"))
