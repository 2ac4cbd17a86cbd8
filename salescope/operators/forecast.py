"""Monthly revenue forecasts per market, with the method chosen by a backtest.

Monthly revenue of a market has rare, very large orders, so forecasts start from a median of recent
months, not a mean. How many months to look back, and whether to follow the seasons, is decided by
forecasting earlier periods from what was known before them: the variant with the smallest summed error
over all markets is used. The series have one row per market and month, whatever the number of sales.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import as_date
from salescope.schemas import MONEY_SUM

# Months that a variant looks back, and how strongly it follows the seasons.
LOOK_BACK = (6, 12, 24)
SEASON_STRENGTHS = (0.0, 0.5, 1.0)
BACKTESTS = 2


def months_later(month: dt.date, months: int) -> dt.date:
    index = month.year * 12 + month.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def monthly_series(clean: DataFrame, before: dt.date) -> DataFrame:
    """market_code, month, revenue: every month from the market's first sale to the one before
    `before`, 0 where it sold nothing with a rupee amount."""
    sums = (clean.where(F.col("order_date") < F.lit(before))
            .groupBy("market_code", F.trunc("order_date", "month").alias("month"))
            .agg(F.coalesce(F.sum("sales_amount_inr"), F.lit(0)).cast("double").alias("revenue")))
    months = sums.groupBy("market_code").agg(F.min("month").alias("first")).select(
        "market_code", F.explode(F.sequence("first", F.lit(months_later(before, -1)), F.expr("interval 1 month"))).alias("month"))
    return months.join(sums, ["market_code", "month"], "left").fillna(0.0, ["revenue"])


def _variants(series: DataFrame, first: dt.date, months: int) -> DataFrame:
    """market_code, month, variant, forecast: what each variant expects for `months` months from `first`
    on, from earlier months alone."""
    past = series.where(F.col("month") < F.lit(first))
    levels = past.groupBy("market_code").agg(F.array(*[
        F.coalesce(F.median(F.when(F.col("month") >= F.lit(months_later(first, -back)), F.col("revenue"))), F.lit(0.0))
        for back in LOOK_BACK]).alias("levels"))
    # How a calendar month of all markets together compares with the average one: at most 12 rows.
    together = past.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    seasons = together.groupBy(F.month("month").alias("season")).agg(F.avg("revenue").alias("mean"))
    average = F.avg("mean").over(Window.partitionBy())
    seasons = seasons.select("season", F.when(average > 0, F.col("mean") / average).otherwise(1.0).alias("factor"))
    ahead = levels.withColumn("month", F.explode(F.array(*[F.lit(months_later(first, n)) for n in range(months)])))
    factor = F.coalesce(F.col("factor"), F.lit(1.0))
    expected = F.array(*[F.col("levels")[at] * (1 + strength * (factor - 1))
                         for at in range(len(LOOK_BACK)) for strength in SEASON_STRENGTHS])
    return (ahead.join(F.broadcast(seasons), F.month("month") == F.col("season"), "left")
            .select("market_code", "month", F.posexplode(expected).alias("variant", "forecast")))


def forecast_market_revenue(clean: DataFrame, first_month, months: int = 6) -> DataFrame:
    """For every market with a sale before `first_month`, the rupee revenue expected in each of the
    given number of months from then on (`forecast_inr`), beside what was sold (`actual_inr`).

    Only sales dated before `first_month` influence a forecast. Variants are judged on the last
    `BACKTESTS` periods of the same length before it; equal ones, or a history too short to judge, leave
    the first variant.
    """
    first = as_date(first_month).replace(day=1)
    series = monthly_series(clean, first).checkpoint()
    errors = None
    for number in range(1, BACKTESTS + 1):
        tried = _variants(series, months_later(first, -months * number), months)
        error = tried.join(series, ["market_code", "month"]).select(
            "variant", F.abs(F.col("forecast") - F.col("revenue")).alias("error"))
        errors = error if errors is None else errors.unionByName(error)
    # One row: the variant with the smallest error.
    best = (errors.groupBy("variant").agg(F.sum("error").alias("error"))
            .agg(F.coalesce(F.min_by("variant", F.struct("error", "variant")), F.lit(0)).alias("variant")))
    forecasts = _variants(series, first, months).join(F.broadcast(best), "variant")
    actual = (clean.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(months_later(first, months))))
              .groupBy("market_code", F.trunc("order_date", "month").alias("month"))
              .agg(F.sum("sales_amount_inr").alias("actual")))
    return forecasts.join(actual, ["market_code", "month"], "left").select(
        "market_code", "month", F.col("forecast").alias("forecast_inr"),
        F.coalesce("actual", F.lit(0)).cast(MONEY_SUM).alias("actual_inr"))


def forecast_accuracy(forecast: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: the summed absolute error of the forecasts, and of two simple rules: nothing is sold,
    and each month is as it was a year earlier."""
    year_before = (clean.groupBy("market_code", F.add_months(F.trunc("order_date", "month"), 12).alias("month"))
                   .agg(F.sum("sales_amount_inr").alias("year_before")))
    actual = F.col("actual_inr").cast("double")
    return forecast.join(year_before, ["market_code", "month"], "left").agg(
        F.sum(F.abs(F.col("forecast_inr") - actual)).alias("forecast_error"),
        F.sum(F.abs(actual)).alias("nothing_error"),
        F.sum(F.abs(F.coalesce(F.col("year_before"), F.lit(0)).cast("double") - actual)).alias("year_before_error"))
