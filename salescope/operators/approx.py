"""Sketch-based estimates for monitoring at scale: mergeable, one pass, no distinct shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.schemas import MONEY


def approx_active_customers(star: DataFrame, by=("year", "month", "zone"),
                            lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per group from HyperLogLog sketches. Small groups stay in
    the sketch's exact list mode; lg_config_k=14 gives a relative standard error near 0.8%."""
    return (star.groupBy(*by)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_code", lg_config_k))
                 .alias("active_customers"))
            .orderBy(*by))


def approx_amount_quantiles(clean: DataFrame, by=("market_code",),
                            quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles of the rupee line value per group. Each
    quantile is a value present in the group, within n / accuracy ranks of the target."""
    rows = clean.where(F.col("sales_amount_inr").isNotNull())
    q = F.percentile_approx("sales_amount_inr", list(quantiles), accuracy)
    out = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select(*by, "n", *[F.col("_q")[i].cast(MONEY).alias(nm)
                                  for i, nm in enumerate(names)])
