"""Invariants that must hold on any input, checked on the small table set."""

import bisect

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.functions.ranking import rank_descending
from salescope.operators import approx, customers as cu, measures, prepare, profile, trends
from salescope.plans import reports
from salescope.sources.tables import SalesTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return SalesTables(spark, f"{data_root}/sf0.01")


def test_dedup_removes_exactly_the_repeats(tables):
    raw = tables.txn_raw
    extra = profile.duplicate_groups(raw).agg(F.sum(F.col("duplicate_count") - 1)).first()[0]
    assert prepare.remove_duplicates(raw).count() == raw.count() - extra


def test_cleaning_is_idempotent_and_accounts_for_every_row(tables):
    clean = prepare.clean_sales(tables.txn_raw, tables.rates)
    again = prepare.clean_sales(clean.drop("sales_amount_inr").withColumn("source_file", F.lit("x"))
                                .withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")),
                                tables.rates)
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0
    summary = dict(prepare.cleaning_summary(prepare.classify_keys(tables.txn_raw, tables.rates))
                   .collect())
    parts = sum(v for k, v in summary.items() if k not in ("raw", "no_rate"))
    assert summary["raw"] == parts == tables.txn_raw.count()
    assert summary["clean"] == clean.count()


def test_star_keeps_every_clean_row(tables):
    clean = prepare.clean_sales(tables.txn_raw, tables.rates)
    star = prepare.build_sales_star(clean, tables.customers, tables.products, tables.markets)
    assert star.count() == clean.count()


def test_months_add_up_to_years(tables):
    months = trends.monthly_revenue_trend(tables.txn_raw).groupBy("year") \
        .agg(F.sum("total_revenue").alias("r"))
    years = trends.yearly_revenue_growth(tables.txn_raw).select("year", "total_revenue")
    joined = months.join(years, "year").collect()
    assert joined and all(r["r"] == r["total_revenue"] for r in joined)


def test_cohort_sizes_add_up_to_customers(tables):
    raw = tables.txn_raw
    sizes = cu.cohort_retention(raw).agg(F.sum("cohort_size")).first()[0]
    dated = raw.where(F.col("customer_code").isNotNull() & F.col("order_date").isNotNull())
    assert sizes == dated.select("customer_code").distinct().count()


def test_repartitioned_input_gives_the_same_answer(tables):
    base = cu.customer_pareto(tables.txn_raw, tables.customers, 2020)
    shuffled = cu.customer_pareto(tables.txn_raw.repartition(5, "product_code"),
                                  tables.customers, 2020)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def _ranked_both_ways(df, partitions):
    ranked = rank_descending(df, "v", "code", row_number="rn", rank="rk", running_sum="cum",
                             total_rows="n", total_sum="s", partitions=partitions)
    order = Window.orderBy(F.col("v").desc_nulls_last(), F.col("code"))
    plain = df.select("code", F.row_number().over(order).alias("rn"),
                      F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("rk"),
                      F.coalesce(F.sum("v").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                                 F.lit(0)).alias("cum"),
                      F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
                      F.sum("v").over(Window.partitionBy()).alias("s"))
    cols = ["code", F.col("rn").cast("int"), F.col("rk").cast("int"), "cum",
            F.col("n").cast("long"), "s"]
    return ranked.select(*cols), plain.select(*cols)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_distributed_rank_equals_a_global_window(spark, partitions):
    # Many ties and some NULLs, so partition boundaries fall inside runs of equal values.
    df = spark.range(0, 3000).select(
        F.format_string("K%05d", "id").alias("code"),
        F.when(F.col("id") % 17 == 0, None)
        .otherwise((F.col("id") * 7919 % 97).cast("decimal(28,2)")).alias("v"))
    got, want = _ranked_both_ways(df, partitions)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rank_splits_a_value_held_by_a_third_of_rows(spark):
    df = spark.range(0, 6000).select(
        F.format_string("K%05d", "id").alias("code"),
        F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") % 1000)
        .cast("decimal(28,2)").alias("v"))
    got, want = _ranked_both_ways(df, 7)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    sizes = [r[0] for r in df.repartitionByRange(7, F.col("v").desc_nulls_last(), "code")
             .groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert max(sizes) < 0.34 * 6000


def test_approx_distinct_customers_meet_their_bounds(spark, data_root):
    star = reports.lean_star(SalesTables(spark, f"{data_root}/sf0.01"), markets_dim=True)
    estimate = approx.approx_active_customers(star)
    exact = star.groupBy("year", "month", "zone").agg(F.count_distinct("customer_code").alias("n"))
    pairs = [(r["active_customers"], r["n"]) for r in
             estimate.alias("e").join(exact.alias("x"),
                                      (F.col("e.year") == F.col("x.year"))
                                      & (F.col("e.month") == F.col("x.month"))
                                      & F.col("e.zone").eqNullSafe(F.col("x.zone"))).collect()]
    assert len(pairs) == exact.count()
    errors = [abs(e - n) / n for e, n in pairs]
    assert all(e == n for e, n in pairs if n < 100)
    assert max(errors) <= 0.10
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_approx_quantiles_are_values_within_rank_bounds(spark, data_root):
    clean = reports.clean_fact(SalesTables(spark, f"{data_root}/sf0.01"))
    result = {r["market_code"]: r for r in approx.approx_amount_quantiles(clean).collect()}
    values = {}
    for r in clean.where(F.col("sales_amount_inr").isNotNull()) \
            .select("market_code", "sales_amount_inr").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(result) == set(values)
    for market, vals in values.items():
        vals.sort()
        n = len(vals)
        assert result[market]["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = result[market][name]
            assert v in vals
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pareto_accumulates_to_the_whole(tables):
    rows = cu.customer_pareto(tables.txn_raw, tables.customers, 2019).collect()
    last = max(rows, key=lambda r: r["rank_no"])
    assert last["cumulative_share_pct"] == 100.0
    assert [r["rank_no"] for r in sorted(rows, key=lambda r: r["rank_no"])] == \
        list(range(1, len(rows) + 1))


def test_churn_measure_agrees_with_yearly_churn_on_clean_sales(tables):
    """Both churn definitions count the same customers once the fact is clean."""
    clean = prepare.clean_sales(tables.txn_raw, tables.rates)
    star = prepare.build_sales_star(clean)
    years = prepare.calendar_years(clean)
    measured = {r["year"]: r for r in measures.measure_churned_customers(
        star, years, by=("year",)).collect()}
    previous = {r["year"]: r["customers_previous_year"] for r in
                measures.measure_customers_previous_year(star, years, by=("year",)).collect()}
    pairs = cu.yearly_churn(clean).collect()
    assert pairs
    for r in pairs:
        following = int(r["period"].split("-")[1])
        assert measured[following]["churned_customers"] == r["churned"]
        assert previous[following] == r["customers_year"]


def test_market_shares_add_up_to_one(tables):
    star = prepare.build_sales_star(prepare.clean_sales(tables.txn_raw, tables.rates),
                                    markets=tables.markets)
    totals = (measures.measure_market_share(star, by=("year", "market_code"))
              .groupBy("year").agg(F.sum("market_share").alias("s")).collect())
    assert totals and all(abs(r["s"] - 1.0) < 1e-9 for r in totals)
