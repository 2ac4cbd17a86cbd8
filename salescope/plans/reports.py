"""Report jobs over a folder of raw tables. Each takes (spark, data_dir, ...) and returns a
DataFrame. Customer and product rankings compute their input once when they are built; all else is
computed when the caller acts on the result.

Analyses of the raw fact read it as given. Measures and dashboard datasets read the clean star:
clean sales with only the dimension attributes each result needs, since every dimension join
is many-to-one and therefore never changes the rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import (activity, approx, baskets, churn_risk, companies, customers, dashboard,
                                 forecast, markets, measures, periods, prepare, prices, products, profile,
                                 revisions, trends)
from salescope.sources.storage import run_folder, write_table
from salescope.sources.tables import SalesTables

# Reporting period of the sales extract: its last year, and its last order day as "today".
REPORT_YEAR = 2020
REPORT_AS_OF = "2020-06-30"
DASHBOARD_YEARS = (2018, 2020)


def _tables(spark: SparkSession, data_dir: str) -> SalesTables:
    return SalesTables(spark, data_dir)


def clean_fact(t: SalesTables) -> DataFrame:
    return prepare.clean_sales(t.txn_raw, t.rates)


def lean_star(t: SalesTables, customers_dim=False, products_dim=False,
              markets_dim=False) -> DataFrame:
    return prepare.build_sales_star(
        clean_fact(t), t.customers if customers_dim else None,
        t.products if products_dim else None, t.markets if markets_dim else None)


# Profiling of the raw fact.

def dataset_overview(spark, data_dir):
    return profile.dataset_overview(_tables(spark, data_dir).txn_raw)


def yearly_snapshot(spark, data_dir):
    return profile.yearly_snapshot(_tables(spark, data_dir).txn_raw)


def currency_distribution(spark, data_dir):
    return profile.currency_distribution(_tables(spark, data_dir).txn_raw)


def duplicate_groups(spark, data_dir):
    return profile.duplicate_groups(_tables(spark, data_dir).txn_raw)


def data_quality_counts(spark, data_dir):
    return profile.data_quality_counts(_tables(spark, data_dir).txn_raw)


def orphan_product_audit(spark, data_dir):
    t = _tables(spark, data_dir)
    return products.orphan_product_audit(t.txn_raw, t.products)


def reference_integrity_report(spark, data_dir):
    t = _tables(spark, data_dir)
    return profile.reference_integrity_report(t.txn_raw, t.customers, t.products, t.markets)


def load_lag_report(spark, data_dir):
    return profile.load_lag_report(_tables(spark, data_dir).txn_raw)


def dimension_key_check(spark, data_dir):
    """The key report of the three masters; raises when a key is blank or repeated."""
    t = _tables(spark, data_dir)
    report = prepare.dimension_key_check(t.customers, t.products, t.markets)
    prepare.assert_dimension_keys(report.collect())
    return report


# Preparation steps as plain transformations.

def remove_duplicates(spark, data_dir):
    return prepare.remove_duplicates(_tables(spark, data_dir).txn_raw)


def filter_invalid(spark, data_dir):
    return prepare.filter_invalid(_tables(spark, data_dir).txn_raw)


def convert_currency(spark, data_dir):
    t = _tables(spark, data_dir)
    return prepare.convert_currency(t.txn_raw, t.rates)


def calendar_dimension(spark, data_dir):
    return prepare.calendar_dimension(_tables(spark, data_dir).txn_raw)


def cleaning_summary(spark, data_dir):
    t = _tables(spark, data_dir)
    return prepare.cleaning_summary(prepare.classify_keys(t.txn_raw, t.rates))


# Revenue trends.

def monthly_revenue_trend(spark, data_dir):
    return trends.monthly_revenue_trend(_tables(spark, data_dir).txn_raw)


def yearly_revenue_growth(spark, data_dir, critical_pct=-20):
    return trends.yearly_revenue_growth(_tables(spark, data_dir).txn_raw, critical_pct)


def monthly_revenue_change(spark, data_dir, year=REPORT_YEAR):
    return trends.monthly_revenue_change(_tables(spark, data_dir).txn_raw, year)


def monthly_revenue_change_name_order(spark, data_dir, year=REPORT_YEAR):
    return trends.monthly_revenue_change(_tables(spark, data_dir).txn_raw, year,
                                         month_order="name")


def monthly_decline_status(spark, data_dir, year=REPORT_YEAR, critical_pct=-10):
    return trends.monthly_decline_status(_tables(spark, data_dir).txn_raw, year, critical_pct)


# Customers.

def active_customers_in_year(spark, data_dir, year=REPORT_YEAR):
    return customers.active_customers_in_year(_tables(spark, data_dir).txn_raw, year)


def active_customers_30d(spark, data_dir, as_of=REPORT_AS_OF):
    return customers.active_customers_30d(_tables(spark, data_dir).txn_raw, as_of)


def active_customers_90d(spark, data_dir, as_of=REPORT_AS_OF):
    return customers.active_customers_90d(_tables(spark, data_dir).txn_raw, as_of)


def monthly_active_customers(spark, data_dir, year=REPORT_YEAR):
    return customers.monthly_active_customers(_tables(spark, data_dir).txn_raw, year)


def customer_profiles(spark, data_dir, as_of=REPORT_AS_OF):
    t = _tables(spark, data_dir)
    return customers.customer_profiles(t.txn_raw, t.customers, as_of)


def customer_pareto(spark, data_dir, year=REPORT_YEAR):
    t = _tables(spark, data_dir)
    return customers.customer_pareto(t.txn_raw, t.customers, year)


def yearly_churn(spark, data_dir):
    return customers.yearly_churn(_tables(spark, data_dir).txn_raw)


def churned_customer_list(spark, data_dir, year=REPORT_YEAR, as_of=REPORT_AS_OF):
    t = _tables(spark, data_dir)
    return customers.churned_customer_list(t.txn_raw, t.customers, year, as_of)


def customer_churn_status(spark, data_dir, year=REPORT_YEAR, as_of=REPORT_AS_OF):
    t = _tables(spark, data_dir)
    return customers.customer_churn_status(t.txn_raw, t.customers, year, as_of)


def cohort_retention(spark, data_dir):
    return customers.cohort_retention(_tables(spark, data_dir).txn_raw)


def top_declining_customers(spark, data_dir, year=REPORT_YEAR, n=10):
    t = _tables(spark, data_dir)
    return customers.top_declining_customers(t.txn_raw, t.customers, year, n)


# Markets and products.

def market_performance(spark, data_dir):
    t = _tables(spark, data_dir)
    return markets.market_performance(t.txn_raw, t.markets)


def market_share(spark, data_dir, year=REPORT_YEAR):
    t = _tables(spark, data_dir)
    return markets.market_share(t.txn_raw, t.markets, year)


def underperforming_markets(spark, data_dir, year=REPORT_YEAR, min_qty=5000):
    t = _tables(spark, data_dir)
    return markets.underperforming_markets(t.txn_raw, t.markets, year, min_qty)


def market_expansion_candidates(spark, data_dir):
    return markets.market_expansion_candidates(
        lean_star(_tables(spark, data_dir), markets_dim=True))


def product_performance(spark, data_dir):
    t = _tables(spark, data_dir)
    return products.product_performance(t.txn_raw, t.products)


def customer_concentration(spark, data_dir):
    return customers.customer_concentration(lean_star(_tables(spark, data_dir)))


def product_type_mix(spark, data_dir):
    return products.product_type_mix(
        lean_star(_tables(spark, data_dir), products_dim=True, markets_dim=True))


# Measures over the clean star, per (year, zone) unless stated.

def measure_revenue(spark, data_dir):
    return measures.measure_revenue(lean_star(_tables(spark, data_dir), markets_dim=True))


def measure_sales_qty(spark, data_dir):
    return measures.measure_sales_qty(lean_star(_tables(spark, data_dir), markets_dim=True))


def measure_revenue_inr(spark, data_dir):
    return measures.measure_revenue_inr(lean_star(_tables(spark, data_dir), markets_dim=True))


def measure_active_customers(spark, data_dir):
    return measures.measure_active_customers(
        lean_star(_tables(spark, data_dir), markets_dim=True))


def _year_measure(spark, data_dir, measure):
    t = _tables(spark, data_dir)
    return measure(lean_star(t, markets_dim=True), prepare.calendar_years(t.txn_raw))


def measure_customers_previous_year(spark, data_dir):
    return _year_measure(spark, data_dir, measures.measure_customers_previous_year)


def measure_customers_current_year(spark, data_dir):
    return _year_measure(spark, data_dir, measures.measure_customers_current_year)


def measure_churned_customers(spark, data_dir):
    return _year_measure(spark, data_dir, measures.measure_churned_customers)


def measure_churn_rate(spark, data_dir):
    return _year_measure(spark, data_dir, measures.measure_churn_rate)


def measure_customer_tier(spark, data_dir):
    return measures.measure_customer_tier(lean_star(_tables(spark, data_dir)))


def measure_customer_ltv(spark, data_dir):
    return measures.measure_customer_ltv(lean_star(_tables(spark, data_dir)))


def measure_market_share(spark, data_dir):
    return measures.measure_market_share(lean_star(_tables(spark, data_dir)))


def measure_market_status(spark, data_dir):
    t = _tables(spark, data_dir)
    return measures.measure_market_status(lean_star(t), t.markets)


# Dashboard datasets.

def kpi_summary(spark, data_dir):
    return dashboard.kpi_summary(lean_star(_tables(spark, data_dir)))


def kpis_by_year(spark, data_dir):
    return dashboard.kpis_by_year(lean_star(_tables(spark, data_dir)))


def revenue_by_customer(spark, data_dir):
    t = _tables(spark, data_dir)
    return dashboard.revenue_by_customer(clean_fact(t), t.customers)


def top_customers(spark, data_dir, n=5):
    t = _tables(spark, data_dir)
    return dashboard.top_customers(dashboard.revenue_by_customer(clean_fact(t), t.customers), n)


def top_products(spark, data_dir, n=5):
    t = _tables(spark, data_dir)
    return dashboard.top_products(clean_fact(t), t.products, n)


def quantity_by_market_zone(spark, data_dir):
    return dashboard.quantity_by_market_zone(lean_star(_tables(spark, data_dir), markets_dim=True))


def revenue_trend(spark, data_dir, start_year=DASHBOARD_YEARS[0], end_year=DASHBOARD_YEARS[1]):
    return dashboard.revenue_trend(clean_fact(_tables(spark, data_dir)), start_year, end_year)


# Estimates for large-scale monitoring.

def approx_active_customers_by_month(spark, data_dir):
    return approx.approx_active_customers(lean_star(_tables(spark, data_dir), markets_dim=True))


def approx_amount_quantiles(spark, data_dir):
    return approx.approx_amount_quantiles(clean_fact(_tables(spark, data_dir)))


# Changes over time: against the year before, after late loads, and ahead.

def period_vs_last_year(spark, data_dir, start_date="2020-01-15", end_date="2020-03-10"):
    return periods.period_vs_last_year(lean_star(_tables(spark, data_dir), markets_dim=True), start_date, end_date)


def revenue_change_drivers(spark, data_dir, start_date="2020-01-01", end_date="2020-06-30"):
    return periods.revenue_change_drivers(clean_fact(_tables(spark, data_dir)), start_date, end_date)


def revenue_revisions(spark, data_dir):
    t = _tables(spark, data_dir)
    return revisions.revenue_revisions(t.txn_raw, t.rates)


def consolidate_customers(spark, data_dir):
    t = _tables(spark, data_dir)
    return companies.consolidate_customers(clean_fact(t), t.customers)


def rolling_active_customers(spark, data_dir):
    return activity.rolling_active_customers(_tables(spark, data_dir).txn_raw)


def decline_onset(spark, data_dir, first_month="2018-01-01", last_month="2020-06-01", min_share=0.5):
    return activity.decline_onset(clean_fact(_tables(spark, data_dir)), first_month, last_month, min_share)


def forecast_market_revenue(spark, data_dir, first_month="2020-01-01", months=6, output=None):
    """Write the forecasts, and their summed error beside that of two simple rules, to a fresh run
    folder (`forecast` and `accuracy`); return the forecasts."""
    output = output or run_folder(spark, "forecast_market_revenue")
    # The clean fact is read for the history, the actual months and the rule of the year before.
    clean = write_table(clean_fact(_tables(spark, data_dir)).groupBy(
        "market_code", F.trunc("order_date", "month").alias("order_date")).agg(
        F.sum("sales_amount_inr").alias("sales_amount_inr")), f"{output}/monthly")
    found = write_table(forecast.forecast_market_revenue(clean, first_month, months), f"{output}/forecast")
    write_table(forecast.forecast_accuracy(found, clean), f"{output}/accuracy")
    return found


# Checks and patterns in the clean fact.

def suspicious_sales_prices(spark, data_dir, max_deviations=5):
    return prices.suspicious_sales_prices(clean_fact(_tables(spark, data_dir)).checkpoint(), max_deviations)


def products_bought_together(spark, data_dir, min_support=0.005):
    return baskets.products_bought_together(clean_fact(_tables(spark, data_dir)), min_support)


def predict_customer_churn(spark, data_dir, as_of="2020-04-01", days=90, output=None):
    """Write the probabilities, and their mean squared error beside that of two simple rules, to a fresh
    run folder (`prediction` and `accuracy`); return the probabilities."""
    output = output or run_folder(spark, "predict_customer_churn")
    # All that the prediction and its rules need: the days on which each customer bought.
    bought = write_table(clean_fact(_tables(spark, data_dir)).select("customer_code", "order_date").distinct(),
                         f"{output}/days")
    found = write_table(churn_risk.predict_customer_churn(bought, as_of, days), f"{output}/prediction")
    write_table(churn_risk.churn_accuracy(found, bought, as_of, days), f"{output}/accuracy")
    return found
