"""Recompute and publish every table behind the one-page sales dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salescope.operators import dashboard
from salescope.plans.cleaning_job import run_star
from salescope.plans.reports import DASHBOARD_YEARS
from salescope.sources.storage import run_folder, write_table
from salescope.sources.tables import SalesTables

MANIFEST = T.StructType([T.StructField("table_name", T.StringType()),
                         T.StructField("row_count", T.LongType()),
                         T.StructField("path", T.StringType())])


def dashboard_tables(star: DataFrame, customers: DataFrame, products: DataFrame,
                     start_year: int = DASHBOARD_YEARS[0],
                     end_year: int = DASHBOARD_YEARS[1]) -> dict:
    by_customer = dashboard.revenue_by_customer(star, customers)
    return {
        "kpi_summary": dashboard.kpi_summary(star),
        "kpis_by_year": dashboard.kpis_by_year(star),
        "revenue_by_customer": by_customer,
        "top_customers": dashboard.top_customers(by_customer),
        "top_products": dashboard.top_products(star, products),
        "quantity_by_market_zone": dashboard.quantity_by_market_zone(star),
        "revenue_trend": dashboard.revenue_trend(star, start_year, end_year),
    }


def refresh_dashboard(spark: SparkSession, data_dir: str, output: str = None) -> DataFrame:
    """Clean the raw fact, write the star once, derive and write each dashboard table from it,
    and return a manifest of (table_name, row_count, path)."""
    t = SalesTables(spark, data_dir)
    output = output or run_folder(spark, "refresh_dashboard")
    star = run_star(t, f"{output}/star").clean
    manifest = []
    for name, table in dashboard_tables(star, t.customers, t.products).items():
        path = f"{output}/dashboard/{name}"
        written = write_table(table, path)
        manifest.append((name, written.count(), path))
    return spark.createDataFrame(manifest, MANIFEST)
