"""The dashboard refresh writes each table exactly as its report computes it."""

from salescope.plans import dashboard_refresh, reports
from tests.compare import diff

TABLES = ("kpi_summary", "kpis_by_year", "revenue_by_customer", "top_customers", "top_products",
          "quantity_by_market_zone", "revenue_trend")


def test_written_tables_equal_their_reports(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    manifest = dashboard_refresh.refresh_dashboard(spark, data_dir).collect()
    assert sorted(r.table_name for r in manifest) == sorted(TABLES)
    for entry in manifest:
        written = spark.read.parquet(entry.path)
        expected = getattr(reports, entry.table_name)(spark, data_dir)
        assert written.columns == expected.columns, entry.table_name
        rows = written.collect()
        assert len(rows) == entry.row_count
        problems = diff(rows, [tuple(r) for r in expected.collect()])
        assert not problems, f"{entry.table_name}: " + "\n".join(problems)
