"""Physical plans: no Python in the hot path, filters at the scan, no nested-loop anti join,
and no single-partition window over per-customer rows."""

import pytest

from salescope.plans import reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
            "MapInPandas")


@pytest.mark.parametrize("name", ["customer_profiles", "customer_pareto", "market_performance",
                                  "product_performance", "measure_churn_rate", "cleaning_summary",
                                  "kpis_by_year", "approx_active_customers_by_month",
                                  "market_expansion_candidates"])
def test_no_python_in_plans(spark, data_dir, name):
    text = plan(getattr(reports, name)(spark, data_dir))
    assert not any(node in text for node in PY_NODES)


def test_orphan_audit_is_not_a_nested_loop(spark, data_dir):
    text = plan(reports.orphan_product_audit(spark, data_dir))
    assert "NestedLoopJoin" not in text and "Anti" in text


@pytest.mark.parametrize("name", ["underperforming_markets", "market_share",
                                  "monthly_revenue_change", "monthly_decline_status",
                                  "active_customers_30d", "top_declining_customers"])
def test_date_filters_reach_the_scan(spark, data_dir, name):
    text = plan(getattr(reports, name)(spark, data_dir))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "txn_raw" in line]
    assert pushed and all("order_date" in line for line in pushed)


def test_customer_ranking_window_is_partitioned(spark, data_dir):
    df = reports.customer_pareto(spark, data_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    # Windows over customer rows (they read revenue) must be partitioned; the only unpartitioned
    # window runs over the one-row-per-partition summary.
    windows = [line for line in text.splitlines() if "Window [" in line and "revenue" in line]
    assert windows and all("], [_rank_part" in line for line in windows)
    assert not any("row_number" in line for line in text.splitlines() if "Window [" in line)


def test_expansion_candidates_scan_the_fact_once(spark, data_dir):
    text = plan(reports.market_expansion_candidates(spark, data_dir))
    scans = [line for line in text.splitlines() if "FileScan" in line and "txn_raw" in line]
    assert len(scans) == 1
