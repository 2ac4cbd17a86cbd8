"""Hand-computed answers for boundary cases of the reports and measures."""

from decimal import Decimal

from pyspark.sql import functions as F

from salescope.functions.numeric import half_up_percent
from salescope.operators import customers as cu
from salescope.operators import dashboard, markets as mk, measures, prepare, products as pr
from salescope.operators import profile, trends
from tests.frames import D, customers, markets, products, rates, txn


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_months_in_calendar_and_in_name_order(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 1, 5), 1, 100, "INR"),
                     ("C1", "P1", "M1", D(2020, 2, 5), 1, 50, "INR"),
                     ("C1", "P1", "M1", D(2020, 4, 5), 1, 200, "INR")])
    cal = by_key(trends.monthly_revenue_change(tx, 2020).collect(), "month")
    assert cal[2]["change_pct"] == -50.0 and cal[4]["change_pct"] == 300.0
    assert cal[1]["previous_revenue"] is None
    named = by_key(trends.monthly_revenue_change(tx, 2020, month_order="name").collect(),
                   "month_name")
    assert named["February"]["change_pct"] == -75.0
    assert named["January"]["change_pct"] == 100.0


def test_activity_window_bounds(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 5, 31), 1, 10, "INR"),
                     ("C2", "P1", "M1", D(2020, 5, 30), 1, 10, "INR"),
                     ("C3", "P1", "M1", D(2020, 7, 2), 1, 10, "INR")])
    row = cu.active_customers_30d(tx, "2020-06-30").first()
    assert row["active_customers"] == 2 and row["revenue"] == Decimal("20.00")


def test_yearly_growth_status_and_gaps(spark):
    amounts = {2016: 100, 2017: 80, 2018: 60, 2019: 0, 2020: 10}
    tx = txn(spark, [("C1", "P1", "M1", D(y, 3, 1), 1, a, "INR") for y, a in amounts.items()])
    rows = trends.yearly_revenue_growth(tx).collect()
    assert [r["status"] for r in rows] == ["GROWTH", "DECLINE", "CRITICAL DECLINE",
                                           "CRITICAL DECLINE", "GROWTH"]
    assert rows[0]["growth_pct"] is None and rows[-1]["growth_pct"] is None
    gap = txn(spark, [("C1", "P1", "M1", D(2018, 1, 1), 1, 5, "INR"),
                      ("C1", "P1", "M1", D(2020, 1, 1), 1, 7, "INR")])
    last = trends.yearly_revenue_growth(gap).collect()[-1]
    assert last["previous_revenue"] == Decimal("5.00")


def test_pareto_segments_with_equal_revenue(spark):
    codes = [f"C{i:02d}" for i in range(38)]
    tx = txn(spark, [(c, "P1", "M1", D(2020, 1, 1), 1, 10, "INR") for c in codes])
    cm = customers(spark, [(c, f"name {c}") for c in codes])
    rows = sorted(cu.customer_pareto(tx, cm, 2020).collect(), key=lambda r: r["rank_no"])
    assert [r["customer_code"] for r in rows] == codes
    segments = [r["customer_segment"] for r in rows]
    assert segments.count("Top 20% Customers") == 8
    assert segments.count("Middle 30% Customers") == 11
    assert segments.count("Bottom 50% Customers") == 19
    assert rows[-1]["cumulative_share_pct"] == 100.0


def test_currency_cleaning(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, 100, "INR"),
                     ("C1", "P1", "M1", D(2020, 1, 2), 1, 100, " INR "),
                     ("C1", "P1", "M1", D(2020, 1, 3), 1, 100, "INR\r"),
                     ("C1", "P1", "M1", D(2020, 1, 4), 1, 2, "usd"),
                     ("C1", "P1", "M1", D(2020, 1, 5), 1, 3, "EUR")])
    groups = {r["currency_clean"] for r in profile.currency_distribution(tx).collect()}
    assert {"INR", "INR\r", "usd", "EUR"} == groups
    converted = by_key(prepare.convert_currency(tx, rates(spark)).collect(), "order_date")
    assert {converted[D(2020, 1, d)]["currency"] for d in (1, 2, 3)} == {"INR"}
    assert converted[D(2020, 1, 4)]["sales_amount_inr"] == Decimal("150.00")
    assert converted[D(2020, 1, 5)]["sales_amount_inr"] is None


def test_rate_in_force_with_and_without_broadcast(spark):
    fx = rates(spark, [("USD", D(2020, 1, 1), "70"), ("USD", D(2020, 2, 1), "71.005")])
    tx = txn(spark, [("C1", "P1", "M1", D(2019, 12, 31), 1, 1, "USD"),
                     ("C1", "P1", "M1", D(2020, 1, 31), 1, 1, "USD"),
                     ("C1", "P1", "M1", D(2020, 2, 1), 1, 1, "USD"),
                     ("C1", "P1", "M1", D(2021, 6, 1), 1, 1, "USD")])
    want = {D(2019, 12, 31): None, D(2020, 1, 31): Decimal("70.00"),
            D(2020, 2, 1): Decimal("71.01"), D(2021, 6, 1): Decimal("71.01")}
    for own in (F.broadcast(fx), fx.hint("merge")):
        rows = prepare.with_rupee_amount(tx, own).collect()
        assert {r["order_date"]: r["sales_amount_inr"] for r in rows} == want


def test_duplicate_survivor(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "USD"),
                     ("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR\r"),
                     ("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C2", "P1", "M1", D(2020, 1, 1), 1, 10, " "),
                     ("C2", "P1", "M1", D(2020, 1, 1), 1, 10, None),
                     ("C3", "P1", "M1", None, None, None, ""),
                     ("C3", "P1", "M1", None, None, None, "\r")])
    rows = by_key(prepare.remove_duplicates(tx).collect(), "customer_code")
    assert rows["C1"]["currency"] == "INR"
    assert rows["C2"]["currency"] is None
    assert rows["C3"]["currency"] == ""
    clean = prepare.clean_sales(tx, rates(spark)).collect()
    assert [(r["customer_code"], r["currency"]) for r in clean] == [("C1", "INR")]


def test_unit_prices(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C1", "P1", "M1", D(2020, 1, 2), 3, 60, "INR"),
                     ("C1", "P1", "M1", D(2020, 1, 3), 0, 10, "INR")])
    assert profile.yearly_snapshot(tx).first()["avg_unit_price"] == 20.0
    pm = products(spark, [("P1", "Own Brand")])
    assert pr.product_performance(tx, pm).first()["avg_unit_price"] == 15.0


def test_null_customer_in_churn_and_cohorts(spark):
    tx = txn(spark, [(None, "P1", "M1", D(2019, 1, 1), 1, 10, "INR"),
                     ("C2", "P1", "M1", D(2020, 1, 1), 1, 10, "INR")])
    churn = cu.yearly_churn(tx).collect()
    assert [(r["period"], r["churned"]) for r in churn] == [("2019-2020", 1)]
    cohorts = cu.cohort_retention(tx).collect()
    assert [(r["cohort_year"], r["cohort_size"]) for r in cohorts] == [(2020, 1)]


def test_cohort_gap_is_null_not_zero(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2017, 1, 1), 1, 10, "INR"),
                     ("C1", "P1", "M1", D(2019, 1, 1), 1, 10, "INR")])
    row = cu.cohort_retention(tx).first()
    counts = (row["cohort_size"], row["active_1"], row["active_2"], row["active_3"])
    assert counts == (1, None, 1, None)
    assert row["retention_2_pct"] == 100.0 and row["retention_1_pct"] is None


def test_zone_shares_with_ties(spark):
    mm = markets(spark, [("M1", "A1", "A"), ("M2", "A2", "A"), ("M3", "B1", "B")])
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, 30, "INR"),
                     ("C1", "P1", "M2", D(2020, 1, 1), 1, 30, "INR"),
                     ("C1", "P1", "M3", D(2020, 1, 1), 1, 40, "INR")])
    rows = by_key(mk.market_share(tx, mm, 2020).collect(), "market_name")
    assert [rows[n]["cumulative_zone_share_pct"] for n in ("A1", "A2", "B1")] == [60.0, 60.0, 40.0]


def test_quantity_thresholds(spark):
    mm = markets(spark, [("M1", "One", "North"), ("M2", "Two", "South"), ("M3", "Three", None)])
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 1, 1), 4999, 10, "INR"),
                     ("C1", "P1", "M2", D(2020, 1, 1), 5000, 10, "INR")])
    listed = [r["market_name"] for r in mk.underperforming_markets(tx, mm, 2020).collect()]
    assert listed == ["One"]
    star = prepare.build_sales_star(prepare.clean_sales(tx, rates(spark)), markets=mm)
    status = by_key(measures.measure_market_status(star, mm).collect(), "market_code")
    assert [status[m]["market_status"] for m in ("M1", "M2", "M3")] == ["LOW", "LOW", "NO SALES"]


def test_orphan_products(spark):
    pm = products(spark, [("P1", "Own Brand"), ("P2", None), ("P3", "")])
    tx = txn(spark, [("C1", None, "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C1", "", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C1", "PX", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C1", "P2", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C1", "P3", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR")])
    row = pr.orphan_product_audit(tx, pm).first()
    assert (row["transaction_count"], row["affected_products"]) == (4, 3)


def _star(spark, rows, zone="North"):
    mm = markets(spark, [("M1", "One", zone), ("M2", "Two", zone)])
    tx = txn(spark, rows)
    clean = prepare.convert_currency(tx, rates(spark))
    return prepare.build_sales_star(clean, markets=mm), prepare.calendar_years(tx)


def test_previous_year_keeps_leap_day(spark):
    star, years = _star(spark, [("C1", "P1", "M1", D(2020, 2, 29), 1, 10, "INR"),
                                ("C2", "P1", "M1", D(2021, 2, 1), 1, 10, "INR")])
    rows = by_key(measures.measure_customers_previous_year(star, years).collect(), "year")
    assert rows[2021]["customers_previous_year"] == 1


def test_churn_measure_can_go_negative(spark):
    star, years = _star(spark, [("C1", "P1", "M1", D(2019, 1, 1), 1, 0, "INR"),
                                ("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR")])
    churned = by_key(measures.measure_churned_customers(star, years).collect(), "year")
    rate = by_key(measures.measure_churn_rate(star, years).collect(), "year")
    assert churned[2020]["churned_customers"] == -1 and rate[2020]["churn_rate"] == 0.0
    raw = txn(spark, [("C1", "P1", "M1", D(2019, 1, 1), 1, 0, "INR"),
                      ("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR")])
    assert cu.yearly_churn(raw).first()["churned"] == 0


def test_byte_exact_codes(spark):
    tx = txn(spark, [("c1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR")])
    star, _ = _star(spark, [])
    assert dict(profile.dataset_overview(tx).collect())["Total Customers"] == "2"


def test_tenure_counts_month_boundaries(spark):
    star, _ = _star(spark, [("C1", "P1", "M1", D(2020, 1, 31), 1, 50, "INR"),
                            ("C1", "P1", "M1", D(2020, 2, 1), 1, 50, "INR")])
    row = measures.measure_customer_ltv(star).first()
    assert (row["tenure_months"], row["customer_ltv"]) == (2, 50.0)


def test_tier_bounds_are_strict(spark):
    star, _ = _star(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, "1000000.00", "INR"),
                            ("C2", "P1", "M1", D(2020, 1, 1), 1, "1000000.01", "INR")])
    tiers = by_key(measures.measure_customer_tier(star).collect(), "customer_code")
    assert (tiers["C1"]["customer_tier"], tiers["C2"]["customer_tier"]) == ("Regular", "Bronze")


def test_market_share_ignores_market_filter_in_total(spark):
    star, _ = _star(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, 30, "INR"),
                            ("C1", "P1", "M2", D(2020, 1, 1), 1, 70, "INR")])
    rows = measures.measure_market_share(star, by=("year",),
                                         market_where=F.col("market_code") == "M1").collect()
    assert rows[0]["market_share"] == 0.3


def test_inr_measures(spark):
    star, _ = _star(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, 100, "INR"),
                            ("C1", "P1", "M1", D(2020, 1, 2), 1, 2, "USD")])
    assert measures.measure_revenue(star).first()["revenue"] == Decimal("102.00")
    assert measures.measure_revenue_inr(star).first()["revenue_inr"] == Decimal("250.00")
    assert dashboard.kpi_summary(star).first()["total_revenue_inr"] == Decimal("250.00")


def test_empty_fact(spark):
    tx = txn(spark, [])
    overview = dict(profile.dataset_overview(tx).collect())
    assert overview["Total Transactions"] == "0" and overview["Date Range - Min"] is None
    assert all(v is None for v in profile.data_quality_counts(tx).first())
    row = cu.active_customers_30d(tx, "2020-06-30").first()
    assert row["active_customers"] == 0 and row["revenue"] is None
    assert prepare.calendar_dimension(tx).count() == 0


def test_half_up_percent_is_exact(spark):
    pairs = [(1, 8, 12.5), (1, 800, 0.13), (-1, 800, -0.13), (2, 3, 66.67), (0, 5, 0.0),
             (5, 0, None), (Decimal("0.01"), Decimal("0.08"), 12.5),
             (Decimal("-1.005"), Decimal("100"), -1.01)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(half_up_percent(F.col("a").cast("decimal(20,4)"),
                                                   F.col("b").cast("decimal(20,4)"))).collect()]
    assert got == [p[2] for p in pairs]


def test_single_year_has_no_churn_pairs(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2020, 1, 1), 1, 10, "INR"),
                     ("C2", "P1", "M1", D(2020, 5, 1), 1, 10, "INR")])
    assert cu.yearly_churn(tx).count() == 0


def test_market_expansion_candidates(spark):
    tx = txn(spark, [("C1", "P1", "M1", D(2019, 3, 1), 1, 100, "INR"),
                     ("C1", "P1", "M2", D(2019, 3, 1), 1, 100, "INR"),
                     ("C1", "P1", "M1", D(2020, 3, 1), 1, 900, "INR"),    # rich and growing
                     ("C2", "P1", "M1", D(2020, 3, 1), 1, 900, "INR"),
                     ("C1", "P1", "M2", D(2020, 3, 1), 1, 100, "INR"),    # flat
                     ("C3", "P1", "M3", D(2020, 3, 1), 1, 5000, "INR"),   # new market
                     ("C1", "P1", "M4", D(2020, 3, 1), 1, 10, "INR"),     # alone in its zone
                     ("C1", "P1", "M5", D(2020, 3, 1), 1, 10, "INR"),     # NULL zone
                     ("C1", "P1", "M9", D(2020, 3, 1), 1, 10, "INR")])    # unknown market
    mkts = markets(spark, [("M1", "One", "North"), ("M2", "Two", "North"),
                           ("M3", "Three", "North"), ("M4", "Four", "South"),
                           ("M5", "Five", None)])
    star = prepare.build_sales_star(prepare.clean_sales(tx, rates(spark)), markets=mkts)
    rows = mk.market_expansion_candidates(star).collect()
    assert "M9" not in {r["market_code"] for r in rows}
    got = {(r["year"], r["market_code"]): r for r in rows}
    m1 = got[(2020, "M1")]
    assert (m1["active_customers"], m1["customers_previous_year"]) == (2, 1)
    assert m1["customer_growth_pct"] == 100.0 and m1["revenue_per_customer"] == 900.0
    assert m1["zone_median_revenue_per_customer"] == 900.0      # of 900, 100 and 5000
    assert m1["zone_median_customer_growth_pct"] == 50.0        # of 100 and 0; M3 has none
    assert not m1["is_candidate"]                               # not above the revenue median
    assert got[(2020, "M3")]["customer_growth_pct"] is None
    assert not got[(2020, "M3")]["is_candidate"]
    assert got[(2019, "M1")]["customers_previous_year"] == 0
    for code in ("M4", "M5"):                                   # a zone of one beats no median
        assert not got[(2020, code)]["is_candidate"]
    assert got[(2020, "M5")]["zone"] is None
