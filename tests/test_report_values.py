"""Reports, measures and dashboard datasets on rows small enough to work out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from salescope.operators import customers as cu
from salescope.operators import dashboard, markets as mk, measures, prepare, products as pr
from salescope.operators import profile, trends
from tests.frames import D, customers, markets, products, rates, txn


def sale(customer, day, amount=10, qty=1, product="P1", market="M1", currency="INR"):
    return customer, product, market, day, qty, amount, currency


@pytest.fixture(scope="module")
def star(spark):
    """Two years, two known markets and an unknown one; C3 and P3 are in no master table."""
    tx = txn(spark, [sale("C1", D(2019, 2, 1), 100, 2), sale("C2", D(2019, 5, 1), 50, 1),
                     sale("C1", D(2020, 2, 1), 60, 3, "P2"), sale("C3", D(2020, 2, 9), 40, 4, "P3", "M2"),
                     sale("C2", D(2020, 7, 1), 50, 5, market="M9")])
    return prepare.build_sales_star(
        prepare.clean_sales(tx, rates(spark)), customers(spark, [("C1", "One"), ("C2", "Two")]),
        products(spark, [("P1", "Own"), ("P2", "Bought")]),
        markets(spark, [("M1", "Alpha", "North"), ("M2", "Beta", "South")])).cache()


def test_each_rule_rejects_its_row_and_repeats_stay(spark):
    day = D(2020, 1, 1)
    good = sale("C1", day)
    bad = [sale("", day), sale("C1", day, product=None), sale("C1", day, market=""),
           sale("C1", None), sale("C1", day, qty=0), sale("C1", day, amount=-1),
           sale("C1", day, currency=" ")]
    rows = prepare.filter_invalid(txn(spark, [good, good, *bad])).collect()
    assert len(rows) == 2 and all(r["sales_qty"] == 1 for r in rows)


def test_calendar_covers_whole_years(spark):
    tx = txn(spark, [sale("C1", D(2019, 12, 31)), sale("C1", D(2020, 3, 1)), sale("C1", None)])
    days = sorted(tuple(r) for r in prepare.calendar_dimension(tx).collect())
    assert len(days) == 365 + 366
    assert days[0] == (D(2019, 1, 1), 2019, 1, "January")
    assert (D(2020, 2, 29), 2020, 2, "February") in days


def test_quality_counts(spark):
    day = D(2020, 1, 1)
    tx = txn(spark, [sale("C1", day), sale("C1", day, product=""), sale("C1", day, product=None),
                     sale("C1", day, market=""), sale("C1", day, qty=0), sale("C1", day, qty=-2),
                     sale("C1", day, qty=-3), sale("C1", day, amount=0), sale("C1", day, currency="")])
    row = profile.data_quality_counts(tx).first()
    assert (row["missing_product"], row["missing_market"], row["zero_negative_qty"],
            row["zero_negative_amount"], row["missing_currency"]) == (2, 1, 3, 1, 1)


def test_active_customers_of_a_year_and_its_months(spark):
    tx = txn(spark, [sale("C1", D(2020, 1, 1), 10, 1), sale("C1", D(2020, 1, 31), 30, 2),
                     sale("C2", D(2020, 12, 31), 20, 3), sale("C3", D(2021, 1, 1), 99, 9)])
    assert tuple(cu.active_customers_in_year(tx, 2020).first()) == (
        "Active Customers 2020", 2, Decimal("60.00"), 6, 20.0)
    assert [tuple(r) for r in cu.monthly_active_customers(tx, 2020).collect()] == [
        (1, "January", 1, Decimal("40.00"), 3, 20.0), (12, "December", 1, Decimal("20.00"), 3, 20.0)]


def test_profile_bands_at_their_bounds(spark):
    as_of = D(2020, 12, 31)
    bands = {30: "Active - Last 30 Days", 31: "Active - Last 90 Days", 90: "Active - Last 90 Days",
             91: "Lapsed - 6 Months", 180: "Lapsed - 6 Months", 181: "Lapsed - 1 Year",
             365: "Lapsed - 1 Year", 366: "Churned"}
    tiers = {30: ("1000000", "Regular"), 31: ("1000000.01", "Bronze"), 90: ("5000000", "Bronze"),
             91: ("5000000.01", "Silver"), 180: ("10000000", "Silver"), 181: ("10000000.01", "Gold"),
             365: ("50000000", "Gold"), 366: ("50000000.01", "Platinum")}
    tx = txn(spark, [sale(f"C{n}", as_of - dt.timedelta(n), tiers[n][0]) for n in bands])
    names = customers(spark, [(f"C{n}", "x") for n in bands])
    rows = {r["days_since_last"]: r for r in cu.customer_profiles(tx, names, "2020-12-31").collect()}
    assert {n: r["recency_status"] for n, r in rows.items()} == bands
    assert {n: r["revenue_tier"] for n, r in rows.items()} == {n: t for n, (_, t) in tiers.items()}


def test_churn_list_and_status(spark):
    tx = txn(spark, [sale("C1", D(2019, 12, 31), 100), sale("C2", D(2019, 1, 1)), sale("C2", D(2020, 1, 1)),
                     sale("C3", D(2020, 6, 1)), sale("C4", D(2018, 6, 1)), sale("C5", D(2019, 6, 1))])
    names = customers(spark, [(f"C{n}", f"name {n}") for n in range(1, 5)])  # C5 is unknown
    lost = cu.churned_customer_list(tx, names, 2020, "2020-01-10").collect()
    assert [(r["customer_code"], r["days_since_last"], r["revenue_lost"]) for r in lost] == [
        ("C1", 10, Decimal("100.00"))]
    status = cu.customer_churn_status(tx, names, 2020, "2020-01-10").collect()
    assert {r["customer_code"]: r["churn_status"] for r in status} == {
        "C1": "Churned in 2020", "C2": "Retained", "C3": "Reactivated", "C4": "Other"}


def test_top_decliners_with_a_tie(spark):
    before = {"C0": 100, "C1": 100, "C2": 100, "C3": 50}
    after = {"C0": 40, "C1": 40, "C3": 80, "C4": 10}
    tx = txn(spark, [sale(c, D(2019, 1, 1), a) for c, a in before.items()]
             + [sale(c, D(2020, 1, 1), a) for c, a in after.items()])
    names = customers(spark, [(f"C{n}", "x") for n in range(5)])
    rows = cu.top_declining_customers(tx, names, 2020, n=3).collect()
    assert [(r["rank_no"], r["customer_code"], r["change_pct"]) for r in rows] == [
        (1, "C2", -100.0), (2, "C0", -60.0), (3, "C1", -60.0)]


def test_market_and_product_ranks(spark):
    day = D(2020, 1, 1)
    tx = txn(spark, [sale("C1", day, 60, 1, "P1", "M1"), sale("C2", day, 40, 1, "P2", "M1"),
                     sale("C1", day, 100, 5, "P2", "M2"), sale("C1", day, 50, 5, "P3", None)])
    found = {r["market_code"]: r for r in mk.market_performance(
        tx, markets(spark, [("M1", "Alpha", "North")])).collect()}
    assert {m: (r["revenue_rank"], r["quantity_rank"]) for m, r in found.items()} == {
        "M1": (1, 3), "M2": (1, 1), None: (3, 1)}
    first = found["M1"]
    assert (first["unique_customers"], first["transaction_count"], first["total_revenue"],
            first["avg_unit_price"], first["zone"]) == (2, 2, Decimal("100.00"), 50.0, "North")
    ranks = pr.product_performance(tx, products(spark, [("P1", "Own")])).collect()
    assert {r["product_code"]: (r["revenue_rank"], r["unique_markets"]) for r in ranks} == {
        "P2": (1, 2), "P1": (2, 1), "P3": (3, 0)}


def test_decline_status_is_judged_before_rounding(spark):
    tx = txn(spark, [sale("C1", D(2020, month, 1), amount) for month, amount in
                     ((1, "1000"), (2, "900"), (3, "809.99"), (4, "809.99"), (5, "809.98"))])
    rows = trends.monthly_decline_status(tx, 2020).collect()
    assert [r["status"] for r in rows] == ["GROWTH", "DECLINE", "CRITICAL", "GROWTH", "DECLINE"]
    assert rows[2]["change_pct"] == -10.0


def test_quantity_and_customer_measures(star, spark):
    def rows(df):
        return {tuple(r)[:2]: r[2] for r in df.collect()}

    assert rows(measures.measure_sales_qty(star)) == {
        (2019, "North"): 3, (2020, "North"): 3, (2020, "South"): 4, (2020, None): 5}
    assert rows(measures.measure_active_customers(star)) == {
        (2019, "North"): 2, (2020, "North"): 1, (2020, "South"): 1, (2020, None): 1}
    years = spark.createDataFrame([(2019,), (2020,)], "year int")
    assert rows(measures.measure_customers_current_year(star, years)) == {
        (2019, "North"): 2, (2020, "North"): 1, (2020, "South"): 1, (2020, None): 1}


def test_dashboard_datasets(star, spark):
    by_customer = dashboard.revenue_by_customer(star, customers(spark, [("C1", "One"), ("C2", "Two")]))
    assert {tuple(r) for r in by_customer.collect()} == {
        ("C1", "One", Decimal("160.00")), ("C2", "Two", Decimal("100.00")), ("C3", None, Decimal("40.00"))}
    assert [r["customer_code"] for r in dashboard.top_customers(by_customer, 2).collect()] == ["C1", "C2"]
    best = dashboard.top_products(star, products(spark, [("P1", "Own"), ("P2", "Bought")]), 3).collect()
    assert [tuple(r) for r in best] == [(1, "P1", "Own", Decimal("200.00")),
                                        (2, "P2", "Bought", Decimal("60.00")),
                                        (3, "P3", None, Decimal("40.00"))]
    assert {tuple(r) for r in dashboard.quantity_by_market_zone(star).collect()} == {
        ("North", "Alpha", 6), ("South", "Beta", 4), (None, None, 5)}
    assert [tuple(r) for r in dashboard.revenue_trend(star, 2020, 2020).collect()] == [
        (D(2020, 2, 1), Decimal("100.00")), (D(2020, 7, 1), Decimal("50.00"))]


def test_year_cards_and_their_total(star):
    # C1 and C2 buy in both years and count once in the total.
    assert [tuple(r) for r in dashboard.kpis_by_year(star).collect()] == [
        (2019, False, Decimal("150.00"), 3, 2), (2020, False, Decimal("150.00"), 12, 3),
        (None, True, Decimal("300.00"), 15, 3)]


def test_concentration_and_type_mix(star):
    last = cu.customer_concentration(star, top=2).collect()[-1]
    assert (last["year"], last["customers"], last["top1_share_pct"], last["top2_share_pct"]) == (
        2020, 3, 40.0, 73.33)
    assert last["hhi"] == pytest.approx((60 ** 2 + 40 ** 2 + 50 ** 2) / 150 ** 2 * 10000)
    mix = {(r["year"], r["zone"], r["product_type"]): r["share_pct"]
           for r in pr.product_type_mix(star).collect()}
    assert mix == {(2019, "North", "Own"): 100.0, (2020, "North", "Bought"): 100.0,
                   (2020, "South", None): 100.0, (2020, None, "Own"): 100.0}


def test_load_lag_and_unknown_codes(spark):
    loaded = dt.datetime(2020, 1, 10, 23, 0, 0)
    tx = txn(spark, [(*sale("C1", D(2020, 1, 3)), loaded), (*sale("C9", D(2020, 1, 2), 5), loaded),
                     (*sale("", None), loaded)])
    assert tuple(profile.load_lag_report(tx).first()) == (D(2020, 1, 10), 3, 2, 1, 8, 1)
    report = profile.reference_integrity_report(
        tx, customers(spark, [("C1", "One")]), products(spark, [("P1", "Own")]),
        markets(spark, [("M1", "Alpha", "North")])).collect()
    assert {r[0]: tuple(r)[1:] for r in report} == {
        "customer": (1, 1, 1, Decimal("5.00")), "product": (0, 0, 0, None), "market": (0, 0, 0, None)}


def test_a_repeated_master_key_stops_the_run(spark):
    good = products(spark, [("P1", "Own")]), markets(spark, [("M1", "Alpha", "North")])
    twice = prepare.dimension_key_check(customers(spark, [("C1", "One"), ("C1", "Other")]), *good)
    with pytest.raises(prepare.DimensionKeyError, match="customer_master"):
        prepare.assert_dimension_keys(twice.collect())
    prepare.assert_dimension_keys(
        prepare.dimension_key_check(customers(spark, [("C1", "One")]), *good).collect())
