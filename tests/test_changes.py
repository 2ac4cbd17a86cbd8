"""Reports on change over time, on sales made up so that the results can be worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from salescope.operators import activity, companies, forecast, periods, prepare, revisions
from tests.frames import D, customers, markets, rates, txn


def sale(customer, day, amount=10, qty=1, product="P1", market="M1", currency="INR", loaded=dt.datetime(2021, 1, 1)):
    return customer, product, market, day, qty, amount, currency, loaded


def clean(spark, rows):
    return prepare.clean_sales(txn(spark, rows), rates(spark))


@pytest.mark.parametrize("first, last, expected", [
    (D(2020, 1, 15), D(2020, 3, 10), (D(2019, 1, 15), D(2019, 3, 10))),
    (D(2020, 2, 29), D(2020, 3, 1), (D(2019, 2, 28), D(2019, 3, 1))),
    (D(2020, 2, 1), D(2020, 2, 29), (D(2019, 2, 1), D(2019, 2, 28))),
    (D(2021, 2, 28), D(2021, 2, 28), (D(2020, 2, 28), D(2020, 2, 29))),
    (D(2020, 2, 28), D(2020, 2, 28), (D(2019, 2, 28), D(2019, 2, 28)))])
def test_the_same_days_a_year_before(first, last, expected):
    assert periods.year_before(first, last) == expected


def test_a_range_that_ends_before_it_starts():
    with pytest.raises(ValueError):
        periods.year_before("2020-02-02", "2020-02-01")


def test_leap_day_against_the_year_before(spark):
    """28 February 2019 belongs to the earlier period of a range from 29 February 2020 on."""
    star = prepare.build_sales_star(
        clean(spark, [sale("C1", D(2019, 2, 28), 100, 2), sale("C2", D(2019, 3, 1), 50), sale("C1", D(2019, 2, 27), 999),
                      sale("C2", D(2020, 2, 29), 75, 3, market="M2"), sale("C2", D(2020, 2, 28), 999)]),
        markets=markets(spark, [("M1", "Alpha", "North"), ("M2", "Beta", None)]))
    found = {(r.zone, r.is_total): r for r in periods.period_vs_last_year(star, "2020-02-29", "2020-03-01").collect()}
    total, north, none = found[None, True], found["North", False], found[None, False]
    assert len(found) == 3
    assert (total.revenue_inr, total.revenue_inr_prior, total.revenue_growth_pct) == (75, 150, -50.0)
    assert (total.sales_qty, total.sales_qty_prior, total.active_customers, total.active_customers_prior) == (3, 3, 1, 2)
    # C2 left the northern zone, but not the company.
    assert (total.churned_customers, total.churn_rate, north.churned_customers, north.churn_rate) == (1, 0.5, 2, 1.0)
    assert (none.revenue_growth_pct, none.churn_rate, none.active_customers) == (None, 0.0, 1)


def test_drivers_add_up(spark):
    old, new = D(2019, 3, 1), D(2020, 3, 1)
    found = periods.revenue_change_drivers(clean(spark, [
        sale("LOST", old, 70), sale("WON", new, 90),
        sale("C1", old, 100, 10), sale("C1", new, 180, 12), sale("C1", old, 30, product="P2"), sale("C1", new, 5, product="P3")]),
        "2020-01-01", "2020-06-30").first()
    assert (found.revenue_prior, found.revenue_current, found.revenue_change) == (200, 275, 75)
    assert (found.lost_customers, found.new_customers, found.range_change) == (-70, 90, -25)
    # Two more at the old price of 10, then 12 at 5 more each.
    assert (found.quantity_effect, found.price_effect) == pytest.approx((20, 60))


def test_revisions_equal_a_clean_of_what_was_loaded(spark):
    day = D(2020, 1, 5)
    rows = [sale("C1", day, 10, currency="USD", loaded=dt.datetime(2020, 1, 31, 23, 59)),
            sale("C1", day, 10, currency="INR", loaded=dt.datetime(2020, 3, 1)),     # a smaller currency
            sale("C1", day, 10, currency="USD", loaded=dt.datetime(2020, 4, 2)),     # sent again
            sale("C2", day, 5, currency=" ", loaded=dt.datetime(2020, 1, 9)),        # no currency yet
            sale("C2", day, 5, loaded=dt.datetime(2020, 4, 30)),
            sale("C3", D(2020, 3, 2), 7, loaded=dt.datetime(2020, 2, 1)),            # loaded ahead
            sale("C4", day, -1, loaded=dt.datetime(2020, 5, 1))]
    raw = txn(spark, rows)
    found = {(r.order_month, r.as_of_month): r for r in revisions.revenue_revisions(raw, rates(spark)).collect()}
    assert len(found) == 5 + 3
    for (order_month, as_of), row in found.items():
        known = [r for r in rows if r[7].date().replace(day=1) <= as_of]
        same = [r for r in clean(spark, known).collect() if r.order_date.replace(day=1) == order_month]
        assert (row.transaction_count, row.revenue_inr) == (len(same), sum(r.sales_amount_inr for r in same))
    january = [found[D(2020, 1, 1), D(2020, month, 1)].share_of_final for month in range(1, 6)]
    assert january == [50.0, 50.0, 10 / 15, 1.0, 1.0]


def test_a_long_chain_is_one_company(spark):
    """Names and codes link 60 codes in a row: A00 and a00 by code, a00 and A01 by name, and so on."""
    master = [(f"A{n:02}", f"Name  {n}") for n in range(30)] + [(f"a{n:02} ", f" name {n + 1}\r") for n in range(30)]
    master += [("B1", None), ("B2", ""), ("B3", " "), ("C1", "Other")]
    sold = clean(spark, [sale("A05", D(2020, 1, 1), 3), sale("a29 ", D(2020, 1, 1), 4), sale("\ta07", D(2020, 1, 1), 5),
                         sale("x", D(2020, 1, 1), 6), sale("X", D(2020, 1, 1), 7)])
    found = {r.customer_code: r for r in companies.consolidate_customers(sold, customers(spark, master)).collect()}
    assert len(found) == 60 + 4 + 3
    chain = [r for r in found.values() if r.customer_code.strip().lower().startswith("a")]
    assert {(r.company_code, r.company_revenue_inr) for r in chain} == {("A00", Decimal(12))} and len(chain) == 61
    assert not found["\ta07"].in_master and found["A05"].revenue_inr == 3
    assert all(found[code].company_code == code for code in ("B1", "B2", "B3", "C1"))
    assert found["x"].company_code == "X" and found["x"].company_revenue_inr == 13


def test_later_sales_never_change_a_forecast(spark):
    past = [sale(f"C{n}", D(2018 + n // 12, n % 12 + 1, 3), 100 + 10 * (n % 12), market="M1") for n in range(24)]
    past += [sale("C1", D(2019, 12, 31), 40, market="M2")]
    later = [sale("C1", D(2020, 1, 1), 5000, market="M1"), sale("C1", D(2020, 2, 1), 5000, market="M3")]
    known, full = (forecast.forecast_market_revenue(clean(spark, rows), "2020-01-01", 3).collect() for rows in (past, past + later))
    assert {(r.market_code, r.month): r.forecast_inr for r in known} == {(r.market_code, r.month): r.forecast_inr for r in full}
    assert len(full) == 6 and all(r.forecast_inr >= 0 for r in full)
    assert {r.actual_inr for r in known} == {0} and sum(r.actual_inr for r in full) == 5000


def test_forecast_follows_clear_seasons(spark):
    """A season that repeats every year is found by the backtest."""
    rows = [sale("C1", D(year, month, 1), 1000 if month <= 6 else 10) for year in (2016, 2017, 2018, 2019) for month in range(1, 13)]
    found = forecast.forecast_market_revenue(clean(spark, rows), "2020-01-01", 12).collect()
    expected = {r.month.month: r.forecast_inr for r in found}
    assert min(expected[m] for m in range(1, 7)) > 5 * max(expected[m] for m in range(7, 13))


def test_rolling_customers_and_revenue(spark):
    raw = txn(spark, [sale("C1", D(2020, 1, 1), 1), sale("C1", D(2020, 1, 3), 2), sale("C1", D(2020, 1, 3), 2), sale(None, D(2020, 1, 5), 4),
                      sale("", D(2020, 1, 5), None), sale("C2", D(2020, 1, 10), 8), sale("C1", None, 99)])
    found = {r.day.day: tuple(r)[1:] for r in activity.rolling_active_customers(raw, (2, 3)).collect()}
    assert sorted(found) == list(range(1, 11))
    assert found[1] == (1, 1, 1, 1) and found[3] == (1, 5, 1, 5) and found[5] == (2, 8, 2, 8)
    assert found[6] == (1, 4, 2, 8) and found[9] == (0, None, 0, None) and found[10] == (1, 8, 1, 8)


def test_decline_is_dated_and_flat_series_are_not(spark):
    months = [D(2019, month, 1) for month in range(1, 13)]
    rows = [sale("DROP", day, 100 if day.month < 8 else 20, market="M1") for day in months]
    rows += [sale("FLAT", day, 50, market="M2") for day in months] + [sale("RISE", day, 10 * day.month, market="M2") for day in months]
    rows += [sale("ONCE", D(2019, 1, 9), 5, currency="EUR", market="M3")]
    found = {r.code: r for r in activity.decline_onset(clean(spark, rows), "2019-01-01", "2019-12-01").collect()}
    drop = found["DROP"]
    assert (drop.level, drop.decline_start, drop.monthly_before, drop.monthly_after) == ("customer", D(2019, 8, 1), 100, 20)
    assert drop.explained_share == pytest.approx(1) and drop.is_decline and found["M1"].is_decline
    assert all(found[code].decline_start is None and not found[code].is_decline for code in ("FLAT", "RISE", "ONCE", "M2", "M3"))
