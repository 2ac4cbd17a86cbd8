"""Medians, price checks, baskets and churn risk, on made-up sales."""

import datetime as dt
import itertools
import random
import statistics
from decimal import Decimal

import pytest

from salescope.functions.medians import middle_sums
from salescope.operators import baskets, churn_risk, prepare, prices
from tests.frames import D, rates, txn


def clean(spark, rows):
    """rows: (customer, product, date, qty, amount[, currency])."""
    return prepare.clean_sales(txn(spark, [(c, p, "M1", day, qty, amount, *(rest or ["INR"]))
                                           for c, p, day, qty, amount, *rest in rows]), rates(spark))


def test_middle_sums_equal_sorted_medians(spark):
    rng = random.Random(5)
    groups = {"one": [7], "two": [0, 10 ** 17], "same": [3] * 9, "far": [1] * 50 + [10 ** 17] * 50,
              "close": [10 ** 9 + n for n in range(1001)], "zeros": [0, 0, 0, 5]}
    groups |= {f"r{n}": [rng.choice([rng.randrange(20), rng.randrange(10 ** 6)]) for _ in range(rng.randrange(1, 60))]
               for n in range(30)}
    rows = [(key, value, len(list(same))) for key, values in groups.items()
            for value, same in itertools.groupby(sorted(values))]
    found = middle_sums(spark.createDataFrame(rows, "key string, value long, count long"), "key", "value")
    assert {r.key: r.middle_sum for r in found.collect()} == {
        key: statistics.median_low(values) + statistics.median_high(values) for key, values in groups.items()}


def test_prices_beyond_the_limit_only(spark):
    """Prices 8, 9, 11, 12 and 25: the median is 11 and the usual deviation 2."""
    day = D(2020, 1, 1)
    sold = clean(spark, [("C", "P", day, 1, 8), ("C", "P", day, 2, 18), ("C", "P", day, 1, 11), ("C", "P", day, 3, 36),
                         ("C", "P", day, 1, 25), ("C", "P", day, 1, 9999, "EUR"),
                         ("C", "SAME", day, 1, 5), ("C", "SAME", day, 2, 10), ("C", "SAME", day, 3, 15), ("C", "SAME", day, 3, "15.02"),
                         ("C", "ONCE", day, 7, 3)])
    found = {r.product_code: r for r in prices.suspicious_sales_prices(sold, 5).collect()}
    assert set(found) == {"P", "SAME"}
    assert (found["P"].unit_price, found["P"].usual_price, found["P"].usual_deviation) == (25, 11, 2)
    # 15.02 by 3 is 5.01 after rounding.
    assert (found["SAME"].unit_price, found["SAME"].usual_deviation) == (Decimal("5.01"), 0)
    assert [r.product_code for r in prices.suspicious_sales_prices(sold, 7).collect()] == ["SAME"]
    assert prices.suspicious_sales_prices(sold.limit(0)).count() == 0


def test_middle_sums_of_values_in_several_rows(spark):
    rows = [("a", 4, 2), ("a", 4, 1), ("a", 9, 1), ("a", 1, 1), ("a", 9, 3), ("b", 2, 1), ("b", 2, 1), ("b", 7, 2)]
    found = middle_sums(spark.createDataFrame(rows, "key string, value long, count long"), "key", "value")
    assert {r.key: r.middle_sum for r in found.collect()} == {"a": 13, "b": 9}


def test_prices_are_compared_without_sorting_the_sales(spark):
    """Sorted by product, all sales of a task would have to lie in its memory."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sold = clean(spark, [("C", "P", D(2020, 1, 1), 1, price) for price in (8, 9, 25)]).checkpoint()
        plan = prices.suspicious_sales_prices(sold)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sales_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in sales_join


@pytest.mark.parametrize("share", [0.05, 0.1, 0.25])
def test_baskets_equal_counting_all_pairs(spark, share):
    rng = random.Random(8)
    rows = [(f"C{rng.randrange(8)}", f"p{min(rng.randrange(12), rng.randrange(12))}", D(2020, rng.randrange(1, 6), rng.randrange(1, 28)), 1, 5)
            for _ in range(150)]
    bought = {}
    for customer, product, day, *_ in rows:
        bought.setdefault((customer, day.month), set()).add(product)
    with_any = {p: sum(p in basket for basket in bought.values()) for p in {r[1] for r in rows}}
    expected = {}
    for a, b in itertools.combinations(sorted(with_any), 2):
        both = sum({a, b} <= basket for basket in bought.values())
        if both and both >= Decimal(str(share)) * len(bought):
            expected[a, b] = (both, both / len(bought), both / with_any[a], both / with_any[b],
                              both * len(bought) / with_any[a] / with_any[b])
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.products_bought_together(clean(spark, rows), share).collect()}
    assert set(found) == set(expected)
    assert all(found[pair] == pytest.approx(expected[pair]) for pair in found)


def test_a_share_equal_to_the_support_is_enough(spark):
    rows = [(f"C{n}", "A", D(2020, 1, 1), 1, 5) for n in range(200)] + [("C0", "B", D(2020, 1, 9), 1, 5)]
    assert [tuple(r)[:3] for r in baskets.products_bought_together(clean(spark, rows), 0.005).collect()] == [("A", "B", 1)]
    assert baskets.products_bought_together(clean(spark, rows), 0.0051).count() == 0
    assert baskets.products_bought_together(clean(spark, rows).limit(0)).count() == 0


def regular_and_lapsing(first, last):
    """Made-up customers: 30 buy every ten days, 30 others stop at some date for good."""
    days = [first + dt.timedelta(days=n) for n in range(0, (last - first).days, 10)]
    return [(f"R{n}", "P", day, 1, 5) for n in range(30) for day in days] + [
        (f"L{n}", "P", day, 1, 5) for n in range(30) for day in days[:len(days) * (n + 10) // 40]]


def test_churn_is_predicted_from_the_past_alone(spark):
    as_of = D(2020, 4, 1)
    rows = regular_and_lapsing(D(2018, 1, 1), D(2020, 7, 1))
    sold, past = clean(spark, rows), clean(spark, [row for row in rows if row[2] < as_of])
    predicted = churn_risk.predict_customer_churn(sold, as_of).checkpoint()
    full = {r.customer_code: r for r in predicted.collect()}
    known = {r.customer_code: r for r in churn_risk.predict_customer_churn(past, as_of).collect()}
    assert full.keys() == known.keys() and all(r.churned for r in known.values())
    assert all(full[code].churn_probability == pytest.approx(known[code].churn_probability, abs=1e-6) for code in full)
    assert not any(full[f"R{n}"].churned for n in range(30)) and any(r.churned for r in full.values())
    errors = churn_risk.churn_accuracy(predicted, sold, as_of).first()
    assert errors.prediction_error < min(errors.share_error, errors.silence_error)


def test_churn_without_anything_to_learn_from(spark):
    """Every known earlier outcome is the same. The year before a date is 365 days long."""
    sold = clean(spark, [("C1", "P", D(2020, 3, 31), 1, 5), ("C2", "P", D(2020, 3, 30), 1, 5), ("C2", "P", D(2020, 6, 29), 1, 5),
                         ("C1", "P", D(2020, 6, 30), 1, 5), ("C3", "P", D(2020, 4, 1), 1, 5), ("C4", "P", D(2019, 4, 2), 1, 5),
                         ("C5", "P", D(2019, 4, 1), 1, 5)])
    found = {r.customer_code: tuple(r)[1:] for r in churn_risk.predict_customer_churn(sold, "2020-04-01").collect()}
    assert {code: churned for code, (_, churned) in found.items()} == {"C1": True, "C2": False, "C4": True}
    assert all(0 <= probability <= 1 for probability, _ in found.values())
    assert churn_risk.predict_customer_churn(sold.limit(0), "2020-04-01").count() == 0
