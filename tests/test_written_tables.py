"""What the jobs leave on storage: partitions, quarantines and counts. All rows are made up."""

import datetime as dt
import uuid

import pytest

from salescope.plans import cleaning_job, import_job
from salescope.schemas import IMPORT_LINES
from salescope.sources.storage import shared_root
from tests import frames

D = dt.date


@pytest.fixture
def output(spark):
    return f"{shared_root(spark)}/salescope-test/{uuid.uuid4().hex}"


def raw_sales(spark):
    return frames.txn(spark, [
        ("C1", "P1", "M1", D(2019, 12, 31), 1, "5.00", " inr "),
        ("C1", "P1", "M1", D(2019, 12, 31), 1, "5.00", "USD"),
        ("C2", "P1", "M1", D(2020, 1, 1), 2, "2.00", "USD"),
        ("C2", "P9", "M1", D(2020, 1, 2), 2, "2.00", "EUR"),
        ("C3", "P1", "M1", D(2020, 1, 1), 0, "2.00", "USD"),
        ("C3", "P1", "M1", D(2020, 1, 1), 0, "2.00", None),
        ("", "P1", "M1", None, 1, "2.00", "USD"),
        ("C4", "P1", "M1", None, 1, "2.00", "USD")])


def values(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_cleaning_writes_years_quarantine_and_summary(spark, output):
    result = cleaning_job.run_cleaning(raw_sales(spark), frames.rates(spark), output)
    for year, customers in ((2019, ["C1"]), (2020, ["C2", "C2"])):
        stored = spark.read.parquet(f"{output}/sales/outcome=clean/order_year={year}")
        assert sorted(r.customer_code for r in stored.collect()) == customers
    assert values(result.clean, "customer_code", "currency", "sales_amount_inr") == values(
        spark.createDataFrame([("C1", "INR", "5.00"), ("C2", "USD", "150.00"), ("C2", "EUR", None)],
                              "c string, k string, a string").selectExpr("c", "k", "cast(a as decimal(18,2))"), "*")
    assert values(result.quarantine, "customer_code", "rule", "row_count") == [
        ("", "missing_customer", 1), ("C3", "bad_quantity", 2), ("C4", "missing_date", 1)]
    counts = {r.stage: r.row_count for r in result.summary.collect() if r.row_count}
    assert counts == {"raw": 8, "duplicate": 2, "missing_customer": 1, "bad_quantity": 1,
                      "missing_date": 1, "clean": 3, "no_rate": 1}


def test_star_is_written_once_with_its_quarantine(spark, output):
    class Tables:
        txn_raw, rates = raw_sales(spark), frames.rates(spark)
        customers = frames.customers(spark, [("C1", "One"), ("C2", "Two")])
        products = frames.products(spark, [("P1", "Own")])
        markets = frames.markets(spark, [("M1", "Delhi", "North")])
    result = cleaning_job.run_star(Tables, output)
    assert tuple(result.clean.columns) == cleaning_job.STAR_COLUMNS
    assert values(result.clean, "customer_name", "product_type", "zone", "year", "month_name") == [
        ("One", "Own", "North", 2019, "December"), ("Two", "Own", "North", 2020, "January"),
        ("Two", None, "North", 2020, "January")]
    assert spark.read.parquet(f"{output}/sales/outcome=clean/year=2020").count() == 2
    assert result.quarantine.count() == 3


def test_nothing_to_write_reads_back_empty(spark, output):
    result = cleaning_job.run_cleaning(raw_sales(spark).limit(0), frames.rates(spark), output)
    assert result.clean.count() == result.quarantine.count() == 0
    imported = import_job.import_export_lines(spark.createDataFrame([], IMPORT_LINES), f"{output}/lines")
    assert imported.sales.count() == imported.quarantine.count() == 0
