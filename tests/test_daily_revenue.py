"""The daily revenue stream on a few made-up sales: late rows, repeats and a restart."""

import datetime as dt
import uuid
from decimal import Decimal

from salescope.sources.storage import shared_root
from salescope.streaming import daily_revenue
from tests import frames

DAY = dt.date(2020, 1, 1)


def test_late_rows_are_set_aside(spark):
    root = f"{shared_root(spark)}/salescope-test/{uuid.uuid4().hex}"
    limit = dt.datetime(2020, 1, 31)
    waves = [[("C1", "P1", "M1", DAY, 1, "2.00", "USD", limit)],
             [("C1", "P1", "M1", DAY, 1, "2.00", "INR", limit),
              ("C2", "P1", "M1", DAY, 3, "5.00", "INR", dt.datetime(2020, 1, 2)),
              ("C3", "P1", "M1", DAY, 1, "9.00", "INR", limit + dt.timedelta(seconds=1))]]
    for rows in waves:
        frames.txn(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/in")
        daily_revenue.start_daily_market_revenue(
            spark, f"{root}/in", frames.rates(spark), f"{root}/out", f"{root}/checkpoint").await_termination()
    # The repeated sale of C1 keeps its smaller currency, which arrived later.
    assert [tuple(r) for r in daily_revenue.read_daily_revenue(spark, f"{root}/out").collect()] == [
        (DAY, "M1", Decimal("7.00"), 4, 2)]
    assert [r.customer_code for r in daily_revenue.read_late_rows(spark, f"{root}/out").collect()] == ["C3"]
