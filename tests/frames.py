"""Small hand-built frames. All codes, names and amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal

from salescope.schemas import CUSTOMER_MASTER, FX_RATES, MARKET_MASTER, PRODUCT_MASTER, TXN_RAW

D = dt.date
LOADED = dt.datetime(2021, 1, 1, 0, 0, 0)


def txn(spark, rows):
    """rows: (customer, product, market, date, qty, amount, currency[, loaded_at])."""
    full = []
    for r in rows:
        c, p, m, d, q, a, cur = r[:7]
        loaded = r[7] if len(r) > 7 else LOADED
        full.append((c, p, m, d, q, None if a is None else Decimal(str(a)), cur, "f.csv", loaded))
    return spark.createDataFrame(full, TXN_RAW)


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_MASTER)


def products(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_MASTER)


def markets(spark, rows):
    return spark.createDataFrame(rows, MARKET_MASTER)


def rates(spark, rows=(("INR", D(2000, 1, 1), "1"), ("USD", D(2000, 1, 1), "75"))):
    return spark.createDataFrame([(c, d, Decimal(r)) for c, d, r in rows], FX_RATES)
