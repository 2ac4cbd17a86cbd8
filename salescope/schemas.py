"""Explicit schemas of the raw tables and the business key of a sales line."""

from pyspark.sql import types as T

TXN_RAW = T.StructType([
    T.StructField("customer_code", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("market_code", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("sales_qty", T.LongType()),
    T.StructField("sales_amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

IMPORT_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CUSTOMER_MASTER = T.StructType([
    T.StructField("customer_code", T.StringType()),
    T.StructField("customer_name", T.StringType()),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_type", T.StringType()),
])

MARKET_MASTER = T.StructType([
    T.StructField("market_code", T.StringType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("zone", T.StringType()),
])

FX_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("rate", T.DecimalType(18, 6)),
])

TABLES = {
    "txn_raw": TXN_RAW,
    "import_lines": IMPORT_LINES,
    "customer_master": CUSTOMER_MASTER,
    "product_master": PRODUCT_MASTER,
    "market_master": MARKET_MASTER,
    "fx_rates": FX_RATES,
}

# A sales line is identified by these six columns; no column of the raw fact is a row id.
BUSINESS_KEY = ("order_date", "customer_code", "product_code", "market_code", "sales_qty",
                "sales_amount")

# The same columns in the order a sort-based de-duplication compares them: the nearly unique
# amount first, so the sort's numeric prefix settles most comparisons without reading the codes.
BUSINESS_KEY_SORT = ("sales_amount", "order_date", "sales_qty", "customer_code", "product_code",
                     "market_code")

# Columns of the fact after the load metadata (source_file, loaded_at) is dropped.
SALES_COLUMNS = ("customer_code", "product_code", "market_code", "order_date",
                 "sales_qty", "sales_amount", "currency")

# The clean fact adds the rupee amount.
CLEAN_COLUMNS = SALES_COLUMNS + ("sales_amount_inr",)

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_DIFF = T.DecimalType(29, 2)
