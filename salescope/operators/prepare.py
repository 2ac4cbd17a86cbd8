"""Preparation of the raw sales fact: de-duplication, validation, currency conversion, the
calendar and the star that the measures and dashboard read."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.cleaning import is_blank, normalized_currency, space_trimmed
from salescope.functions.dates import month_name
from salescope.schemas import (BUSINESS_KEY, BUSINESS_KEY_SORT, CLEAN_COLUMNS, MONEY,
                               SALES_COLUMNS)

# Validation rules in the order they are checked; a row is reported under the first it fails.
RULE_NAMES = ("missing_customer", "missing_product", "missing_market", "missing_date",
              "bad_quantity", "bad_amount", "missing_currency")


def rule_checks(currency: Column = None) -> list:
    """(rule name, failing predicate) pairs. `currency` defaults to the normalised currency."""
    currency = normalized_currency(F.col("currency")) if currency is None else currency
    return [
        ("missing_customer", is_blank(F.col("customer_code"))),
        ("missing_product", is_blank(F.col("product_code"))),
        ("missing_market", is_blank(F.col("market_code"))),
        ("missing_date", F.col("order_date").isNull()),
        ("bad_quantity", F.col("sales_qty").isNull() | (F.col("sales_qty") <= 0)),
        ("bad_amount", F.col("sales_amount").isNull() | (F.col("sales_amount") <= 0)),
        ("missing_currency", currency.isNull()),
    ]


def first_failed_rule(currency: Column = None) -> Column:
    """Name of the first rule a row fails, or NULL for a valid row."""
    expr = None
    for name, failed in rule_checks(currency):
        expr = F.when(failed, name) if expr is None else expr.when(failed, name)
    return expr


def passes_all_rules(currency: Column = None) -> Column:
    ok = None
    for _, failed in rule_checks(currency):
        ok = ~failed if ok is None else ok & ~failed
    return ok


def remove_duplicates(tx: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """One row per business key (NULLs equal). The survivor is the row whose normalised
    currency is the smallest non-empty one; its original currency text is returned. Keys whose
    rows all lack a currency return NULL if any row has NULL, else the smallest blank text."""
    norm = normalized_currency(F.col("currency"))
    preference = (F.when(norm.isNotNull(), 0)
                  .when(F.col("currency").isNull(), 1)
                  .otherwise(2))
    choice = F.struct(preference.alias("p"), F.coalesce(norm, F.lit("")).alias("n"),
                      F.coalesce(F.col("currency"), F.lit("")).alias("c"))
    order = BUSINESS_KEY_SORT if set(key) == set(BUSINESS_KEY) else key
    picked = tx.groupBy(*order).agg(F.min(choice).alias("_pick"))
    return picked.select(
        *[c for c in SALES_COLUMNS if c != "currency"],
        F.when(F.col("_pick.p") != 1, F.col("_pick.c")).alias("currency"))


def filter_invalid(tx: DataFrame) -> DataFrame:
    """Rows passing every validation rule, unchanged and with their multiplicity."""
    return tx.where(passes_all_rules()).select(*SALES_COLUMNS)


def rate_periods(rates: DataFrame) -> DataFrame:
    """Each rate with the first day it no longer applies (NULL for the latest rate)."""
    by_currency = Window.partitionBy("currency").orderBy("valid_from")
    return (rates.select("currency", "valid_from", "rate")
            .dropDuplicates(["currency", "valid_from"])
            .withColumn("valid_to", F.lead("valid_from").over(by_currency)))


def with_rupee_amount(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Add sales_amount_inr = sales_amount x the rate of the row's (already normalised) currency
    with the latest valid_from on or before order_date, rounded half up to 2 decimals. Rows
    without a rate keep a NULL amount."""
    periods = rate_periods(rates).select(
        F.col("currency").alias("_fx_currency"), F.col("valid_from").alias("_fx_from"),
        F.col("valid_to").alias("_fx_to"), F.col("rate").alias("_fx_rate"))
    in_force = ((F.col("currency") == F.col("_fx_currency"))
                & (F.col("order_date") >= F.col("_fx_from"))
                & (F.col("_fx_to").isNull() | (F.col("order_date") < F.col("_fx_to"))))
    joined = sales.join(periods, in_force, "left")
    inr = F.round(F.col("sales_amount") * F.col("_fx_rate"), 2).cast(MONEY)
    return joined.withColumn("sales_amount_inr", inr).drop(
        "_fx_currency", "_fx_from", "_fx_to", "_fx_rate")


def convert_currency(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Every input row once, with its currency normalised and its rupee amount added."""
    normalised = tx.select(*[c for c in SALES_COLUMNS if c != "currency"],
                           normalized_currency(F.col("currency")).alias("currency"))
    return with_rupee_amount(normalised, rates).select(*CLEAN_COLUMNS)


def clean_sales(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """The clean fact: normalised currency, one row per valid business key, rupee amount.

    The survivor of a key is its smallest normalised currency. Every rule except the currency
    rule depends only on key columns, so rows are validated before the key shuffle: a key
    fails as a whole, and a key whose rows all lack a currency has no valid row left.
    """
    norm = normalized_currency(F.col("currency"))
    valid = (tx.select(*BUSINESS_KEY, norm.alias("currency"))
             .where(passes_all_rules(F.col("currency"))))
    survivors = valid.groupBy(*BUSINESS_KEY_SORT).agg(F.min("currency").alias("currency"))
    return with_rupee_amount(survivors, rates).select(*CLEAN_COLUMNS)


def classify_keys(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per business key of the raw fact with its row count, surviving currency,
    rupee amount and `rule`, the first validation rule it fails (NULL when it is kept)."""
    keyed = tx.groupBy(*BUSINESS_KEY_SORT).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(normalized_currency(F.col("currency"))).alias("currency"))
    ruled = keyed.withColumn("rule", first_failed_rule(F.col("currency")))
    converted = with_rupee_amount(ruled, rates)
    return converted.withColumn(
        "sales_amount_inr", F.when(F.col("rule").isNull(), F.col("sales_amount_inr")))


def cleaning_summary(keys: DataFrame) -> DataFrame:
    """Account for every raw row from `classify_keys` output: raw, duplicate, one row per rule,
    clean and no_rate, in that order."""
    rule = F.col("rule")
    counts = [F.sum("row_count").alias("raw"),
              F.sum(F.col("row_count") - 1).alias("duplicate")]
    counts += [F.count(F.when(rule == name, 1)).alias(name) for name in RULE_NAMES]
    counts += [F.count(F.when(rule.isNull(), 1)).alias("clean"),
               F.count(F.when(rule.isNull() & F.col("sales_amount_inr").isNull(), 1))
               .alias("no_rate")]
    stages = ("raw", "duplicate") + RULE_NAMES + ("clean", "no_rate")
    one_row = keys.agg(*counts)
    pairs = ", ".join(f"{i}, '{s}', cast(coalesce(`{s}`, 0) as bigint)"
                      for i, s in enumerate(stages))
    return (one_row.selectExpr(f"stack({len(stages)}, {pairs}) as (ordinal, stage, row_count)")
            .orderBy("ordinal").drop("ordinal"))


def calendar_dimension(tx: DataFrame) -> DataFrame:
    """One row per day over every whole calendar year the fact's order dates span."""
    span = (tx.where(F.col("order_date").isNotNull())
            .agg(F.min(F.year("order_date")).alias("lo"), F.max(F.year("order_date")).alias("hi"))
            .where(F.col("lo").isNotNull()))
    days = span.select(F.explode(F.sequence(F.make_date("lo", F.lit(1), F.lit(1)),
                                            F.make_date("hi", F.lit(12), F.lit(31)))).alias("date"))
    return days.select("date", F.year("date").cast("int").alias("year"),
                       F.month("date").cast("int").alias("month"),
                       month_name(F.col("date")).alias("month_name"))


def calendar_years(tx: DataFrame) -> DataFrame:
    """The years of the calendar dimension, one row each, without expanding days."""
    span = (tx.where(F.col("order_date").isNotNull())
            .agg(F.min(F.year("order_date")).alias("lo"), F.max(F.year("order_date")).alias("hi"))
            .where(F.col("lo").isNotNull()))
    return span.select(F.explode(F.sequence("lo", "hi")).alias("year")) \
        .select(F.col("year").cast("int").alias("year"))


def with_date_parts(sales: DataFrame) -> DataFrame:
    return (sales.withColumn("year", F.year("order_date").cast("int"))
            .withColumn("month", F.month("order_date").cast("int"))
            .withColumn("month_name", month_name(F.col("order_date"))))


def build_sales_star(clean: DataFrame, customers: DataFrame = None, products: DataFrame = None,
                     markets: DataFrame = None, keep: tuple = ()) -> DataFrame:
    """Attach dimension attributes and date parts to every clean row. Joins are many-to-one on
    unique master keys, so no row is lost or repeated; unknown codes get NULL attributes.
    Dimensions left out are not joined, and their attribute columns are absent. `keep` names further
    columns of `clean` to carry along."""
    star = clean
    if customers is not None:
        star = star.join(customers.select("customer_code", "customer_name"), "customer_code",
                         "left")
    if products is not None:
        star = star.join(products.select("product_code", "product_type"), "product_code", "left")
    if markets is not None:
        star = star.join(markets.select("market_code", "market_name", "zone"), "market_code",
                         "left")
    star = with_date_parts(star)
    wanted = list(CLEAN_COLUMNS)
    wanted += [c for c, dim in (("customer_name", customers), ("product_type", products),
                                ("market_name", markets), ("zone", markets)) if dim is not None]
    return star.select(*wanted, *keep, "year", "month", "month_name")


def dimension_key_check(customers: DataFrame, products: DataFrame,
                        markets: DataFrame) -> DataFrame:
    """Per master table: rows, blank keys, keys held by more than one row, blank attributes."""
    def check(name, df, key, attribute):
        attr_blank = is_blank(space_trimmed(F.col(attribute)))
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                      F.count(F.when(attr_blank, 1)).alias("b"))
        blank = is_blank(F.col(key))
        return per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint")
            .alias("blank_keys"),
            F.count(F.when(~blank & (F.col("n") > 1), 1)).cast("bigint").alias("duplicate_keys"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("blank_attributes"))
    return (check("customer_master", customers, "customer_code", "customer_name")
            .unionByName(check("product_master", products, "product_code", "product_type"))
            .unionByName(check("market_master", markets, "market_code", "market_name")))


class DimensionKeyError(ValueError):
    """A master table has blank or repeated keys, so joins to it would lose or repeat sales."""


def assert_dimension_keys(report_rows) -> None:
    """Raise when any master table reported blank or repeated keys."""
    bad = [r["table_name"] for r in report_rows if r["blank_keys"] or r["duplicate_keys"]]
    if bad:
        raise DimensionKeyError(f"blank or repeated keys in: {', '.join(bad)}")

