"""Customer codes that belong to one company, found by equal codes and equal names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.cleaning import EDGE_WHITESPACE
from salescope.functions.components import connected_components
from salescope.schemas import MONEY_SUM


def _plain(text: str):
    """Lower-cased text without outer white space; nothing for a blank one."""
    trimmed = F.lower(F.btrim(F.col(text), F.lit(EDGE_WHITESPACE)))
    return F.when(trimmed != "", trimmed)


def company_links(codes: DataFrame) -> DataFrame:
    """(a, b): each code linked to the least of those that agree with it in code or name. A name that
    many codes share gives one link per code, not one per pair."""
    name = F.regexp_replace(_plain("customer_name"), f"[{EDGE_WHITESPACE}]+", " ")
    keys = codes.select("customer_code", F.explode(F.array(
        F.struct(F.lit("code").alias("kind"), _plain("customer_code").alias("value")),
        F.struct(F.lit("name").alias("kind"), name.alias("value")))).alias("key")).where("key.value IS NOT NULL")
    least = keys.groupBy("key").agg(F.min("customer_code").alias("least"), F.count("*").alias("n")).where("n > 1")
    return keys.join(least, "key").select(F.col("customer_code").alias("a"), F.col("least").alias("b"))


def consolidate_customers(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer code of the master or the clean sales: `company_code`, which stands for all
    codes linked to it over any number of others, the code's own rupee revenue and the company's.

    The company's code is its least one in the master, or its least one if none is there. Blank codes
    and names link nothing.
    """
    sold = clean.groupBy("customer_code").agg(F.sum("sales_amount_inr").alias("revenue"))
    known = customers.select("customer_code", "customer_name", F.lit(True).alias("in_master"))
    codes = known.join(sold, "customer_code", "full").select(
        "customer_code", "customer_name", F.coalesce("in_master", F.lit(False)).alias("in_master"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue_inr")).checkpoint()
    found = connected_components(company_links(codes)).withColumnRenamed("node", "customer_code")
    linked = codes.join(found, "customer_code", "left").withColumn("component", F.coalesce("component", "customer_code"))
    companies = linked.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col("in_master"), F.col("customer_code"))), F.min("customer_code")).alias("company_code"),
        F.sum("revenue_inr").cast(MONEY_SUM).alias("company_revenue_inr"))
    return linked.join(companies, "component").select(
        "customer_code", "company_code", "in_master", "revenue_inr", "company_revenue_inr")
