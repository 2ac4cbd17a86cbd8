"""The cleaning step as a job: classify every business key once and write it once.

One table holds every key, partitioned by outcome (clean or rejected) and by year, so the clean fact
and the quarantine are its two halves: `sales/outcome=clean` and `sales/outcome=rejected`. The
cleaning summary is counted from three of its columns. When the star is wanted, the attributes of
customers, products and markets are joined before that write, not in a second copy of the fact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import prepare
from salescope.schemas import CLEAN_COLUMNS
from salescope.sources.storage import run_folder, write_table
from salescope.sources.tables import SalesTables

STAR_COLUMNS = CLEAN_COLUMNS + ("customer_name", "product_type", "market_name", "zone",
                                "year", "month", "month_name")
# What the quarantine says about a rejected key: the rule it failed and its number of raw rows.
_VERDICT = ("rule", "row_count")


@dataclass
class CleaningResult:
    clean: DataFrame        # one row per valid business key (with attributes, in a star)
    quarantine: DataFrame   # one row per rejected key: its rule and number of raw rows
    summary: DataFrame      # raw, duplicate, per-rule, clean and no_rate row counts


def _write_keys(keys: DataFrame, output: str, year: str, columns: tuple) -> CleaningResult:
    outcome = F.when(F.col("rule").isNull(), "clean").otherwise("rejected")
    stored = write_table(keys.withColumn("outcome", outcome), f"{output}/sales",
                         partition_by=("outcome", year))
    summary = write_table(prepare.cleaning_summary(stored).coalesce(1), f"{output}/summary")
    return CleaningResult(
        stored.where(F.col("outcome") == "clean").select(*columns),
        stored.where(F.col("outcome") == "rejected").select(*CLEAN_COLUMNS[:-1], *_VERDICT),
        summary)


def run_cleaning(raw: DataFrame, rates: DataFrame, output: str) -> CleaningResult:
    """Write the clean fact and the quarantine, partitioned by order year, and the summary."""
    keys = prepare.classify_keys(raw, rates).select(
        *CLEAN_COLUMNS, *_VERDICT, F.year("order_date").alias("order_year"))
    return _write_keys(keys, output, "order_year", CLEAN_COLUMNS)


def run_star(t: SalesTables, output: str) -> CleaningResult:
    """The same with the star in place of the clean fact, partitioned by year."""
    keys = prepare.classify_keys(t.txn_raw, t.rates)
    star = prepare.build_sales_star(keys, t.customers, t.products, t.markets, keep=_VERDICT)
    return _write_keys(star, output, "year", STAR_COLUMNS)


def clean_sales(spark: SparkSession, data_dir: str, output: str = None) -> DataFrame:
    """Clean the raw fact of `data_dir` into a fresh run folder; return the clean fact."""
    t = SalesTables(spark, data_dir)
    return run_cleaning(t.txn_raw, t.rates, output or run_folder(spark, "clean_sales")).clean


def build_sales_star(spark: SparkSession, data_dir: str, output: str = None) -> DataFrame:
    """Clean the raw fact and write the star partitioned by year; return the star."""
    return run_star(SalesTables(spark, data_dir), output or run_folder(spark, "build_sales_star")).clean
