"""Typed access to the raw tables stored as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession

from salescope.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class SalesTables:
    """The six raw tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _get(self, name):
        return read_table(self.spark, self.data_dir, name)

    @property
    def txn_raw(self):
        return self._get("txn_raw")

    @property
    def import_lines(self):
        return self._get("import_lines")

    @property
    def customers(self):
        return self._get("customer_master")

    @property
    def products(self):
        return self._get("product_master")

    @property
    def markets(self):
        return self._get("market_master")

    @property
    def rates(self):
        return self._get("fx_rates")
