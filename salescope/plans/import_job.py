"""Batch import of the CSV export lines into a typed sales table and a quarantine."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.export_csv import (accepted_rows, parse_export_lines, rejected_lines,
                                          with_outcome)
from salescope.sources.export_files import read_export_files
from salescope.sources.storage import run_folder, write_table
from salescope.sources.tables import read_table


@dataclass
class ImportResult:
    sales: DataFrame        # accepted rows, stored partitioned by order_year
    quarantine: DataFrame   # rejected lines with file, line number and reason


def import_export_lines(lines: DataFrame, output: str) -> ImportResult:
    """Parse every line once and write it once, under `output`/lines: accepted rows and rejected
    lines are its partitions `outcome=accepted` and `outcome=rejected`, each split by order year."""
    stored = write_table(with_outcome(parse_export_lines(lines)), f"{output}/lines",
                         partition_by=("outcome", "order_year"))
    return ImportResult(accepted_rows(stored.where(F.col("outcome") == "accepted")),
                        rejected_lines(stored.where(F.col("outcome") == "rejected")))


def import_sales_csv(spark: SparkSession, data_dir: str, output: str = None) -> DataFrame:
    """Import the export lines of `data_dir` into a fresh run folder; return the sales rows."""
    lines = read_table(spark, data_dir, "import_lines")
    return import_export_lines(lines, output or run_folder(spark, "import_sales_csv")).sales


def import_sales_csv_files(spark: SparkSession, path: str, output: str = None,
                           source_name: str = "name") -> DataFrame:
    """Import the CSV export files under `path` (a file, folder or glob) into a fresh run
    folder, with the same parsing and quarantine as the line import; return the sales rows.
    source_file is each file's name, or its full path with source_name="path"."""
    lines = read_export_files(spark, path, source_name)
    return import_export_lines(lines, output or run_folder(spark, "import_sales_csv_files")).sales
