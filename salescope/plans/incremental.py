"""Keep the clean fact current by merging raw loads in load order.

Each batch of raw rows is validated and reduced to one row per business key, which is appended to a
table that merges keys when it is read (`sources.merged_keys`): on a key clash the smallest normalised
currency wins. A run first sets its pending rows aside by load month, so its batches don't each read the
whole fact, and merges what it appended once, at its end. Rupee amounts are computed on reading, at the rates then known. No stored row is
rewritten for a late one. Rejected rows go to the quarantine, and the batch's last loaded_at is recorded
as the restart point once its rows are stored. Merging is idempotent, so rerunning a batch, or resuming
after a stop at any step, leaves the same table; after the last batch it equals a full clean of the same
rows, whatever the batch boundaries.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.cleaning import normalized_currency
from salescope.operators import prepare
from salescope.schemas import BUSINESS_KEY, BUSINESS_KEY_SORT, CLEAN_COLUMNS, SALES_COLUMNS
from salescope.sources.merged_keys import append_changes, merge_changes, read_keys
from salescope.sources.storage import hadoop_path, path_exists, run_folder, write_table
from salescope.sources.tables import SalesTables

LOAD_MONTH = "load_month"
PROGRESS = T.StructType([T.StructField("batch_id", T.StringType()),
                         T.StructField("rows", T.LongType()),
                         T.StructField("last_loaded_at", T.TimestampNTZType())])


def restart_point(spark: SparkSession, state: str):
    """The last loaded_at merged so far, or None before the first batch."""
    if not path_exists(spark, f"{state}/merged_loads"):
        return None
    return (spark.read.schema(PROGRESS).parquet(f"{state}/merged_loads")
            .agg(F.max("last_loaded_at")).first()[0])


def _load_time(value: dt.datetime):
    """A load time as a literal without time zone, whatever zone the process runs in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def valid_rows(batch: DataFrame) -> DataFrame:
    """Business keys and normalised currencies of the raw rows that pass all rules."""
    return (batch.select(*BUSINESS_KEY, normalized_currency(F.col("currency")).alias("currency"))
            .where(prepare.passes_all_rules(F.col("currency"))))


def batch_keys(batch: DataFrame) -> DataFrame:
    """Valid rows of a raw batch reduced to one row per key with its smallest currency."""
    return valid_rows(batch).groupBy(*BUSINESS_KEY_SORT).agg(F.min("currency").alias("currency"))


def read_clean(spark: SparkSession, table: str, rates: DataFrame, days: list = None) -> DataFrame:
    """The clean fact as merged so far, or the part of it with the given order days."""
    return prepare.with_rupee_amount(read_keys(spark, table, days), rates).select(*CLEAN_COLUMNS)


def load_periods(raw: DataFrame, after, grain: str) -> list:
    """Start of each load period (day, week, month, quarter or year) holding rows loaded
    after `after`."""
    pending = raw if after is None else raw.where(F.col("loaded_at") > _load_time(after))
    # Dates have no time zone, so a day that starts at 01:00 somewhere still starts at midnight here.
    day = F.col("loaded_at").cast("date")
    starts = pending.select((day if grain == "day" else F.trunc(day, grain)).alias("p")).distinct()
    # One value per load period: bounded by the calendar, not by the data volume.
    return sorted(dt.datetime.combine(r[0], dt.time()) for r in starts.collect())


def _staged_loads(raw: DataFrame, after, until: dt.datetime, folder: str) -> DataFrame:
    """The rows loaded after `after` and before `until` with the rule they fail, stored by load month,
    so that a batch reads its own months instead of the whole fact."""
    pending = raw.where(F.col("loaded_at") < _load_time(until))
    if after is not None:
        pending = pending.where(F.col("loaded_at") > _load_time(after))
    return write_table(
        pending.select(*SALES_COLUMNS, "source_file", "loaded_at", prepare.first_failed_rule().alias("rule"),
                       F.trunc(F.col("loaded_at").cast("date"), "month").alias(LOAD_MONTH)),
        folder, partition_by=LOAD_MONTH)


def _add_months(start: dt.datetime, months: int) -> dt.datetime:
    index = start.year * 12 + start.month - 1 + months
    return start.replace(year=index // 12, month=index % 12 + 1, day=1)


def _period_end(start: dt.datetime, grain: str) -> dt.datetime:
    if grain == "day":
        return start + dt.timedelta(days=1)
    if grain == "week":
        return start + dt.timedelta(days=7)
    months = {"month": 1, "quarter": 3, "year": 12}.get(grain)
    if months is None:
        raise ValueError(f"unsupported batch grain: {grain}")
    return _add_months(start, months)


def run_incremental_clean(spark: SparkSession, raw: DataFrame, rates: DataFrame, state: str,
                          grain: str = "month", max_batches: int = None) -> DataFrame:
    """Merge every load period not yet merged, oldest first; return the clean table.

    `state` holds the merged keys, the per-batch quarantine and the progress log. Stopping
    after `max_batches` and calling again resumes from the recorded restart point.
    """
    table = f"{state}/keys"
    after = restart_point(spark, state)
    starts = load_periods(raw, after, grain)[:max_batches]
    if not starts:
        return read_clean(spark, table, rates)
    staging = f"{state}/staging/{uuid.uuid4().hex}"
    try:
        staged = _staged_loads(raw, after, _period_end(starts[-1], grain), staging)
        for start in starts:
            after = _merge_period(staged, start, _period_end(start, grain), after, state)
        merge_changes(spark, table)
    finally:
        folder, fs = hadoop_path(spark, staging)
        fs.delete(folder, True)
    return read_clean(spark, table, rates)


def _merge_period(staged: DataFrame, start: dt.datetime, end: dt.datetime, after, state: str):
    """Merge the staged rows of one load period; return their last loaded_at."""
    spark = staged.sparkSession
    batch = staged.where((F.col("loaded_at") >= _load_time(start)) & (F.col("loaded_at") < _load_time(end))
                         & F.col(LOAD_MONTH).between(start.date().replace(day=1), end.date()))
    # Named by where it starts from, so only a rerun of the same batch replaces its files.
    batch_id = f"{start:%Y%m%d}" + (f"-after-{after:%Y%m%d%H%M%S%f}" if after else "")
    facts = batch.agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last")).first()
    (batch.where(F.col("rule").isNotNull())
     .select(*SALES_COLUMNS, "source_file", "loaded_at", "rule")
     .write.mode("overwrite").parquet(f"{state}/quarantine/batch_id={batch_id}"))
    append_changes(batch_keys(batch), f"{state}/keys")
    (spark.createDataFrame([(batch_id, facts["rows"], facts["last"])], PROGRESS)
     .write.mode("overwrite").parquet(f"{state}/merged_loads/batch={batch_id}"))
    return facts["last"]


def clean_sales_incremental(spark: SparkSession, data_dir: str, state: str = None,
                            grain: str = "quarter") -> DataFrame:
    """Merge the raw loads of `data_dir` one load quarter at a time into a clean table."""
    t = SalesTables(spark, data_dir)
    return run_incremental_clean(spark, t.txn_raw, t.rates,
                                 state or run_folder(spark, "clean_sales_incremental"), grain)
