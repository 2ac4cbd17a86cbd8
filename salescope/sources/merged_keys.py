"""A table of sales keys that grows by appending, and is merged when it is read.

What is stored of a sale is its business key and its normalised currency; of rows with one key the
smallest currency counts. That makes the order of merges and repeated merges irrelevant, so a batch only
appends its rows: a late sale rewrites nothing, and a batch that was stopped is simply merged again.

The table is a row of generations. Each holds a `base` (one row per key, partitioned by order month)
and the `changes` appended since. Once the changes have grown to a share of the table, the order months
they fall in are written as the base of the next generation, which counts from the moment its write is
complete. Of each month the newest base counts, so sales that arrive in the order of their days are
merged about once, however large the table has become. What newer bases replace stays for those still
reading it; `superseded` names it for whoever cleans up.
"""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.schemas import BUSINESS_KEY, BUSINESS_KEY_SORT, TXN_RAW
from salescope.session import input_bytes
from salescope.sources.storage import hadoop_path, path_exists

MONTH = "order_month"
KEYS = T.StructType([TXN_RAW[name] for name in (*BUSINESS_KEY, "currency")])
# Changes of this size, as a share of all months' bases, are merged into a new base.
MERGE_SHARE = 0.25


def _generations(spark: SparkSession, table: str) -> list:
    """Names of the folders with a complete base, oldest first. They begin with their number."""
    root, fs = hadoop_path(spark, table)
    names = [entry.getPath().getName() for entry in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(name for name in names if path_exists(spark, f"{table}/{name}/base/_SUCCESS"))


def _folders(spark: SparkSession, path: str) -> list:
    """The folders in a folder, if it exists."""
    root, fs = hadoop_path(spark, path)
    return [entry.getPath() for entry in (fs.listStatus(root) if fs.exists(root) else []) if entry.isDirectory()]


def _months(spark: SparkSession, table: str) -> dict:
    """The folder with the newest base of each order month, by the month's first day."""
    return {dt.date.fromisoformat(folder.getName().partition("=")[2]): folder.toString()
            for name in _generations(spark, table) for folder in _folders(spark, f"{table}/{name}/base")
            if folder.getName().startswith(f"{MONTH}=")}


def superseded(spark: SparkSession, table: str) -> list:
    """Folders that no new reader uses: merged changes, months with a newer base, and bases whose write
    was stopped. A generation of which nothing is used is named as a whole."""
    current, used, found = _current(spark, table), set(_months(spark, table).values()), []
    for generation in _folders(spark, table):
        if generation.getName() == current:
            continue
        parts = [folder.toString() for folder in _folders(spark, f"{generation.toString()}/base")]
        if used.isdisjoint(parts):
            found.append(generation.toString())
        else:
            found += [part for part in parts if part not in used]
            found += [folder.toString() for folder in _folders(spark, generation.toString())
                      if folder.getName() == "changes"]
    return found


def _current(spark: SparkSession, table: str) -> str:
    return (_generations(spark, table) or ["000000"])[-1]


def append_changes(keys: DataFrame, table: str) -> None:
    """Add rows with a valid business key and a currency to the table, one writer at a time. After the
    last of several appends, `merge_changes` keeps the table quick to read."""
    folder = f"{table}/{_current(keys.sparkSession, table)}"
    keys.select(*KEYS.names).write.mode("append").parquet(f"{folder}/changes")


def merge_changes(spark: SparkSession, table: str, merge_share: float = MERGE_SHARE) -> None:
    """Write the changed months anew if the changes have grown to `merge_share` of all months' bases."""
    folder = f"{table}/{_current(spark, table)}"
    if not path_exists(spark, f"{folder}/changes"):
        return
    base = sum(input_bytes(spark, month) for month in _months(spark, table).values())
    if input_bytes(spark, f"{folder}/changes") >= merge_share * base:
        _write_base(spark, table)


def append_keys(keys: DataFrame, table: str, merge_share: float = MERGE_SHARE) -> None:
    """Append rows as `append_changes` does, then merge the changes if they have grown enough."""
    append_changes(keys, table)
    merge_changes(keys.sparkSession, table, merge_share)


def _write_base(spark: SparkSession, table: str) -> None:
    current = _current(spark, table)
    following = int(current.partition("-")[0]) + 1
    changes = spark.read.schema(KEYS).parquet(f"{table}/{current}/changes")
    # One value per order month: bounded by the calendar, not by the data volume.
    months = {row[0] for row in changes.select(F.trunc("order_date", "month")).distinct().collect()}
    # Rebalancing gathers a month into few files and splits one that is too large for a task.
    (_merged(spark, table, months).withColumn(MONTH, F.trunc("order_date", "month")).hint("rebalance", MONTH)
     .sortWithinPartitions(MONTH, "order_date")
     .write.partitionBy(MONTH).parquet(f"{table}/{following:06}-{uuid.uuid4().hex}/base"))


def _merged(spark: SparkSession, table: str, months: set = None) -> DataFrame:
    """One row per business key with its smallest currency: the bases of all order months or of those
    given, and all changes."""
    bases = [path for month, path in sorted(_months(spark, table).items()) if months is None or month in months]
    changes = f"{table}/{_current(spark, table)}/changes"
    # The months lie below several bases, so they are read as plain folders, not as one table's partitions.
    base = (spark.read.schema(KEYS).option("recursiveFileLookup", "true").parquet(*bases) if bases
            else spark.createDataFrame([], KEYS))
    if not path_exists(spark, changes):
        return base
    changed = spark.read.schema(KEYS).parquet(changes)
    return ((base.unionByName(changed) if bases else changed)
            .groupBy(*BUSINESS_KEY_SORT).agg(F.min("currency").alias("currency")).select(*KEYS.names))


def read_keys(spark: SparkSession, table: str, days: list = None) -> DataFrame:
    """One row per business key with its smallest currency, of all sales or those of some order days.
    Without changes since the last base this is a plain scan."""
    if days is None:
        return _merged(spark, table)
    return _merged(spark, table, {day.replace(day=1) for day in days}).where(F.col("order_date").isin(days))
