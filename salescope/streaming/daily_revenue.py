"""Daily rupee revenue per market, maintained from the raw sales fact read as a stream.

A row is late when it is loaded more than `late_after_days` after the start of its order day;
late rows go to their own table through an exactly-once file sink and stay out of the totals.

On-time rows must be cleaned as in the batch job, including the rule that the surviving row of
a business key is the one with the smallest currency. A later arrival can therefore replace a
survivor, which an append-only streaming aggregate cannot retract. Each micro-batch is instead
appended to a table that merges keys when it is read, and the totals of the days it touched are
recomputed and swapped in with a dynamic partition overwrite. Both steps are
idempotent, so the checkpoint's replay of an unfinished batch after a restart changes nothing.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.plans.incremental import read_clean, valid_rows
from salescope.schemas import MONEY_SUM, TXN_RAW
from salescope.sources.merged_keys import append_keys

PARTITION = "order_day"
DAILY_COLUMNS = ("order_date", "market_code", "revenue_inr", "sales_qty", "transaction_count")


@dataclass
class DailyRevenueQueries:
    totals: StreamingQuery
    late: StreamingQuery

    def await_termination(self):
        self.totals.awaitTermination()
        self.late.awaitTermination()


def is_late(late_after_days: int = 30):
    day_start = F.col("order_date").cast("timestamp_ntz")
    return F.col("loaded_at") > day_start + F.make_dt_interval(F.lit(late_after_days))


def daily_market_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("order_date", "market_code").agg(
        F.sum("sales_amount_inr").cast(MONEY_SUM).alias("revenue_inr"),
        F.sum("sales_qty").alias("sales_qty"),
        F.count(F.lit(1)).alias("transaction_count"))


def _merge_batch(rates: DataFrame, output: str, late_after_days: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        on_time = batch.where(~is_late(late_after_days) | F.col("order_date").isNull())
        # Repeated keys are merged by the table, once for the batch and what is stored of its months.
        rows = valid_rows(on_time)
        # One value per order day: bounded by the calendar, not by the data volume.
        days = [row[0] for row in rows.select("order_date").distinct().collect()]
        if not days:
            return
        append_keys(rows, f"{output}/keys")
        touched = read_clean(spark, f"{output}/keys", rates, days)
        # The totals hold one row per market and day, so one task per day writes one file.
        (daily_market_totals(touched).withColumn(PARTITION, F.col("order_date"))
         .repartition(PARTITION)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(f"{output}/daily"))
    return merge


def start_daily_market_revenue(spark: SparkSession, source: str, rates: DataFrame, output: str,
                               checkpoint: str, late_after_days: int = 30,
                               available_now: bool = True, max_files_per_trigger: int = None,
                               processing_time: str = "1 minute") -> DailyRevenueQueries:
    """Start the totals query and the late-row query over raw files arriving in `source`."""
    reader = spark.readStream.schema(TXN_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)

    def triggered(writer):
        return (writer.trigger(availableNow=True) if available_now
                else writer.trigger(processingTime=processing_time))

    late = triggered(raw.where(is_late(late_after_days)).writeStream.format("parquet")
                     .option("checkpointLocation", f"{checkpoint}/late")).start(f"{output}/late")
    totals = triggered(raw.writeStream.foreachBatch(_merge_batch(rates, output, late_after_days))
                       .option("checkpointLocation", f"{checkpoint}/totals")).start()
    return DailyRevenueQueries(totals, late)


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/daily").select(*DAILY_COLUMNS)


def read_late_rows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/late")
