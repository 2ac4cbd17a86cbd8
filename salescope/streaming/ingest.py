"""Continuous import of CSV export lines arriving as Parquet files in a folder.

A line may arrive again at any time, even months later. The stored table itself tells which lines are
known: each micro-batch drops lines that the table already holds by (source_file, line_no), so the
stream keeps no state that grows with the feed. Only files whose range of source files overlaps the
batch's are read for that, and of them only the two key columns.

New lines are parsed exactly as the batch import does and written once, partitioned by outcome
(accepted or rejected), order year and load batch. A batch is named by its query's id and its number,
and overwrites only its own partitions: repeating an unfinished batch after a restart changes nothing,
and a stream that lost its checkpoint reads all files again without adding a line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.schemas import IMPORT_LINES
from salescope.sources.export_csv import (accepted_rows, parse_export_lines, rejected_lines,
                                          with_outcome)

LINE_KEY = ["source_file", "line_no"]
PARTITIONS = ("outcome", "order_year", "load_batch")


def _to_store(lines: DataFrame, load_batch: str) -> DataFrame:
    return with_outcome(parse_export_lines(lines)).withColumn("load_batch", F.lit(load_batch))


def _stored_lines(spark: SparkSession, output: str) -> DataFrame:
    schema = _to_store(spark.createDataFrame([], IMPORT_LINES), "").schema
    return spark.read.schema(schema).parquet(f"{output}/lines")


def create_table(spark: SparkSession, output: str) -> None:
    """Make the table of lines below `output` readable before its first batch; keeps what it holds."""
    (_to_store(spark.createDataFrame([], IMPORT_LINES), "").write.mode("append")
     .partitionBy(*PARTITIONS).parquet(f"{output}/lines"))


def merge_lines(lines: DataFrame, output: str, load_batch: str) -> None:
    """Add the lines that no other load batch has stored."""
    first, last = lines.agg(F.min("source_file"), F.max("source_file")).first()
    known = (_stored_lines(lines.sparkSession, output)
             .where(F.col("source_file").between(first, last) & (F.col("load_batch") != load_batch))
             .select(*LINE_KEY))
    new = lines.dropDuplicates(LINE_KEY).join(known, LINE_KEY, "left_anti")
    (_to_store(new, load_batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(f"{output}/lines"))


def start_sales_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int = None,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest. With available_now=True it processes every file present and stops;
    otherwise it keeps running on a processing-time trigger. One stream may write to `output`."""
    create_table(spark, output)

    def merge(lines: DataFrame, batch_id: int) -> None:
        # The id is part of the checkpoint: a restart keeps it, a new checkpoint gets another.
        query = lines.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_lines(lines, output, f"{query}_{batch_id}")

    reader = spark.readStream.schema(IMPORT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{checkpoint}/lines"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_ingested_sales(spark: SparkSession, output: str) -> DataFrame:
    """The accepted rows stored so far."""
    return accepted_rows(_stored_lines(spark, output).where(F.col("outcome") == "accepted"))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The rejected lines stored so far, with their reasons."""
    return rejected_lines(_stored_lines(spark, output).where(F.col("outcome") == "rejected"))
