"""The stream of export lines: repeats, restarts and its quarantine. The lines are made up."""

import uuid

from pyspark.sql import functions as F

from salescope.schemas import IMPORT_LINES
from salescope.sources.storage import shared_root
from salescope.streaming import ingest


def land(spark, folder, rows):
    spark.createDataFrame(rows, IMPORT_LINES).coalesce(1).write.mode("append").parquet(folder)


def sale(file, number, date="2020-01-01"):
    return file, number, f"C{number},P1,M1,{date},1,5.00,INR"


def test_lines_sent_again_count_once(spark):
    root = f"{shared_root(spark)}/salescope-test/{uuid.uuid4().hex}"
    source, output = f"{root}/in", f"{root}/out"

    def run(checkpoint):
        ingest.start_sales_ingest(spark, source, output, f"{root}/{checkpoint}").awaitTermination()
        sales = ingest.read_ingested_sales(spark, output).select("source_file", "line_no").collect()
        bad = ingest.read_quarantine(spark, output).select("source_file", "line_no", "reason").collect()
        return sorted(map(tuple, sales)), sorted(map(tuple, bad))

    land(spark, source, [sale("b.csv", 1), sale("b.csv", 1), sale("b.csv", 2, "2020-02-30"), ("b.csv", 3, "")])
    expected = [("b.csv", 1)], [("b.csv", 2, "bad_date")]
    assert run("first") == expected
    # Repeats of accepted and rejected lines in a later batch, beside new lines of other files.
    land(spark, source, [sale("b.csv", 1), sale("b.csv", 2, "2020-02-30"), sale("a.csv", 1), sale("c.csv", 1, "")])
    expected = [("a.csv", 1), ("b.csv", 1), ("c.csv", 1)], expected[1]
    assert run("first") == expected
    assert run("first") == expected
    # A new checkpoint reads every file again, as one batch with a number that was used before.
    assert run("second") == expected
    batches = spark.read.parquet(f"{output}/lines").groupBy("load_batch").agg(F.count("*").alias("n"))
    assert sorted(r.n for r in batches.collect()) == [2, 2]


def test_a_repeated_batch_replaces_itself(spark):
    output = f"{shared_root(spark)}/salescope-test/{uuid.uuid4().hex}"
    ingest.create_table(spark, output)
    lines = spark.createDataFrame([sale("a.csv", 1), sale("a.csv", 2)], IMPORT_LINES)
    for _ in range(2):
        ingest.merge_lines(lines, output, "x_0")
    ingest.merge_lines(lines, output, "x_1")
    assert ingest.read_ingested_sales(spark, output).count() == 2
