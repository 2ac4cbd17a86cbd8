"""Exact medians per group without bringing a group into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values whose logarithms agree to one part in this many share a bucket.
BUCKETS_PER_E = 2048


def middle_sums(counts: DataFrame, key: str, value: str, count: str = "count") -> DataFrame:
    """For each key, the sum of its two middle values (`middle_sum`): twice the median, still an
    integer. With an odd number of values the middle one counts twice.

    counts: keys with a value, a non-negative integer, and how often it occurs; rows may repeat a value. A
    first pass counts values in logarithmic buckets, at most 90,000 a key, to find those that hold the
    middle; a second one ranks only the values in there, which differ by 0.05% at most. So no sort
    grows with the rows of a key, however many it has.
    """
    bucketed = counts.select(key, F.col(value).alias("_value"), F.col(count).alias("_count"),
                             F.floor(F.log(F.col(value) + 1.0) * BUCKETS_PER_E).alias("_bucket"))
    whole = Window.partitionBy(key)
    so_far = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    sizes = (bucketed.groupBy(key, "_bucket").agg(F.sum("_count").alias("_size"))
             .withColumn("_total", F.sum("_size").over(whole))
             .withColumn("_before", F.sum("_size").over(so_far) - F.col("_size"))
             .withColumn("_low", F.expr("(_total + 1) div 2")).withColumn("_high", F.expr("_total div 2 + 1"))
             .where("_before < _high AND _before + _size >= _low"))
    # A bucket or two per key are left. Hashing them drops most values before anything is sorted.
    ranked = bucketed.join(sizes.hint("shuffle_hash"), [key, "_bucket"]).withColumn(
        "_last", F.col("_before") + F.sum("_count").over(
            Window.partitionBy(key, "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)))

    def holds(rank: str):
        return F.when((F.col("_last") >= F.col(rank)) & (F.col("_last") - F.col("_count") < F.col(rank)),
                      F.col("_value")).otherwise(0)

    return ranked.groupBy(key).agg(F.sum(holds("_low") + holds("_high")).alias("middle_sum"))
