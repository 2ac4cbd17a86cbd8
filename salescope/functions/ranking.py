"""Global ranks and running sums without a single-partition window.

A plain ``Window.orderBy`` with no partition moves every row to one task. Per-customer and
per-product tables grow with the data, so they are ranked in range partitions instead:

1. Rows are range-partitioned on the whole order (value descending, tiebreak ascending). Spark
   samples that composite key to place the boundaries, so even one value shared by a third of
   all rows is split across partitions by its tiebreak.
2. Each partition is sorted; the partition id and the position within it are recorded and the
   result is checkpointed, which fixes the assignment for every later read.
3. A summary of one row per partition (rows, value sum, first and last value, where the last
   value's run starts) gives each partition its offsets, and for a run of tied values that
   began in an earlier partition, the global position where it began.
4. Windows partitioned by partition id finish the local ranks and running sums.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "_rank_part"
_LOCAL = "_rank_local"
_LOCAL_RANK = "_rank_local_rank"
_LOCAL_SUM = "_rank_local_sum"


def _partition_summary(local: DataFrame, value: str) -> DataFrame:
    """Per range partition: size, sum, offsets, and the global start of its first value's run."""
    per_part = local.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rank_n"),
        F.sum(value).alias("_rank_s"),
        F.min_by(value, _LOCAL).alias("_rank_first"),
        F.max_by(value, _LOCAL).alias("_rank_last"),
        F.max_by(_LOCAL_RANK, _LOCAL).alias("_rank_last_run"))
    # At most one row per partition: a global window here is small by construction.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    per_part = (per_part
                .withColumn("_rank_rows_before",
                            F.coalesce(F.sum("_rank_n").over(before), F.lit(0)))
                .withColumn("_rank_sum_before",
                            F.coalesce(F.sum("_rank_s").over(before), F.lit(0))))
    earlier = per_part.select(
        F.col(_PART).alias("_rank_q"), F.col("_rank_last").alias("_rank_q_last"),
        (F.col("_rank_rows_before") + F.col("_rank_last_run")).alias("_rank_q_start"))
    carried = (per_part.join(earlier, (F.col("_rank_q") < F.col(_PART))
                             & F.col("_rank_q_last").eqNullSafe(F.col("_rank_first")), "left")
               .groupBy(_PART).agg(F.min("_rank_q_start").alias("_rank_carried")))
    return (per_part.join(carried, _PART)
            .withColumn("_rank_run_start",
                        F.coalesce(F.col("_rank_carried"), F.col("_rank_rows_before") + 1))
            .select(_PART, "_rank_n", "_rank_s", "_rank_first", "_rank_rows_before",
                    "_rank_sum_before", "_rank_run_start"))


def rank_descending(df: DataFrame, value: str, tiebreak: str, *, row_number: str = None,
                    rank: str = None, running_sum: str = None, total_rows: str = None,
                    total_sum: str = None, partitions: int = None) -> DataFrame:
    """Order rows by `value` descending (NULL last), then `tiebreak` ascending, and add:

    * ``row_number``: 1..N in that order;
    * ``rank``: 1 + the number of rows with a strictly greater value (ties share, gaps follow);
    * ``running_sum``: sum of `value` over rows 1..row_number (NULL values add nothing);
    * ``total_rows`` and ``total_sum``: N and the sum of `value` over all rows.

    The input is computed once: the range-partitioned rows are checkpointed to the session's
    shared checkpoint folder before the summary and the ranking read them. Without `partitions`,
    adaptive execution merges small neighbouring ranges, so a small table ranks in few files.
    """
    order = [F.col(value).desc_nulls_last(), F.col(tiebreak).asc_nulls_first()]
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), *order)
              .sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # The id holds the partition in its upper bits and the position in the lower 33.
    position = F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33) + 1
    ranged = ranged.withColumn(_LOCAL, position)
    in_part = Window.partitionBy(_PART)
    upto = in_part.orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (ranged
             .withColumn(_LOCAL_RANK,
                         F.rank().over(in_part.orderBy(F.col(value).desc_nulls_last())))
             .withColumn(_LOCAL_SUM, F.coalesce(F.sum(value).over(upto), F.lit(0))))
    summary = _partition_summary(local, value)
    out = local.join(F.broadcast(summary), _PART)
    if row_number:
        out = out.withColumn(row_number,
                             (F.col("_rank_rows_before") + F.col(_LOCAL)).cast("int"))
    if rank:
        continues = F.col(value).eqNullSafe(F.col("_rank_first"))
        within = F.col("_rank_rows_before") + F.col(_LOCAL_RANK)
        out = out.withColumn(rank, F.when(continues, F.col("_rank_run_start"))
                             .otherwise(within).cast("int"))
    if running_sum:
        out = out.withColumn(running_sum, F.col("_rank_sum_before") + F.col(_LOCAL_SUM))
    if total_rows or total_sum:
        totals = summary.agg(F.sum("_rank_n").alias("_rank_n_all"),
                             F.sum("_rank_s").alias("_rank_s_all"))
        out = out.crossJoin(F.broadcast(totals.select(
            *([F.col("_rank_n_all").alias(total_rows)] if total_rows else []),
            *([F.col("_rank_s_all").alias(total_sum)] if total_sum else []))))
    return out.drop(_PART, _LOCAL, _LOCAL_RANK, _LOCAL_SUM, "_rank_n", "_rank_s", "_rank_first",
                    "_rank_rows_before", "_rank_sum_before", "_rank_run_start")
