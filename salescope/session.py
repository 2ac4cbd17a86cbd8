"""Session settings for running the jobs at scale.

Shuffle partitions are sized from the input volume so each holds about `target_partition_mb`
of data, adaptive execution coalesces small partitions and splits skewed ones, and file splits
match the same target. State of streaming queries lives in RocksDB on executor disks, with changelog
checkpoints, rather than on the JVM heap; the streams of this library keep none. Nothing here is required for correctness, and a
streaming query keeps the state store it started with (Spark records it in the checkpoint).
"""

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_MB = 256
# Beyond this many tasks a stage, partitions grow instead: what the driver tracks for a shuffle
# grows with its map tasks times its partitions.
MAX_TASKS = 50_000
# Dimensions up to this size, by Spark's own estimate, are broadcast; larger ones are shuffled.
BROADCAST_BYTES = 64 << 20


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under `path`, as the Hadoop file system reports it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hadoop_path).getLength()


def scale_settings(total_input_bytes: int, cores: int,
                   target_partition_mb: int = TARGET_PARTITION_MB) -> dict:
    """Spark settings for a job reading `total_input_bytes` on `cores` task slots. Shuffles
    start with enough partitions for the input (at least two waves of the cores) and adaptive
    execution merges them down to the target size at run time. Inputs of more than MAX_TASKS
    targets get larger partitions, not more."""
    target = max(target_partition_mb * 1024 * 1024, math.ceil(total_input_bytes / MAX_TASKS))
    partitions = max(2 * cores, math.ceil(total_input_bytes / target))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def apply_scale_settings(spark: SparkSession, data_dir: str, cores: int = None,
                         target_partition_mb: int = TARGET_PARTITION_MB) -> dict:
    """Size the session for the tables under `data_dir`; returns the settings applied."""
    cores = cores or spark.sparkContext.defaultParallelism
    settings = scale_settings(input_bytes(spark, data_dir), cores, target_partition_mb)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
