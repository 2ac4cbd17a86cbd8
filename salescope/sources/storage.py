"""Where jobs write: a shared folder named by the session, never a machine-local one.

The root is the session's ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), which
on a cluster names shared storage. Each run writes below its own fresh sub-folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class StorageNotConfigured(RuntimeError):
    """No shared folder is configured for job outputs and checkpoints."""


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfigured("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`."""
    return f"{shared_root(spark)}/salescope/{job}/{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """The path as Spark's file systems take it, and the file system it lies in."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write df as Parquet (partitioned when asked) and return the table read back, which also
    cuts the lineage of whatever produced it."""
    parts = [] if not partition_by else (
        [partition_by] if isinstance(partition_by, str) else list(partition_by))
    writer = df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    # Read with the known schema (partition columns last), so an empty result reads back too.
    fields = [f for f in df.schema.fields if f.name not in parts]
    fields += [df.schema[name] for name in parts]
    return df.sparkSession.read.schema(StructType(fields)).parquet(path)
