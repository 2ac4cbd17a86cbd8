"""Row identity, cut lineage and skew-proof lookups shared by the corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.sources.storage import shared_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def cut(df: DataFrame) -> DataFrame:
    """Compute df once into the session's shared checkpoint folder. Later steps read that copy,
    so it survives lost executors and is never evaluated a second time."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def numbered(df: DataFrame, *columns) -> DataFrame:
    """The given columns plus `run` (the input partition) and `row` (unique). Both are fixed by
    computing the table once, so select only what is narrow."""
    return cut(df.select(*columns, F.spark_partition_id().alias("run"),
                         F.monotonically_increasing_id().alias("row")))


def look_up(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join of numbered rows to one value row per key. The keys are first reduced to one
    per input partition, so a key that a third of all rows share is joined once per partition
    and its rows stay spread over as many tasks as they came from."""
    per_run = rows.select("run", key).distinct().join(values, key)
    return rows.join(per_run, ["run", key])


def id_key(id_col: str, text_col: str) -> list:
    """Two never-null columns that identify a document by its id and its text."""
    return [F.coalesce(F.col(id_col), F.lit(0)).alias("_id"),
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("_text_key")]


def only(documents: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents named by `kept` (columns of `id_key`), each once, with all their columns.
    Of rows that agree in id and text one stays."""
    wanted = kept.select("_id", "_text_key").distinct()
    # In one column, the document's own columns can have any names.
    whole = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document")
    return (documents.select(whole, *id_key(id_col, text_col)).join(wanted, ["_id", "_text_key"], "left_semi")
            .dropDuplicates(["_id", "_text_key"]).select("document.*"))
