"""Exact de-duplication by a tree merge of sorted digest runs.

Every input partition reduces its texts to a run: one record per distinct digest with the
smallest document that has it and the number of copies. Runs are then merged `FAN_IN` at a time,
round after round, until one is left. Each record keeps its digest (64 bits, the sort key) and
the SHA-256 of the text, and two records merge only if both agree. A text that fills a third of
the corpus is thus one record per run from the first step on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rows import WHITE_SPACE, cut, id_key, look_up, numbered, only

# Runs merged into one in a round; five rounds cover a million input partitions.
FAN_IN = 16


def normalised_text(text_col: str):
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")


def _merge(runs: DataFrame, *keys) -> DataFrame:
    """Merge records with equal keys. The minimum of a struct makes Spark aggregate by sorting:
    each task writes its records as a sorted run and the receiving task merges sorted runs."""
    return runs.groupBy(*keys).agg(F.min("keeper").alias("keeper"),
                                   F.sum("copies").alias("copies"))


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the records (run, digest, sha, keeper, copies) of all runs into one run."""
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = _merge(runs, F.floor(F.col("run") / FAN_IN).cast("int").alias("run"),
                      "digest", "sha")
        left = -(-left // FAN_IN)
    return runs.drop("run")


def _resolved(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = normalised_text(text_col)
    rows = numbered(documents.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                                     *id_key(id_col, text_col)),
                    "doc_id", "_id", "_text_key", F.xxhash64("text").alias("digest"),
                    F.unhex(F.sha2("text", 256)).alias("sha"))
    keeper = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = cut(_merge(rows.select("run", "digest", "sha", keeper.alias("keeper"),
                                   F.lit(1).cast("long").alias("copies")),
                       "run", "digest", "sha"))
    return look_up(rows, merge_runs(first).drop("digest"), "sha")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id (the document that stays), group_size, kept and
    text_sha256 (of the normalised text, lower-case hexadecimal).

    Texts are equal when identical after each run of ASCII white space becomes one space; a null
    text is an empty one. Of equal texts the smallest id stays; rows without an id come last,
    and of repeated ids exactly one row is kept. An empty table gives an empty result.
    """
    return _resolved(documents, id_col, text_col).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents that `exact_duplicates` keeps, with all their columns."""
    kept = _resolved(documents, id_col, text_col).filter(F.col("row") == F.col("keeper.row"))
    return only(documents, kept, id_col, text_col)
