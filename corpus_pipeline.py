"""From raw documents to token ids: language, duplicates, near-duplicates, mix, encoding.

`STAGES` lists the steps in order. Each takes (spark, docs, data_dir) and returns a table; all but
the last return documents with all their columns. `run` writes each result as Parquet to the shared
checkpoint folder and hands what it reads back to the next stage.
"""

from pyspark.sql import DataFrame, SparkSession

from salescope.llm import byte_bpe, exact_dedup, language_mix, queries, simhash, soft_mixing
from salescope.sources.storage import run_folder, write_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in a known language, learned from those that name one."""
    return language_mix.keep_identified(docs, docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their target shares."""
    return soft_mixing.mix_documents(docs, queries.labelled_languages(docs),
                                     queries.LANGUAGE_TARGETS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and a digest of the text decoded from them by which they
    can be checked: doc_id, lang, source, token_ids, decoded_sha256."""
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.with_token_ids(docs, ranks).select("doc_id", "lang", "source", "token_ids",
                                                       "decoded_sha256")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_languages),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the encoded corpus."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
