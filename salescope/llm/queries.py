"""The corpus operators applied, with production parameters, to the tables of a data folder.

Each function takes the session and the folder and reads whole tables. The last ones are digests:
where an operator's real output is text, token files or kept documents, the function returns one
row per document by which that output can be checked.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (byte_bpe, exact_dedup, interpolated_lm, language_mix, main_text,
                           merkle_manifest, pivot_search, sharding, simhash, soft_mixing,
                           token_blocks, url_trust, whitening)
from salescope.sources.storage import run_folder

SHARDS = 8
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Shares of the training tokens by language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of `folder`, by default the one that TOKENIZER_DIR names. The driver
    reads it and ships its content, so executors need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _id_remainder(by: int):
    """crc32 of the document id as text, modulo a number: fixes which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def labelled_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, domain) of the documents that name their language."""
    return documents.filter("lang IS NOT NULL").select("doc_id", F.col("lang").alias("domain"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal size; equal texts stay together."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return url_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as coded blocks, read them back, and digest them."""
    path = run_folder(spark, "token_blocks")
    token_blocks.write_tokens(_table(spark, data_dir, "documents"),
                              tokenizer_file("word_bpe_49k.json").decode(), path)
    return token_blocks.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should be seen so that languages reach their target shares."""
    documents = _table(spark, data_dir, "documents")
    return soft_mixing.mixing_rates(documents, labelled_languages(documents),
                                    LANGUAGE_TARGETS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out from training."""
    return interpolated_lm.score_documents(_table(spark, data_dir, "documents"), _id_remainder(5) == 1)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"),
                               tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches for every twentieth vector among all others."""
    return pivot_search.top_k_inner_product(_table(spark, data_dir, "embeddings"),
                                            F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document; a quarter of them is held out from training."""
    documents = _table(spark, data_dir, "documents")
    found = language_mix.identify_languages(documents, documents.filter(_id_remainder(4) != 2))
    return found.select("doc_id", F.coalesce(_id_remainder(4) == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by a model of page layouts learned from the labelled examples."""
    model = main_text.learn_layouts(main_text.example_pages(spark))
    return main_text.extract_text(_table(spark, data_dir, "pages"), model).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and a trial of its proofs: half of the documents lose their line
    breaks after it was made, and every document is checked against the root."""
    altered = F.when(_id_remainder(2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    manifest = merkle_manifest.merkle_manifest(
        _table(spark, data_dir, "documents"), DOCUMENT_FIELDS,
        carried={"found_leaf": merkle_manifest.row_digest(*DOCUMENT_FIELDS[:-1], altered)})
    siblings = F.transform("path", lambda step: F.concat(step["left"], step["right"]))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        merkle_manifest.fold(F.col("found_leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in the four leading principal components, scaled to variance 1."""
    return whitening.whiten(_table(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.col("deviation").cast("long"))
