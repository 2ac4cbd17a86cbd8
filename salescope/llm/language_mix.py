"""Language identification by multilingual mixture inference.

A text is a mixture of languages. Each learned language gives every byte trigram a likelihood;
expectation-maximisation finds the proportions under which the whole text is most likely. Languages
join the set one by one, and stay only if the likelihood gains more than a penalty per language.
The prediction is the language with the largest proportion.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 14
EM_ROUNDS = 12
# Trigrams overlap, so three of them count as one observation.
OVERLAP = 3

_LETTER = regex.compile(r"\p{L}")
_tables = np.random.default_rng(20240301).integers(0, BUCKETS, (3, 256)).astype(np.uint16)


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams of the lower-cased text between two spaces."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    codes = _tables[0][data[:-2]] ^ _tables[1][data[1:-1]] ^ _tables[2][data[2:]]
    return np.bincount(codes, minlength=BUCKETS)


def learn_languages(labelled: DataFrame, text_col: str = "text",
                    lang_col: str = "lang") -> pd.DataFrame:
    """Trigram log-likelihoods: one row per bucket, one column per language that has a text with
    a letter. Counts cover every labelled row; rows without text or language are left out."""

    def count(batches):
        totals = {}
        for batch in batches:
            for lang, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                if _LETTER.search(text):
                    counts = trigram_counts(text)
                    if lang in totals:
                        totals[lang] += counts
                    else:
                        totals[lang] = counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                names=["lang", "bucket", "n"])

    # At most BUCKETS rows per language reach the driver.
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .dropna().mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = rows.pivot(index="bucket", columns="lang", values="n").reindex(range(BUCKETS))
    smoothed = counts.fillna(0).astype(float) + 0.5
    return np.log(smoothed / smoothed.sum())


def infer_mixture(text: str, likelihoods: np.ndarray) -> np.ndarray:
    """The proportion of each language (columns of log-likelihoods) in the text."""
    counts = trigram_counts(text)
    seen = np.flatnonzero(counts)
    n, logs = counts[seen] / OVERLAP, likelihoods[seen]
    alone = n @ logs
    order = np.argsort(-alone, kind="stable")
    logs = logs - logs.max(axis=1, keepdims=True)
    chance = np.exp(logs)
    chosen, best = order[:1], float(n @ logs[:, order[0]])
    shares, penalty = np.ones(1), np.log(n.sum() + 1)
    # What the chosen languages explain worst points to the language that may join.
    while len(chosen) < likelihoods.shape[1]:
        explained = chance[:, chosen] @ shares
        gain = n @ (chance / explained[:, None])
        gain[chosen] = -np.inf
        added = int(np.argmax(gain))
        if gain[added] <= n.sum():  # the slope of the likelihood at proportion 0 is not positive
            break
        larger = np.append(chosen, added)
        own, mix = chance[:, larger], np.append(0.9 * shares, 0.1)
        for _ in range(EM_ROUNDS):
            mix = mix * (n / (own @ mix) @ own) / n.sum()
        reached = float(n @ np.log(own @ mix))
        if reached - best <= penalty:
            break
        chosen, shares, best = larger, mix / mix.sum(), reached
    result = np.zeros(likelihoods.shape[1])
    result[chosen] = shares
    return result


def language_column(text_col, model: pd.DataFrame, spark):
    """(lang_pred, score) of whole texts: the language with the largest proportion, and that
    proportion. Texts that are null or have no letter get `und` and 0."""
    shared = spark.sparkContext.broadcast((list(model.columns), model.to_numpy()))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        languages, likelihoods = shared.value
        found = []
        for text in texts:
            if not languages or not _LETTER.search(text):
                found.append((UNDETERMINED, 0.0))
                continue
            shares = infer_mixture(text, likelihoods)
            top = int(np.argmax(shares))
            found.append((languages[top], min(1.0, float(shares[top]))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify(F.coalesce(text_col, F.lit("")))


def identify_languages(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, lang_pred and score, learned from `labelled` only."""
    model = learn_languages(labelled, text_col, lang_col)
    found = language_column(F.col(text_col), model, documents.sparkSession)
    return documents.select(F.col(id_col).alias("doc_id"), found.alias("found")).select(
        "doc_id", "found.lang_pred", "found.score")


def keep_identified(documents: DataFrame, labelled: DataFrame, min_score: float = 1 / 3,
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents with a known language that fills at least `min_score` of the text, with all
    their columns. Rejected: no text, no letter, or no language that prevails."""
    model = learn_languages(labelled, text_col, lang_col)
    found = language_column(F.col(text_col), model, documents.sparkSession)
    return documents.filter((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
