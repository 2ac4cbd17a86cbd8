import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus():
    """Rows (doc_id, text, lang, source, n_chars) made up for the tests: invented words, copies,
    near copies, odd white space, nulls, repeated ids and rows, and one long text."""
    rng = random.Random(7)
    words = {lang: ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(80)]
             for lang, parts in (("en", ["th", "er", "ing", "and", "wh"]),
                                 ("de", ["sch", "ung", "ä", "keit", "pf"]))}
    rows = []
    for number in range(80):
        lang = "en" if number % 3 else "de"
        text = " ".join(rng.choice(words[lang]) for _ in range(rng.randint(5, 120)))
        rows.append((number, text, lang if number % 7 else None, f"s{number % 4}", len(text)))
    long = " ".join(rng.choice(words["en"]) for _ in range(4000))
    texts = [None, "", " \t\n", "One", "one", "a  b\tc", "a b c", "a\nb c ", "12 !! 34", "'s it's é́ ΑΣ.",
             long, long, long + " end", "\x1cx \x1c y\x85z", rows[5][1], rows[5][1], "x" * 5000]
    rows += [(100 + i, text, None if text is None else "en", None, None) for i, text in enumerate(texts)]
    return rows + [rows[3], rows[3], (3, "another text", "en", "s0", 12), (None, "no id", "en", "s", 5),
                   (None, "no id", "en", "s", 5), (None, None, None, None, None)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The rows over several partitions, with columns whose names the operators use themselves."""
    from pyspark.sql import functions as F
    return spark.createDataFrame(corpus, SCHEMA).repartition(5).withColumns(
        {name: F.lit("own") for name in ("run", "row", "fp", "rate", "keeper", "component", "found", "_id", "_text_key",
                                   "_n", "_draw", "_copies", "document", "draw", "tokens", "membership", "_label_id")}).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
