"""Exact vector search, language identification, shards, url verdicts, mixing and model scores."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import (interpolated_lm, language_mix, pivot_search, sharding, soft_mixing,
                           url_trust)


@pytest.mark.parametrize("large", [1.0, 1e6])
def test_top_k_equals_brute_force(spark, monkeypatch, large):
    """Ties, a common vector, odd components, and blocks smaller than the table."""
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(pivot_search, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(pivot_search, "STEPS", (5, 25))
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6) * large]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 260)]
    odd = [(300, None), (320, [1.0, None, 2.0]), (340, [float("nan")] * 6), (360, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in pivot_search.top_k_inner_product(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    assert set(found) == {i for i in whole if i % 20 == 0}
    for query, got in found.items():
        scored = sorted((-sum(a * b for a, b in zip(whole[query], v)), i)
                        for i, v in whole.items() if i != query)[:20]
        assert got == [(n, i, -s) for n, (s, i) in enumerate(scored, 1)]


def test_repeated_vectors_count_once(spark):
    """Made-up vectors; some queries and candidates occur twice, one with a larger vector too."""
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(60)]
    repeated = [rows[0], rows[20], rows[7], rows[8], rows[8], (9, [rows[9][1][0] + 1, 0.0, 0.0, 0.0])]
    once, twice = (sorted(pivot_search.top_k_inner_product(
        spark.createDataFrame(table, "vec_id long, embedding array<double>"),
        F.col("vec_id") % 20 == 0).collect()) for table in (rows, rows + repeated))
    assert len(once) == 60 and twice == once


def test_languages_of_held_out_documents(spark, documents, corpus):
    labelled = documents.filter("doc_id % 4 != 2")
    found = language_mix.identify_languages(documents, labelled).collect()
    assert len(found) == len(corpus)
    lang = {r[0]: r[2] for r in corpus[:80]}
    judged = [(r.lang_pred == lang[r.doc_id]) for r in found
              if r.doc_id is not None and r.doc_id < 80 and r.doc_id % 4 == 2 and lang[r.doc_id]]
    assert sum(judged) / len(judged) >= 0.95
    assert all(0 <= r.score <= 1 for r in found)
    texts = spark.createDataFrame([(1, None), (2, ""), (3, "12 !!"), (4, "the")], "doc_id long, text string")
    assert [r.lang_pred for r in language_mix.identify_languages(texts, labelled).orderBy("doc_id").collect()][:3] == ["und"] * 3


def test_two_languages_in_one_text(documents, corpus):
    model = language_mix.learn_languages(documents)
    parts = {lang: " ".join(r[1] for r in corpus[:80] if r[2] == lang)[:3000] for lang in ("en", "de")}
    shares = language_mix.infer_mixture(parts["en"] + " " + parts["de"], model.to_numpy())
    assert 0.35 < shares.min() and abs(shares.sum() - 1) < 1e-6
    assert language_mix.infer_mixture(parts["en"], model.to_numpy()).max() > 0.97


def test_shards(documents, corpus):
    found = sharding.shard_documents(documents, 4).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in corpus)
    shard_of, slots, sizes = {}, defaultdict(list), Counter()
    for row in found:
        assert shard_of.setdefault(row.text_crc32, row.shard) == row.shard
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # One group of two long copies is more than a share; the other three shards are even.
    first, *rest = sorted(sizes.values(), reverse=True)
    assert first == 2 * (len(corpus[90][1]) + 1)
    assert len(rest) == 3


def test_shards_are_even_beside_large_groups():
    sizes = sorted([5000, 500, *range(1, 60)], reverse=True)
    bins, loads = sharding.fit_into(sizes, 4), Counter()
    for size, own in zip(sizes, bins):
        loads[own] += size
    assert loads[0] == 5000 and max(loads[1], loads[2], loads[3]) - min(loads[1], loads[2], loads[3]) <= 3


def test_best_fit_decreasing():
    rng = np.random.default_rng(2)
    sizes = sorted((int(x) for x in rng.integers(1, 90, 500)), reverse=True)
    expected, free = [], []
    for size in sizes:
        fitting = [(room, at) for at, room in enumerate(free) if room >= size]
        if fitting:
            free[min(fitting)[1]] -= size
        else:
            free.append(100 - size)
    bins = sharding.best_fit_decreasing(sizes, 100)
    loads = Counter()
    for size, own in zip(sizes, bins):
        loads[own] += size
    assert max(loads.values()) <= 100 and len(loads) == len(free)
    assert sharding.best_fit_decreasing([250, 100, 60, 40], 100) == [0, 1, 2, 2]


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_url_verdicts(spark):
    """Rules first; then distrust for a host that links to blocked ones, made up for the test."""
    link = '<a href="https://bad.net/x">x</a>'
    rows = [(1, "http://A.Example.NET/en/1?q", None), (2, "http://a.example.net/de/1", None),
            (3, "http://example.com/de/", None), (4, "http://xexample.com/de", None), (5, None, link),
            (6, "no scheme", ""), (7, "https://x.org/fr/#t", "<a href='//friend.com/'>"),
            (8, "http://linker.com", link), (9, "http://friend.com/a", None), (10, "http://bad.net/", None),
            (11, "http://net", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(table, RULES).collect()}
    assert found == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/de/1", "net/", "block"),
        3: ("example.com", "/de/", "example.com/de/", "block"), 4: ("xexample.com", "/de", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("x.org", "/fr/", "org/fr/", "allow"),
        8: ("linker.com", "", None, "block"), 9: ("friend.com", "/a", None, "allow"),
        10: ("bad.net", "/", "net/", "block"), 11: ("net", "", None, "allow")}


def judged_hosts(spark, links):
    """Verdict by host for pages made up for the test, one per host, with links to other hosts."""
    rows = [(n, f"http://{host}/", "".join(f'<a href="http://{to}">' for to in targets))
            for n, (host, targets) in enumerate(links.items())]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.host: r.verdict for r in url_trust.judge_urls(table, RULES).collect()}


def test_distrust_does_not_thin_out_with_linkers(spark):
    """All that link only to a blocked host are blocked, however many; one bad link among many,
    even to a blocked host that hardly anyone else links to, blocks nobody."""
    bad = {f"linker{n}.com": ["bad.net/"] for n in range(40)}
    popular = [f"popular{n}.com" for n in range(10)]
    clean = {f"clean{n}.com": popular for n in range(10)} | {"mostly.com": [*popular, "rare.net/"]}
    # Blocked hosts that link to each other add nothing to what they pass on.
    blocked = {"bad.net": ["rare.net/"], "rare.net": ["bad.net/"]}
    found = judged_hosts(spark, bad | clean | blocked | {host: [] for host in popular})
    assert {host for host, verdict in found.items() if verdict == "block"} == {*bad, *blocked}


def test_links_to_blocked_places_without_pages(spark):
    """Rules judge the urls that links name, whether or not their hosts have pages."""
    found = judged_hosts(spark, {
        "a.com": ["bad.net"], "b.com": ["bad.net/x?q", "worse.net/"], "c.com": ["a.com/"],
        "d.com": ["example.com/de/1"], "e.com": ["example.com/en/1"], "example.com": [],
        "f.com": ["x.example.net/en/1"], "g.com": ["bad.net/", "h.com/", "i.com/"]})
    assert {host for host, verdict in found.items() if verdict == "block"} == {"a.com", "b.com", "c.com", "d.com"}


def test_mixing_reaches_targets(spark):
    """Invented good and poor texts, half of them labelled."""
    rng = np.random.default_rng(4)
    kinds = {"good": [f"g{i}" for i in range(60)], "poor": [f"p{i}" for i in range(60)]}
    rows = [(i, " ".join(rng.choice(kinds["good" if i % 2 else "poor"], 40)), i % 2) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    labels = table.filter("doc_id < 500").select("doc_id", F.when(F.col("kind") == 1, "good").otherwise("poor").alias("domain"))
    found = soft_mixing.mixing_rates(table, labels, {"good": 0.8, "poor": 0.2}).join(table, "doc_id").collect()
    right = [(r.membership[0] > 0.5) == (r.kind == 1) for r in found if r.doc_id >= 500]
    assert sum(right) / len(right) > 0.98
    share = sum(r.rate * r.tokens for r in found if r.kind) / sum(r.rate * r.tokens for r in found)
    assert abs(share - 0.8) < 0.01 and min(r.rate for r in found) >= 0.999999
    mixed = soft_mixing.mix_documents(table, labels, {"good": 0.8, "poor": 0.2})
    assert mixed.columns == table.columns and 2300 <= mixed.count() <= 2700 and mixed.distinct().count() == 1000


def members(spark, rows):
    return spark.createDataFrame(rows, "tokens long, membership array<double>")


def fitted(frame, targets):
    rate = soft_mixing._rate(soft_mixing.fit_rates(frame, targets))
    reached, _ = soft_mixing.domain_tokens(frame, rate, len(targets))
    return reached / reached.sum(), [row[0] for row in frame.select(rate).collect()]


@pytest.mark.parametrize("sure", [1.0, 0.99, 0.9])
def test_scarce_domains_reach_large_targets(spark, sure):
    """Natural shares of 90 to 10 become 5 to 95."""
    frame = members(spark, [(50, [sure, 1 - sure])] * 90 + [(50, [1 - sure, sure])] * 10)
    target = 0.05 if sure > 0.95 else 0.12  # where documents count 10% elsewhere, no mix is purer than that
    shares, rates = fitted(frame, [target, 1 - target])
    assert abs(shares[0] - target) < 0.002 and min(rates) >= 1


def test_unreachable_targets_are_reported(spark, caplog):
    """No document is more than 60% of the second domain, so no mix is."""
    shares, rates = fitted(members(spark, [(10, [0.9, 0.1])] * 20 + [(10, [0.4, 0.6])] * 20), [0.1, 0.9])
    assert 0.5 < shares[1] <= 0.6 and min(rates) >= 1 and "out of reach" in caplog.text


def test_rates_equal_a_plain_fit(spark):
    """Three domains: repeats solve the least squares problem that numpy finds with the same totals."""
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(5, 90)), list(map(float, rng.dirichlet([0.2, 0.2, 0.2])))) for _ in range(300)]
    targets = [0.5, 0.3, 0.2]
    shares, rates = fitted(members(spark, rows), targets)
    tokens, share = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    own = (tokens * np.array(rates)) @ share
    assert np.allclose(shares, own / own.sum()) and np.allclose(shares, targets, atol=1.1e-3)
    # Plain small steps with the same total find nonnegative repeats that explain the targets as well.
    repeats = np.zeros(300)
    for _ in range(20_000):
        off = (tokens * (1 + repeats)) @ share - np.array(targets) * own.sum()
        repeats = np.maximum(0, repeats - 0.2 * share @ (off / (tokens @ share)))
    plain = (tokens * (1 + repeats)) @ share
    assert np.allclose(plain / plain.sum(), shares, atol=1.1e-3)


def test_model_scores(documents, corpus, monkeypatch):
    monkeypatch.setattr(interpolated_lm, "CHUNK_TOKENS", 700)
    monkeypatch.setattr(interpolated_lm, "RANGE_TOKENS", 2000)
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    tokens = [(r[0], [*re.findall(r"[^\x20\x09-\x0D]+", lower(r[1])), None]) for r in corpus]
    counts = Counter(w for i, words in tokens if not held(i) for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((-1 if i is None else i, held(i), len(words), sum(counts[w] > 0 for w in words), total,
                       round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words), 6))
                      for i, words in tokens)
    found = interpolated_lm.score_documents(documents, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens,
                   round(r.base_score, 6)) for r in found) == expected
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_bigrams_with_similar_keys_stay_apart(spark):
    """The keys of (w4742, w2415) and (w921, w2734) differ in their last 16 bits only."""
    table = spark.createDataFrame([(1, False, "w4742 w2415 w921 w2734")],
                                  "doc_id long, held_out boolean, text string")
    chunk = interpolated_lm._Chunk(interpolated_lm._chunks(table).first().asDict())
    assert len(chunk.bigrams) == 5


def test_empty_tables(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, domain string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (sharding.shard_documents(no_documents), url_trust.judge_urls(pages, RULES),
                   language_mix.identify_languages(no_documents, no_documents),
                   pivot_search.top_k_inner_product(vectors, F.col("vec_id") % 20 == 0),
                   soft_mixing.mixing_rates(no_documents, labels, {"good": 0.9, "poor": 0.1}),
                   interpolated_lm.score_documents(no_documents, F.lit(False))):
        assert result.count() == 0
