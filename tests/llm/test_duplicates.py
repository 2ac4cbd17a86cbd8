"""Exact and near duplicates against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salescope.llm import exact_dedup, simhash
from salescope.llm.components import connected_components


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(documents, corpus):
    groups = defaultdict(list)
    for row in corpus:
        groups[normalised(row[1])].append(row[0])
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), digest) for i in ids)
    found = exact_dedup.exact_duplicates(documents).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_dropping_exact_duplicates_keeps_columns(documents, corpus):
    result = exact_dedup.drop_exact_duplicates(documents)
    assert result.columns == documents.columns
    rows = result.collect()
    assert len(rows) == len({normalised(r[1]) for r in corpus})
    assert len({normalised(r.text) for r in rows}) == len(rows)


def test_runs_merge_over_several_rounds(spark):
    rows = spark.range(3000).select((F.col("id") % 700).alias("doc_id"),
                                    F.concat(F.lit("t"), F.col("id") % 50).alias("text")).repartition(40)
    found = exact_dedup.exact_duplicates(rows)
    assert found.filter("kept").count() == 50
    assert found.filter("keep_id >= 50 OR group_size != 60").count() == 0


def reference_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values):
    """Least position reachable over values that differ in at most three bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if label[j] < label[i] and (a ^ b).bit_count() <= 3:
                    label[i], changed = label[j], True
    return label


def test_near_duplicate_groups(documents, corpus):
    prints = [reference_fingerprint(r[1]) for r in corpus]
    label = brute_components(prints)
    ids = defaultdict(list)
    for row, own in zip(corpus, label):
        ids[own].append(row[0])
    expected = Counter((row[0], f"{value:016x}", min((i for i in ids[own] if i is not None), default=None))
                       for row, value, own in zip(corpus, prints, label))
    assert Counter(map(tuple, simhash.near_duplicate_groups(documents).collect())) == expected
    assert simhash.drop_near_duplicates(documents).count() == len(ids)


@pytest.mark.parametrize("tile", [simhash.TILE, 20])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, tile):
    """A dense cloud of fingerprints, a chain, and noise; also with cells cut into small tiles."""
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(3)
    flips = lambda n: int(sum(1 << int(b) for b in rng.choice(64, n, replace=False)))
    centre = int(rng.integers(1 << 63))
    values = {centre ^ flips(int(rng.integers(1, 4))) for _ in range(150)} | {centre}
    chain = int(rng.integers(1 << 63))
    for _ in range(40):
        chain ^= flips(3)
        values.add(chain)
    values |= {int(x) for x in rng.integers(0, 1 << 63, 60)}
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    component = {r.node: r.component for r in connected_components(links).collect()}
    label = brute_components(values)
    mine = [component.get(v, v) for v in signed]
    assert len(set(zip(mine, label))) == len(set(mine)) == len(set(label))


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    found = connected_components(edges)
    assert found.count() == 301 and found.select("component").distinct().count() == 1


def test_empty_tables(no_documents):
    assert exact_dedup.exact_duplicates(no_documents).count() == 0
    assert exact_dedup.drop_exact_duplicates(no_documents).count() == 0
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    assert simhash.drop_near_duplicates(no_documents).count() == 0
