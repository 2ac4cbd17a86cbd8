"""The manifest's digests and proofs against a plain recursive tree."""

import hashlib

import pytest

from salescope.llm import merkle_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The root of a list of digests."""
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[at:at + 3])) for at in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 2, 6])
def test_roots_and_proofs(spark, documents, corpus, block_levels):
    found = merkle_manifest.merkle_manifest(documents, ["doc_id", "text"], block_levels=block_levels)
    found = found.withColumn("folded", merkle_manifest.fold(found["leaf"], found["path"])).collect()
    trees = {}
    for doc_id, text, _, source, _ in corpus:
        trees.setdefault(source or "", []).append((doc_id is not None, doc_id or 0, row_digest([doc_id, text])))
    leaves = {name: [leaf for *_, leaf in sorted(rows)] for name, rows in trees.items()}
    subroots = {name: grow(rows) for name, rows in leaves.items()}
    assert sorted(row.leaf for row in found) == sorted(sum(leaves.values(), []))
    assert {row.source or "": row.subroot for row in found} == subroots
    assert {row.root for row in found} == {grow([subroots[name] for name in sorted(subroots)])}
    assert all(row.folded == row.root for row in found)


def test_a_changed_row_fails_its_proof(spark, documents):
    found = merkle_manifest.merkle_manifest(
        documents, ["text"], carried={"now": merkle_manifest.row_digest("doc_id", "text")})
    assert found.filter(merkle_manifest.fold(found["now"], found["path"]) == found["root"]).count() == 0


def test_one_row_and_none(spark, no_documents):
    assert merkle_manifest.merkle_manifest(no_documents, ["text"]).count() == 0
    row, = merkle_manifest.merkle_manifest(spark.createDataFrame([(1, None, None)], "doc_id int, text string, source string"),
                                           ["doc_id", "text"]).collect()
    assert row.leaf == row.subroot == row.root == digest("1:1-") and row.path == []
