"""The corpus pipeline on made-up documents."""

import hashlib

import corpus_pipeline


def test_stages_hand_on_documents(spark, documents, corpus, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    docs, counts = documents, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == documents.columns
        result.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
    assert documents.count() > counts[0] > counts[1] >= counts[2] <= counts[3] == counts[4]
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(encoded) == counts[4]
    # The ids of every document decode to its text.
    texts = {(row[0], hashlib.sha256((row[1] or "").encode()).hexdigest()) for row in corpus}
    assert {(row.doc_id, row.decoded_sha256) for row in encoded} <= texts
