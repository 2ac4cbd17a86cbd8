"""Byte-level BPE and token blocks against the libraries themselves, and exact round trips."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import byte_bpe, token_blocks


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe.parse_ranks(ranks))


@pytest.mark.parametrize("states", [byte_bpe.MAX_STATES, 30])
def test_transducer_equals_merging(ranks, library, monkeypatch, states):
    """Random token sequences, spaces of all kinds and one long word; also when states run out."""
    monkeypatch.setattr(byte_bpe, "MAX_STATES", states)
    rng, codec = random.Random(1), byte_bpe.Codec(ranks)
    tokens = list(byte_bpe.parse_ranks(ranks))
    texts = [b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 8))).decode("utf-8", "replace")
             for _ in range(600)]
    texts += ["".join(rng.choice("  \n\t\x1c\x85aeinst'é中1!") for _ in range(60)) for _ in range(400)]
    texts += ["", " ", "a" * 3000, "ab" * 2000 + " ", "  x  "]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert "".join(codec.decode_stream(ids, chunk=3)) == text


def test_a_codec_with_little_memory_encodes_the_same(ranks, library):
    """Invented words, many more than it may remember."""
    rng, codec = random.Random(2), byte_bpe.Codec(ranks, memory=0.001)
    for _ in range(60):
        text = " ".join("".join(rng.choice("aeinstr'é,") for _ in range(rng.randint(1, 9))) for _ in range(50))
        assert codec.encode(text).tolist() == library.encode_ordinary(text)
    assert len(codec.transducer.states) <= 202 and len(codec.spaced) + len(codec.spaced.old) <= 300


def test_round_trip_digests(documents, corpus, ranks, library):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    encoded = [(row[0], row[1] or "", library.encode_ordinary(row[1] or "")) for row in corpus]
    expected = Counter((i, len(ids), sha(",".join(map(str, ids))), sha(text)) for i, text, ids in encoded)
    assert Counter(map(tuple, byte_bpe.round_trip(documents, ranks).collect())) == expected
    held = byte_bpe.with_token_ids(documents, ranks).select("doc_id", "token_ids").collect()
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in held) == Counter(
        (i, tuple(ids)) for i, _, ids in encoded)


@pytest.mark.parametrize("size", [1, 2, 127, 128, 129, 5000, 400_000])
def test_block_round_trip(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.3, size), 40_000).astype(np.uint32)
    table = token_blocks.FrequencyTable(np.bincount(ids))
    block = token_blocks.encode_block(ids, table)
    assert (token_blocks.decode_block(block, table) == ids).all()
    last = len(block["restart_at"]) - 1  # a part decodes without those before it
    part = token_blocks.decode_part(block, table, last)
    assert (part == ids[len(ids) - len(part):]).all()


def test_damaged_block_is_noticed():
    ids = np.arange(3000, dtype=np.uint32) % 50
    table = token_blocks.FrequencyTable(np.bincount(ids))
    block = token_blocks.encode_block(ids, table)
    block["words"] = block["words"][:40] + bytes([block["words"][40] ^ 1]) + block["words"][41:]
    with pytest.raises((ValueError, IndexError)):
        token_blocks.decode_block(block, table)


def test_long_words_are_encoded_but_not_remembered(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = token_blocks.WordEncoder(file.read())
    texts = ["short " + "blob" * 500, "blob" * 500 + "!? again", "q7" * 300 + " short", "ok" + "!" * 200]
    expected = [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    for _ in range(2):
        assert encoder.encode(texts) == expected
        assert {"short", "again"} <= set(encoder) and max(map(len, encoder)) <= token_blocks.MAX_WORD_CHARS


@pytest.mark.parametrize("block_tokens", [token_blocks.BLOCK_TOKENS, 500])
def test_token_files(spark, documents, corpus, tokenizer_dir, tmp_path, monkeypatch, block_tokens):
    monkeypatch.setattr(token_blocks, "BLOCK_TOKENS", block_tokens)
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        content = file.read()
    token_blocks.write_tokens(documents, content, f"{tmp_path}/tokens")
    found = token_blocks.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    expected = Counter()
    for row in corpus:
        ids = library.encode(row[1] or "", add_special_tokens=False).ids + [token_blocks.END_OF_TEXT]
        expected[row[0], np.array(ids, "<u4").tobytes()] += 1
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == expected
    order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    at = 0
    for row in found:
        assert row.start == at
        at += len(row.ids) // 4


def test_empty_tables(spark, no_documents, ranks, tokenizer_dir, tmp_path):
    assert byte_bpe.round_trip(no_documents, ranks).count() == 0
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as file:
        token_blocks.write_tokens(no_documents, file.read(), f"{tmp_path}/none")
    assert token_blocks.read_tokens(spark, f"{tmp_path}/none").count() == 0
