"""Language-model scores by deleted interpolation of bigrams, words and a uniform floor.

The probability of a word is a mixture of its maximum-likelihood estimates: after the word before
it, on its own, and equal for all words. How far each is trusted depends on how often the context
was seen: contexts fall into buckets by frequency, and expectation-maximisation finds each bucket's
weights on held-out counts, where every training token is scored by the counts of all the others.

No task holds the model. Documents are cut into chunks; a chunk asks for each of its distinct words
and bigrams once, in packs by range of a 64-bit key; one task per range adds up the counts of all
chunks and answers each in the order it asked.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from salescope.llm.rows import cut

CHUNK_TOKENS = 1_000_000
# Tokens behind one key range; sets how many counts a task holds at once.
RANGE_TOKENS = 4_000_000
SLICE_BYTES = 1_000_000
EM_ROUNDS = 200
# Estimates are binned by quarter octaves for the mixture weights.
BINS_PER_OCTAVE = 4
PROBABILITY_BINS = 200
CONTEXT_BUCKETS = 40

_END = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F)

_letters = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_letters[[9, 10, 11, 12, 13, 32]] = 0
_letters[65:91] = _letters[97:123]


class _Powers:
    """Powers of a number modulo 2**64, extended when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def up_to(self, size: int) -> np.ndarray:
        if len(self.values) < size:
            factors = np.full(max(size, 1 << 20), self.base, np.uint64)
            factors[0] = 1
            self.values = np.multiply.accumulate(factors)
        return self.values[:size]


_up, _down = _Powers(_BASE), _Powers(_INVERSE)


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for every word of the texts, with an end key after each text, and the number
    of keys of each text. Words are split at ASCII white space; A-Z count as a-z."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    letters = _letters[data]
    inside = letters != 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    ends_of_text = np.cumsum([len(text) + 1 for text in texts])
    words_before = np.searchsorted(starts, ends_of_text)
    keys = np.full(len(starts) + len(texts), _END)
    if len(starts):
        sums = np.add.reduceat(letters * _up.up_to(len(data)), starts)
        place = np.ones(len(keys), bool)
        place[words_before + np.arange(len(texts))] = False
        mixed = sums * _down.up_to(len(data))[starts]
        keys[place] = (mixed ^ mixed >> np.uint64(29)) * _LEFT
    return keys, np.diff(words_before, prepend=0) + 1


def _chunks(documents: DataFrame) -> DataFrame:
    """Packed chunks of the documents (doc_id, held_out, text): ids and lengths of the documents,
    the sorted keys of the distinct words, and each token's place among them."""

    def chunks(batches):
        part, number, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def chunk():
            doc_ids, held, keys, lengths = ([*x] for x in zip(*waiting))
            words, tokens = np.unique(np.concatenate(keys), return_inverse=True)
            lengths, held = np.concatenate(lengths), np.concatenate(held)
            train = int(lengths[~held].sum())
            return pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | number]), pa.array([len(tokens)]), pa.array([train]),
                 pa.array([[x for ids in doc_ids for x in ids]], pa.list_(pa.int64())),
                 pa.array([held.tobytes()]), pa.array([pack(lengths.astype(np.int64))]),
                 pa.array([pack_sorted(words)]), pa.array([pack(tokens.astype(np.int32))])],
                names=["chunk", "tokens", "train", "doc_ids", "held", "lengths", "words", "places"])

        for batch in batches:
            columns = [batch.column(name) for name in ("doc_id", "held_out", "text")]
            texts = columns[2].cast(pa.binary())
            start = 0
            while start < len(texts):
                end, amount = start, 0
                group = []
                while end < len(texts) and (not group or amount < SLICE_BYTES):
                    group.append(texts[end].as_py())
                    amount += len(group[-1])
                    end += 1
                keys, lengths = word_keys(group)
                waiting.append((columns[0][start:end].to_pylist(),
                                np.array(columns[1][start:end].to_pylist(), bool), keys, lengths))
                start, size = end, size + len(keys)
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield chunk()

    return cut(documents.mapInArrow(
        chunks, "chunk long, tokens long, train long, doc_ids array<long>, held binary, "
                "lengths binary, words binary, places binary"))


class _Chunk:
    """A chunk unpacked: its tokens, the tokens before them, and its distinct bigrams."""

    def __init__(self, row: dict):
        self.words = unpack_sorted(row["words"], np.uint64)
        self.place = unpack(row["places"], np.int32)
        self.lengths = unpack(row["lengths"], np.int64)
        self.held = np.frombuffer(row["held"], bool)
        end = np.searchsorted(self.words, _END).astype(np.int32)
        self.before = np.r_[end, self.place[:-1]]
        pairs = self.words[self.before] * _LEFT + (self.words[self.place] ^ _RIGHT) * _RIGHT
        self.bigrams, self.bigram = np.unique(pairs ^ pairs >> np.uint64(31), return_inverse=True)
        self.train = np.repeat(~self.held, self.lengths)


def _slices(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Bounds of each key range within sorted keys."""
    limits = [(number << 64) // ranges for number in range(1, ranges)]
    return np.r_[0, np.searchsorted(keys, np.array(limits, np.uint64)), len(keys)].astype(int)


def _requests(chunks: DataFrame, ranges: int) -> DataFrame:
    """What each chunk asks: packs of distinct keys with the chunk's own training counts."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk, rows = _Chunk(row), []
                for kind, keys, which in ((0, chunk.words, chunk.place),
                                          (1, chunk.bigrams, chunk.bigram)):
                    counts = np.bincount(which[chunk.train], minlength=len(keys)).astype(np.uint32)
                    bounds = _slices(keys, ranges)
                    rows += [(row["chunk"], kind, number, pack_sorted(keys[a:b]), pack(counts[a:b]))
                             for number, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*rows)],
                    schema=pa.schema([("chunk", pa.int64()), ("kind", pa.int32()),
                                      ("range", pa.int32()), ("keys", pa.binary()),
                                      ("counts", pa.binary())]))

    return chunks.select("chunk", "held", "lengths", "words", "places").mapInArrow(
        ask, "chunk long, kind int, range int, keys binary, counts binary")


def _answer(packs: pa.Table) -> pa.Table:
    """Add up the counts of one key range and answer every chunk in the order of its keys."""
    keys = [unpack_sorted(data.as_py(), np.uint64) for data in packs.column("keys")]
    counts = [unpack(data.as_py(), np.uint32) for data in packs.column("counts")]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    bounds = np.cumsum([0, *map(len, keys)])
    answers = [pack(total[place[a:b]]) for a, b in zip(bounds, bounds[1:])]
    known = [int((total > 0).sum()), *[0] * (len(keys) - 1)]
    return pa.table({"chunk": packs.column("chunk"), "kind": packs.column("kind"),
                     "range": packs.column("range"), "totals": pa.array(answers, pa.binary()),
                     "known": pa.array(known, pa.int64())})


def _with_counts(chunk_rows: pa.Table, answers: pa.Table):
    """A chunk with the corpus counts of each token's bigram, context and word."""
    row = chunk_rows.to_pylist()[0]
    chunk, found = _Chunk(row), {0: [], 1: []}
    for answer in sorted(answers.select(["kind", "range", "totals"]).to_pylist(),
                         key=lambda x: x["range"]):
        found[answer["kind"]].append(unpack(answer["totals"], np.int64))
    words, bigrams = (np.concatenate(found[kind]) for kind in (0, 1))
    return row, chunk, bigrams[chunk.bigram], words[chunk.before], words[chunk.place]


def _bin(probability: np.ndarray) -> np.ndarray:
    """0 for impossible, else 1 for certain and more for each quarter octave below."""
    with np.errstate(divide="ignore"):
        octaves = np.where(probability > 0, -np.log2(probability), np.inf)
    steps = np.minimum(octaves * BINS_PER_OCTAVE, PROBABILITY_BINS - 2)
    return np.where(probability > 0, 1 + np.rint(steps), 0).astype(np.int64)


def _bucket(context_count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context_count, 0) + 1).astype(np.int64), CONTEXT_BUCKETS - 1)


def _ratio(part: np.ndarray, whole) -> np.ndarray:
    return np.maximum(part, 0) / np.maximum(whole, 1)


def mixture_weights(cells: pd.DataFrame, uniform: float) -> np.ndarray:
    """Weights of bigram, word and uniform estimate for each context bucket, by expectation-
    maximisation over binned held-out tokens (bucket, bigram, word, n)."""
    weights = np.tile([0.4, 0.5, 0.1], (CONTEXT_BUCKETS, 1))
    weights[0] = [0, 0.9, 0.1]
    for bucket, own in cells.groupby("bucket"):
        estimates = np.stack([*(np.where(own[name] > 0, 2.0 ** (-(own[name] - 1) / BINS_PER_OCTAVE), 0)
                                for name in ("bigram", "word")), np.full(len(own), uniform)], axis=1)
        mix, count = np.array([0.4, 0.5, 0.1]), own["n"].to_numpy(float)
        for _ in range(EM_ROUNDS):
            share = estimates * mix
            mix = count @ (share / share.sum(axis=1, keepdims=True)) / count.sum()
        # A floor keeps every text possible, however the held-out tokens fell.
        weights[bucket] = (mix + 1e-6) / (mix + 1e-6).sum()
    return weights


def score_documents(documents: DataFrame, held_out, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the documents for which `held_out` is not true.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-a-half word counts) and score (log10
    probability under the interpolated model). A null text is an empty one and scores its end
    token; without any training document all tokens are equally likely.
    """
    chunks = _chunks(documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    tokens, train = chunks.agg(F.sum("tokens"), F.sum("train")).first()
    train, ranges = train or 0, max(1, -(-(tokens or 0) // RANGE_TOKENS))
    answers = cut(_requests(chunks, ranges).groupBy("kind", "range").applyInArrow(
        _answer, "chunk long, kind int, range int, totals binary, known long"))
    known = answers.filter("kind = 0").agg(F.sum("known")).first()[0] or 0
    both = chunks.select("chunk", "doc_ids", "held", "lengths", "words", "places").groupBy(
        "chunk").cogroup(answers.groupBy("chunk"))
    uniform = 1 / (known + 1)

    def held_out_cells(chunk_rows, chunk_answers):
        _, chunk, bigram, context, word = _with_counts(chunk_rows, chunk_answers)
        bigram, context, word = (x[chunk.train] - 1 for x in (bigram, context, word))
        cell = ((_bucket(context) * PROBABILITY_BINS + _bin(_ratio(bigram, context)))
                * PROBABILITY_BINS + _bin(_ratio(word, train - 1)))
        cells, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": cells, "n": n})

    # At most one row for each combination of bucket and bins, however large the corpus.
    rows = (both.applyInArrow(held_out_cells, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    cell = np.array([row["cell"] for row in rows], np.int64)
    weights = mixture_weights(pd.DataFrame({
        "bucket": cell // PROBABILITY_BINS ** 2, "bigram": cell // PROBABILITY_BINS % PROBABILITY_BINS,
        "word": cell % PROBABILITY_BINS, "n": [row["n"] for row in rows]}), uniform)

    def score(chunk_rows, chunk_answers):
        row, chunk, bigram, context, word = _with_counts(chunk_rows, chunk_answers)
        mix = weights[_bucket(context)]
        model = (mix[:, 0] * _ratio(bigram, context) + mix[:, 1] * _ratio(word, train)
                 + mix[:, 2] * uniform)
        base = (word + 0.5) / (train + 0.5 * (known + 1))
        first = np.cumsum(chunk.lengths) - chunk.lengths
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": chunk.held,
            "n_tokens": chunk.lengths, "n_known": np.add.reduceat((word > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), train, np.int64),
            "base_score": np.add.reduceat(np.log10(base), first),
            "score": np.add.reduceat(np.log10(model), first)})

    return both.applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                    "train_tokens long, base_score double, score double")
