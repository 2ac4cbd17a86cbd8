"""Token ids in binary blocks, entropy-coded by a static range asymmetric numeral system (rANS).

One frequency table, counted over the whole corpus, serves all blocks. A block holds the ids of
whole documents and decodes on its own: its ids are dealt to interleaved lanes that are coded side
by side, restart points every `STEPS_PER_RESTART` steps allow decoding from the middle or several
parts at once, and a checksum covers the ids. Blocks lie in Parquet files in ascending document
order, so any storage that Spark writes to can hold them and a rerun task replaces its own file.
"""

import json
import re
import zlib
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.packing import pack, unpack
from salescope.llm.rows import cut

END_OF_TEXT = 1
BLOCK_TOKENS = 1 << 20
LANES = 1024
STEPS_PER_RESTART = 256
SCALE_BITS = 18
# So many words are remembered, none of them longer than this.
MAX_WORDS = 1_500_000
MAX_WORD_CHARS = 64

_SEPARATORS = re.compile("[\x1c-\x1f]")
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


class FrequencyTable:
    """Counts scaled to sum to 2**SCALE_BITS, at least 1 for every id that occurs."""

    def __init__(self, counts: np.ndarray):
        counts = counts.astype(np.int64)
        present = counts > 0
        spare = (1 << SCALE_BITS) - int(present.sum())
        if spare < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} distinct ids")
        share = np.floor(counts / max(1, counts.sum()) * spare).astype(np.int64)
        frequency = present + share
        if present.any():
            frequency[np.argmax(counts)] += (1 << SCALE_BITS) - frequency.sum()
        self.frequency = frequency.astype(np.uint64)
        self.start = (np.cumsum(frequency) - frequency).astype(np.uint64)
        self.id_of_slot = np.repeat(np.arange(len(counts), dtype=np.uint32), frequency)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Code the ids (at least one). Lanes run backwards so that decoding runs forwards."""
    lanes = int(min(LANES, max(1, len(ids) // 128)))
    steps = -(-len(ids) // lanes)
    states, words, restarts, written = np.full(lanes, _LOW), [], [], 0
    for step in range(steps - 1, -1, -1):
        part = ids[step * lanes:(step + 1) * lanes]
        frequency, state = table.frequency[part], states[:len(part)]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        if full.any():
            words.append(state[full].astype(np.uint32))
            written += len(words[-1])
            state = np.where(full, state >> _WORD, state)
        quotient, rest = np.divmod(state, frequency)
        states[:len(part)] = (quotient << _SCALE) + rest + table.start[part]
        if step % STEPS_PER_RESTART == 0:
            restarts.append((written, states.copy()))
    restarts.reverse()
    return {"tokens": len(ids), "lanes": lanes,
            "words": b"".join(w.astype("<u4").tobytes() for w in reversed(words)),
            "restart_at": [written - before for before, _ in restarts],
            "restart_states": b"".join(s.astype("<u8").tobytes() for _, s in restarts),
            "checksum": zlib.crc32(ids.astype("<u4").tobytes())}


def decode_part(block: dict, table: FrequencyTable, part: int) -> np.ndarray:
    """The ids from one restart point to the next."""
    lanes, tokens = block["lanes"], block["tokens"]
    words = np.frombuffer(block["words"], "<u4")
    states = np.frombuffer(block["restart_states"], "<u8").reshape(-1, lanes)[part].copy()
    at = block["restart_at"][part]
    first = part * STEPS_PER_RESTART * lanes
    last = min(tokens, first + STEPS_PER_RESTART * lanes)
    ids, mask = np.empty(last - first, np.uint32), np.uint64((1 << SCALE_BITS) - 1)
    for begin in range(first, last, lanes):
        width = min(lanes, last - begin)
        state = states[:width]
        slot = state & mask
        found = table.id_of_slot[slot]
        state = table.frequency[found] * (state >> _SCALE) + slot - table.start[found]
        low = np.flatnonzero(state < _LOW)
        state[low] = state[low] << _WORD | words[at:at + len(low)]
        at += len(low)
        states[:width] = state
        ids[begin - first:begin - first + width] = found
    return ids


def decode_block(block: dict, table: FrequencyTable) -> np.ndarray:
    """All ids of a block; raises ValueError if they don't match its checksum."""
    ids = np.concatenate([decode_part(block, table, part)
                          for part in range(len(block["restart_at"]))])
    if zlib.crc32(ids.astype("<u4").tobytes()) != block["checksum"]:
        raise ValueError("a token block is damaged: its checksum doesn't match")
    return ids


class WordEncoder(dict):
    """Word to ids (little-endian uint32 bytes) by a tokenizer that never looks across white
    space. Words not seen before go through the tokenizer together; all but long ones stay remembered."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        model = json.loads(tokenizer_json)["model"]
        ending = model["end_of_word_suffix"]
        self.ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.ends_word[[i for token, i in model["vocab"].items() if token.endswith(ending)]] = True
        self.with_tail = re.compile(r"""([^\W\d_]+)([!-&(-/:-@[-`{-~]+)""")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, one bytes object each."""
        # Python also splits at the separators U+001C to U+001F, which the tokenizer keeps.
        split = [text.split(" " if _SEPARATORS.search(text) else None) for text in texts]
        if len(self) > MAX_WORDS:
            self.clear()
        found = [list(map(self.get, words)) for words in split]
        fresh = set()
        for words, ids in zip(split, found):
            fresh.update(compress(words, map(not_, ids)))
        self._learn(fresh)
        encoded = [b"".join([known or self[word] for known, word in zip(ids, words)])
                   for ids, words in zip(found, split)]
        # Long words hardly ever return, and a few encoded files would fill the memory.
        for word in fresh:
            if len(word) > MAX_WORD_CHARS:
                match = self.with_tail.fullmatch(word)
                for part in (word, *(match.groups() if match else ())):
                    if len(part) > MAX_WORD_CHARS:
                        self.pop(part, None)
        return encoded

    def _learn(self, words: set) -> None:
        plain, other, tails = [], [], {}
        for word in words:
            if word.isalpha():
                plain.append(word)
            elif match := self.with_tail.fullmatch(word):
                tails[word] = match.groups()
            else:
                other.append(word)
        # A word and the ASCII punctuation after it (no apostrophe: 's is a unit) are encoded
        # apart, so each is looked up alone.
        for part in {part for pair in tails.values() for part in pair}:
            if part not in self and part not in words:
                (plain if part.isalpha() else other).append(part)
        for start in range(0, len(plain), 20_000):
            self._learn_plain(plain[start:start + 20_000])
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        for word, ids in zip(other, encoded):
            self[word] = np.array(ids.ids, "<u4").tobytes()
        for word, (stem, tail) in tails.items():
            self[word] = self[stem] + self[tail]

    def _learn_plain(self, words: list[str]) -> None:
        """Words of letters only are one unit each, so one call can encode them all: a unit ends
        where a token has the end-of-word mark."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # a letter that the tokenizer's own tables don't know as one
            for word in words:
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
                self[word] = np.array(found, "<u4").tobytes()
            return
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * ends).tolist()):
            self[word] = data[start:end]
            start = end


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def _encoded(batches, tokenizer_json: str):
    """(document ids, ids with the end id) for slices of the batches; long texts come alone."""
    encoder, end = _encoder(tokenizer_json), np.array([END_OF_TEXT], "<u4").tobytes()
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            texts = part.column("text").to_pylist()
            yield part.column("doc_id").to_pylist(), [x + end for x in encoder.encode(texts)]


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Rows (doc_id, packed ids) of the documents (doc_id, text), computed once."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches):
        for numbers, encoded in _encoded(batches, shared.value):
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array([pack(np.frombuffer(x, "<u4")) for x in encoded])],
                names=["doc_id", "packed"])

    return cut(documents.mapInArrow(encode, "doc_id long, packed binary"))


def _unpacked(batches):
    """(document id, ids) of each row of `encode_documents`."""
    for batch in batches:
        for number, packed in zip(batch.column("doc_id").to_pylist(), batch.column("packed")):
            yield number, unpack(packed.as_py(), "<u4")


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents, end ids included."""

    def count(batches):
        total = np.zeros(1 << SCALE_BITS, np.int64)
        waiting, size = [], 0
        for _, ids in _unpacked(batches):
            waiting.append(ids)
            size += len(ids)
            if size > len(total):
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    # At most one row per vocabulary entry reaches the driver.
    rows = (encoded.mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(max((row["id"] for row in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return counts


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("tokens", pa.int64()), ("lanes", pa.int32()),
    ("words", pa.binary()), ("restart_at", pa.list_(pa.int64())), ("restart_states", pa.binary()),
    ("checksum", pa.int64())])
_BLOCK_DDL = ("part int, start long, doc_ids array<long>, doc_tokens array<long>, tokens long, "
              "lanes int, words binary, restart_at array<long>, restart_states binary, checksum long")


def write_tokens(documents: DataFrame, tokenizer_json: str, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the ids of every whole text, each document closed by the end id, below `path`:
    `table` (the frequency table) and `blocks`, in ascending order of the document id.

    A null text counts as an empty one. Rows without an id come first; repeated rows stay. A
    document longer than a block gets a block of its own size.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spark, packed = documents.sparkSession, encode_documents(texts, tokenizer_json)
    counts = count_ids(packed)
    (spark.createDataFrame([(counts.astype("<i8").tobytes(),)], "counts binary")
     .coalesce(1).write.parquet(f"{path}/table"))
    shared = spark.sparkContext.broadcast(counts)

    def write(batches):
        table, part, start = FrequencyTable(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def block():
            row = encode_block(np.concatenate(encoded), table) | {
                "part": part, "start": start, "doc_ids": doc_ids,
                "doc_tokens": [len(ids) for ids in encoded]}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for number, ids in _unpacked(batches):
            doc_ids.append(number)
            encoded.append(ids)
            size += len(ids)
            if size >= BLOCK_TOKENS:
                yield block()
                start, doc_ids, encoded, size = start + size, [], [], 0
        if doc_ids:
            yield block()

    (packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, _BLOCK_DDL).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids (little-endian
    unsigned 32-bit integers, the end id last). Blocks are decoded in parallel and verified."""
    counts = np.frombuffer(spark.read.parquet(f"{path}/table").first()["counts"], "<i8")
    blocks = spark.read.schema(_BLOCK_DDL).parquet(f"{path}/blocks")
    # One row per file that was written: what lies before each of them.
    sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    before = dict(zip((row["part"] for row in sizes),
                      np.cumsum([0, *(row["tokens"] for row in sizes)]).tolist()))
    shared = spark.sparkContext.broadcast((counts, before))

    def read(batches):
        all_counts, offsets = shared.value
        table = FrequencyTable(all_counts)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = decode_block(row, table).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                first = offsets[row["part"]] + row["start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(first + starts, pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(read, "doc_id long, start long, ids binary")
