"""Byte-level BPE by a lazily determinised finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when every two neighbours are: the
merges, applied to the bytes of both, give the two back. So the encoding of each prefix of a text
is the encoding of a shorter prefix plus one token, and one left-to-right pass finds that last token
for every prefix. The transducer's state holds what this needs: for every prefix at which an unfinished
token may begin, where that token stands in the trie of the vocabulary and the token before it. The
encodings of these prefixes agree up to a point not far back, and the tokens before it leave. States and
arcs are made when a text first needs them and then reused.
"""

import base64
import codecs
import hashlib
import math
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split of a text into pieces that are encoded separately, as published with the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# What a Python worker remembers. States start anew when there are too many, words that weren't seen
# for long are forgotten.
MAX_STATES = 200_000
MAX_WORDS = 300_000
MAX_WORD_CHARS = 64
# Bytes of one piece after which settled tokens leave.
WINDOW = 4096


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank from the text of a rank file: lines of base64 bytes and a number."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BpeTransducer:
    """Encodes byte strings by merge ranks; see the module's description."""

    def __init__(self, ranks: dict[bytes, int], max_states: int):
        self.ranks, self.max_states = ranks, max_states
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        # The trie of the vocabulary. Its nodes are the proper prefixes of tokens; the root is 0.
        nodes = {b"": 0}
        for token in ranks:
            for end in range(1, len(token)):
                nodes.setdefault(token[:end], len(nodes))
        self.depth = [len(prefix) for prefix in nodes]
        # By 256 * node + byte: the token that ends here (or -1) and the node that follows (or 0).
        self.steps = {256 * nodes[read[:-1]] + read[-1]: (ranks.get(read, -1), nodes.get(read, 0))
                      for read in nodes.keys() | ranks.keys() if read}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        """A state lists its open starts, the one at the current position last: the trie node and the last
        token before it by turns, in one flat tuple, as a worker holds very many. So it ends with the last
        token of the prefix that led to it, which `ends` repeats for quick access."""
        start = (0, -1)
        self.number_of, self.states, self.ends = {start: 0}, [start], [-1]
        self.arcs: dict[int, int] = {}  # the next state by 256 * state + byte

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that the last merge of a token joined; none for a single byte."""
        if token not in self.halves:
            data = self.token_bytes[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], math.inf), i) for i in range(len(parts) - 1))
                if rank == math.inf:
                    raise ValueError("the vocabulary's ranks aren't from merges")
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether `right` can follow `left` in an encoding (-1: nothing precedes).

        Both are taken apart again at their common border, the later merge first. They fit unless two
        parts that lay there at the same time would have been merged before the parts were used up.
        """
        if left < 0:
            return True
        fits = self.fits.get((left, right))
        if fits is None:
            if len(self.fits) > 2 * self.max_states:
                self.fits.clear()
            fits = self.fits[left, right] = self._fits(left, right)
        return fits

    def _fits(self, left: int, right: int) -> bool:
        left_ends = right_ends = math.inf
        while True:
            left_half, right_half = self._halves(left), self._halves(right)
            left_made, right_made = left if left_half else -1, right if right_half else -1
            merged = self.ranks.get(self.token_bytes[left] + self.token_bytes[right])
            # Of equal merges the leftmost goes first.
            if merged is not None and max(left_made, right_made) < merged < left_ends and merged <= right_ends:
                return False
            if left_made > right_made:
                left, left_ends = left_half[1], left
            elif right_half:
                right, right_ends = right_half[0], right
            else:
                return True

    def _arc(self, state: int, byte: int) -> int:
        """The state that follows when a byte is read."""
        open_starts, ended, step, flat = [], None, self.steps.get, iter(self.states[state])
        for node, last in zip(flat, flat):
            token, child = step(256 * node + byte, (-1, 0))
            if token >= 0 and ended is None and self.neighbours(last, token):
                ended = token
            if child:
                open_starts += child, last
        if ended is None:
            raise ValueError("the vocabulary lacks single bytes or its ranks aren't from merges")
        number = self.arcs[256 * state + byte] = self._number((*open_starts, 0, ended))
        return number

    def _number(self, state: tuple) -> int:
        number = self.number_of.get(state)
        if number is None:
            number = self.number_of[state] = len(self.states)
            self.states.append(state)
            self.ends.append(state[-1])
        return number

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        tokens, lasts, state, arcs, ends = [], [], 0, self.arcs, self.ends
        for start in range(0, len(piece), WINDOW):
            if start:
                settled = self._settled(state, lasts)
                tokens += self._walk_back(lasts, settled)
                del lasts[:settled]
            for byte in piece[start:start + WINDOW]:
                try:
                    state = arcs[256 * state + byte]
                except KeyError:
                    if len(self.states) > self.max_states:
                        state = self._restart(state)
                        arcs, ends = self.arcs, self.ends
                    state = self._arc(state, byte)
                lasts.append(ends[state])
        return tokens + self._walk_back(lasts, len(lasts))

    def _walk_back(self, lasts: list[int], end: int) -> list[int]:
        """The encoding of the first `end` bytes from the last token of each prefix."""
        tokens = []
        while end > 0:
            tokens.append(lasts[end - 1])
            end -= self.length[tokens[-1]]
        return tokens[::-1]

    def _settled(self, state: int, lasts: list[int]) -> int:
        """Where the encodings of all open starts still agree: later bytes change nothing before."""
        ends = {len(lasts) - self.depth[node] for node in self.states[state][::2]}
        while len(ends) > 1:
            furthest = max(ends)
            ends.remove(furthest)
            ends.add(furthest - self.length[lasts[furthest - 1]])
        return ends.pop()

    def _restart(self, state: int) -> int:
        """Forget all states but one and return its new number."""
        current = self.states[state]
        self._forget()
        return self._number(current)


class WordCache(dict):
    """The ids, as int32 bytes, of words seen before; others are split and encoded. `before` is
    what precedes each word: a space or nothing. When the cache is full, its words become the old ones,
    and those of them that don't occur again are forgotten when it is full the next time."""

    def __init__(self, transducer: BpeTransducer, pieces, before: str, max_words: int):
        super().__init__()
        self.transducer, self.pieces, self.before, self.old = transducer, pieces, before, {}
        self.max_words = max_words
        self.parts: dict[str, bytes] = {}  # of words with punctuation, as "word", "word," and "word."

    def _part(self, piece: str) -> bytes:
        found = self.parts.get(piece)
        if found is None:
            found = array("i", self.transducer.encode(piece.encode())).tobytes()
            if len(piece) <= MAX_WORD_CHARS:
                if len(self.parts) >= self.max_words:
                    self.parts.clear()
                self.parts[piece] = found
        return found

    def __missing__(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            text = self.before + word
            found = b"".join([self._part(piece) for piece in
                              ((text,) if word.isalpha() else self.pieces.findall(text))])
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= self.max_words // 2:
                self.old = dict(self)
                self.clear()
            self[word] = found
        return found


class Codec:
    """Text to ids and back for one vocabulary. `memory` is the part of MAX_STATES and MAX_WORDS that it
    may remember; with less it encodes the same, but slower."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, memory: float = 1.0):
        self.transducer = BpeTransducer(parse_ranks(rank_file), int(memory * MAX_STATES))
        pieces = regex.compile(pattern)
        self.spaced = WordCache(self.transducer, pieces, " ", int(memory * MAX_WORDS))
        self.first = WordCache(self.transducer, pieces, "", int(memory * MAX_WORDS))
        self.loose_space = regex.compile(r" (?!\S)")
        self.word_space = regex.compile(r" (?=\S)")
        tokens = self.transducer.token_bytes
        self.tokens = [tokens.get(rank, b"") for rank in range(max(tokens, default=-1) + 1)]
        self.decimals = [str(rank) for rank in range(len(self.tokens))]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. The pattern always starts a piece at a space before a visible
        character, so the text may be cut there and each word looked up."""
        words = (self.word_space.split(text) if self.loose_space.search(text)
                 else text.split(" "))
        head = self.first[words[0]]
        return np.frombuffer(head + b"".join(map(self.spaced.__getitem__, words[1:])), np.int32)

    def decode_stream(self, ids: np.ndarray, chunk: int = 65_536):
        """Yield the text of the ids piece by piece. A character whose bytes lie in two chunks is
        completed by the incremental UTF-8 decoder; bytes that form none become U+FFFD."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.tokens.__getitem__
        for start in range(0, len(ids), chunk):
            yield reader.decode(b"".join(map(token, ids[start:start + chunk].tolist())))
        yield reader.decode(b"", final=True)

    def decoded_sha256(self, ids: np.ndarray) -> str:
        """Digest of the text of the ids in UTF-8, without holding the text."""
        decoded = hashlib.sha256()
        for part in self.decode_stream(ids):
            decoded.update(part.encode())
        return decoded.hexdigest()


_codecs: dict[tuple[bytes, float], Codec] = {}


def _codec(rank_file: bytes, memory: float = 1.0) -> Codec:
    """One codec per Python worker, kept from task to task."""
    key = hashlib.sha256(rank_file).digest(), memory
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(rank_file, memory=memory)
    return _codecs[key]


def with_token_ids(documents: DataFrame, rank_file: bytes, text_col: str = "text",
                   ids_col: str = "token_ids", digest_col: str = "decoded_sha256") -> DataFrame:
    """`documents` with the ids of each whole text (null: none) as an array of int, and the SHA-256
    of the text decoded from them, which equals that of the text in UTF-8. Columns already called
    `ids_col` or `digest_col` are replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    # Arrow holds the ids in 4 bytes each; as Python objects those of one batch would fill a worker. A
    # batch of them and the table being written need room, so the codec remembers half as much.
    @F.arrow_udf("ids array<int>, digest string")
    def encode(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # what earlier batches and steps left in this worker
        codec, ids, bounds, digests = _codec(shared.value, memory=0.5), array("i"), [0], []
        for text in texts:
            own = codec.encode(text.as_py())
            ids.frombytes(own.tobytes())
            bounds.append(len(ids))
            digests.append(codec.decoded_sha256(own))
        held = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), held),
                                           pa.array(digests, pa.string())], names=["ids", "digest"])

    encoded = encode(F.coalesce(F.col(text_col), F.lit("")))
    return documents.withColumns({ids_col: encoded["ids"], digest_col: encoded["digest"]})


def round_trip(documents: DataFrame, rank_file: bytes, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode each text, decode the ids, and return digests of both: doc_id, n_tokens, ids_sha256
    (of the decimal ids joined by commas) and decoded_sha256 (of the decoded text in UTF-8).

    A null text counts as an empty one; rows stay as they are, repeated or not. Ids are not kept,
    so a task holds those of one document at a time.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        codec, found = _codec(shared.value), []
        for text in texts:
            ids = codec.encode(text)
            listed = ",".join(map(codec.decimals.__getitem__, ids.tolist())).encode()
            found.append((len(ids), hashlib.sha256(listed).hexdigest(), codec.decoded_sha256(ids)))
        return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    result = documents.select(F.col(id_col).alias("doc_id"),
                              digests(F.coalesce(F.col(text_col), F.lit(""))).alias("d"))
    return result.select("doc_id", "d.*")
