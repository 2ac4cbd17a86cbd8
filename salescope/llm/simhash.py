"""Near-duplicates by 64-bit SimHash, linked with BK-trees.

A document's fingerprint has a bit set if more than half of its word shingles' hashes have it.
Fingerprints within `RADIUS` bits agree on at least one of four 16-bit blocks, and of the other 48
bits on at least one of four 12-bit blocks. Each of these 16 pairs of blocks cuts the distinct
fingerprints into cells; a BK-tree per cell, its children keyed by their Hamming distance to the
parent, finds the pairs within the radius by following only edges that can lead to one. A cell
reports a spanning forest of what it linked, never all pairs.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.rows import cut, id_key, look_up, numbered, only

RADIUS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
# A cell with more fingerprints is split into tiles of at most twice this many.
TILE = 4000
# Tree searches that run side by side; bounds the frontier to this many times a tile.
SEARCHES = 1000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text. Words are split at ASCII white space after lower-casing
    A-Z; fewer words than a shingle form one shingle, and no words give 0."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    last = min(shingle_words, len(words)) - 1
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[last:].tolist())], np.uint64)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes, counted in slices of bounded size."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint_column(text_col, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint as a signed long, computed in Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([simhash(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return fingerprints(F.coalesce(text_col, F.lit("")))


class BKForest:
    """BK-trees over `values` (uint64), one per run of equal `cells` (sorted). Values are distinct
    within a cell. All trees are built, and searched, level by level in whole arrays."""

    def __init__(self, cells: np.ndarray, values: np.ndarray):
        first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        self.values = values
        self.root = np.repeat(first, np.diff(np.r_[first, len(values)]))
        item = np.setdiff1d(np.arange(len(values)), first, assume_unique=True)
        node = self.root[item]
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(item):
            # An edge is a parent and a distance. The first item on it becomes the child.
            edge = node * 65 + np.bitwise_count(values[item] ^ values[node])
            taken, lead, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(item[lead])
            node = item[lead][place]
            item, node = np.delete(item, lead), np.delete(node, lead)
        edge, child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def pairs(self, radius: int):
        """Yield arrays (i, j) of the positions within the radius of each other in one cell."""
        for start in range(0, len(self.values), SEARCHES):
            query = np.arange(start, min(start + SEARCHES, len(self.values)))
            node = self.root[query]
            while len(query):
                away = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                near = (away <= radius) & (node < query)
                if near.any():
                    yield query[near], node[near]
                low = np.searchsorted(self.edge, node * 65 + np.maximum(away - radius, 0))
                high = np.searchsorted(self.edge, node * 65 + np.minimum(away + radius, 64), "right")
                width = high - low
                offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                query, node = np.repeat(query, width), self.child[np.repeat(low, width) + offset]


def spanning_labels(size: int, pairs) -> np.ndarray:
    """For each of `size` positions the least position it is connected to."""
    label = np.arange(size)
    for i, j in pairs:
        while True:
            a, b = label[i], label[j]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (deeper := label[label] != label).any():
                label[deeper] = label[label[deeper]]
    return label


def _links(radius: int):
    def link(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        label = spanning_labels(len(values), BKForest(cells, values).pairs(radius))
        moved = label != np.arange(len(values))
        signed = values.view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(signed[moved]), pa.array(signed[label[moved]])], names=["a", "b"])

    def run(batches):
        """Batches come sorted by tile; a tile that may continue waits for the next batch."""
        cells, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cells = np.r_[cells, batch.column("tile").to_numpy(zero_copy_only=False)]
            values = np.r_[values, batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)]
            whole = np.searchsorted(cells, cells[-1]) if len(cells) else 0
            if whole:
                yield link(cells[:whole], values[:whole])
                cells, values = cells[whole:], values[whole:]
        if len(cells):
            yield link(cells, values)

    return run


def _block_masks() -> list[int]:
    """Signed masks of a 16-bit block with each 12-bit block of the other 48 bits."""
    masks = []
    for block in range(4):
        rest = [bit for bit in range(64) if bit // 16 != block]
        for part in range(4):
            bits = [*range(16 * block, 16 * block + 16), *rest[12 * part:12 * part + 12]]
            mask = sum(1 << bit for bit in bits)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints `fp` exactly as all pairs within the
    radius (3 at most) would."""
    if radius > 3:
        raise ValueError("blocks guarantee to find pairs of at most 3 differing bits")
    keys = [F.xxhash64(F.lit(number), F.col("fp").bitwiseAND(F.lit(mask)))
            for number, mask in enumerate(_block_masks())]
    cells = fingerprints.select("fp", F.explode(F.array(*keys)).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.count("*").alias("size")).filter("size > 1")
    # A large cell is cut into parts, and each pair of parts is a tile that one task searches.
    parts = F.ceil(F.col("size") / TILE)
    own = F.pmod(F.xxhash64("fp"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    tiles = (cells.join(sizes, "cell").select("fp", "cell", own.alias("own"), other.alias("other"))
             .select("fp", F.xxhash64("cell", F.least("own", "other"),
                                      F.greatest("own", "other")).alias("tile")))
    return (tiles.repartition("tile").sortWithinPartitions("tile", "fp")
            .mapInArrow(_links(radius), "a long, b long"))


def _grouped(documents: DataFrame, shingle_words: int, radius: int, id_col: str,
             text_col: str) -> DataFrame:
    """Numbered rows with fp and keeper: the least (has no id, id, row) of the component."""
    rows = numbered(documents, F.col(id_col).alias("doc_id"), *id_key(id_col, text_col),
                    fingerprint_column(F.col(text_col), shingle_words).alias("fp"))
    keeper = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    distinct = cut(rows.groupBy("run", "fp").agg(keeper.alias("keeper"))
                   .groupBy("fp").agg(F.min("keeper").alias("keeper")))
    component = connected_components(near_links(distinct.select("fp"), radius))
    labelled = distinct.join(component.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "keeper", F.coalesce("component", "fp").alias("component"))
    least = labelled.groupBy("component").agg(F.min("keeper").alias("keeper"))
    return look_up(rows, labelled.drop("keeper").join(least, "component").drop("component"), "fp")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = RADIUS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest document id reachable over fingerprints that differ in at most `radius` bits.

    Null, empty and blank texts have fingerprint 0 and link like any other. Repeated rows stay
    repeated; a component without any id has a null component_id.
    """
    return _grouped(documents, shingle_words, radius, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = RADIUS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group (the one with the smallest id), with all its
    columns."""
    grouped = _grouped(documents, shingle_words, radius, id_col, text_col)
    return only(documents, grouped.filter(F.col("row") == F.col("keeper.row")), id_col, text_col)
