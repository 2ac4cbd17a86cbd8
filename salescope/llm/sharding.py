"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Documents with equal texts form a group that must not be split. Groups are sorted by size and
each enters the bin with the tightest remaining capacity that still holds it, found in a balanced
tree. One process cannot pack the groups of a large corpus, so packing has two levels: every
partition packs its own groups into bundles of a small fixed capacity, and the bundles, whose
number is bounded by the capacity, are packed into the shards.
"""

from collections import defaultdict

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.rows import cut, look_up, numbered

# Bundles of full size for each shard: shard sizes differ by about one part in this many.
BUNDLES_PER_SHARD = 256


class CapacityTree:
    """Bins by remaining capacity in a balanced binary tree over 0..capacity.

    Each node covers a range of capacities and counts the bins in it; leaves list the bins. Only
    nodes on the path to a bin exist, so memory follows the number of open bins.
    """

    def __init__(self, capacity: int):
        self.depth = max(1, capacity.bit_length())
        self.count = defaultdict(int)
        self.bins = defaultdict(list)

    def add(self, free: int, bin_id: int) -> None:
        self.bins[free].append(bin_id)
        self._change(free, 1)

    def take_tightest(self, size: int):
        """Remove and return (free, bin) with the least free capacity of at least size."""
        free = self._least_from(size)
        if free is None:
            return None
        self._change(free, -1)
        bins = self.bins[free]
        bin_id = bins.pop()
        if not bins:
            del self.bins[free]
        return free, bin_id

    def _change(self, free: int, by: int) -> None:
        node = free + (1 << self.depth)
        while node:
            self.count[node] += by
            if not self.count[node]:
                del self.count[node]
            node >>= 1

    def _least_from(self, size: int):
        if size >= 1 << self.depth:
            return None
        node = size + (1 << self.depth)
        if node not in self.count:
            # Climb until a right-hand neighbour covers some bin, then descend leftmost in it.
            while node > 1 and (node & 1 or node + 1 not in self.count):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < 1 << self.depth:
                node = 2 * node if 2 * node in self.count else 2 * node + 1
        return node - (1 << self.depth)


def best_fit_decreasing(sizes, capacity: int) -> list[int]:
    """The bin of each size. `sizes` must come in decreasing order; a size over the capacity
    gets a bin of its own."""
    tree, chosen, opened = CapacityTree(capacity), [], 0
    for size in sizes:
        found = tree.take_tightest(size) if size <= capacity else None
        if found is None:
            free, bin_id, opened = max(capacity, size), opened, opened + 1
        else:
            free, bin_id = found
        if free > size:
            tree.add(free - size, bin_id)
        chosen.append(bin_id)
    return chosen


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing into at most `shards` bins of the smallest capacity found for which
    that many suffice. A size that is an equal share or more fills a bin alone, and the others are
    packed as evenly as they can be. `sizes` in decreasing order."""
    left, alone = sum(sizes), 0
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, open_shards = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low = max(rest[0], -(-left // open_shards))
    high, best = 2 * low, None
    while best is None or low < high:
        middle = high if best is None else (low + high) // 2
        bins = best_fit_decreasing(rest, middle)
        if max(bins) < open_shards:
            high, best = middle, bins
        elif best is None:
            high *= 2
        else:
            low = middle + 1
    return [*range(alone), *(alone + number for number in best)]


def _bundled(groups: DataFrame, capacity: int) -> DataFrame:
    """Groups (digest, bytes) with the bundle that holds each, packed within partitions."""

    def pack(batches):
        parts = [part for part in batches if len(part)]
        if not parts:
            return
        own = pd.concat(parts, ignore_index=True)
        own["bundle"] = best_fit_decreasing(own["bytes"].tolist(), capacity)
        own["part"] = TaskContext.get().partitionId()
        yield own

    return (groups.repartition("digest").sortWithinPartitions(F.desc("bytes"), "digest")
            .mapInPandas(pack, "digest binary, bytes long, bundle int, part int"))


def shard_documents(documents: DataFrame, shards: int = 8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard
    and slot (0, 1, ... within each shard). Shards have nearly equal total sizes; documents with
    equal texts share one, so a group larger than an equal share fills a shard alone.

    A null text counts as an empty one; repeated rows take a slot each. An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = numbered(documents, F.col(id_col).alias("doc_id"),
                    (F.octet_length(text) + 1).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity = max(1, -(-total // (shards * BUNDLES_PER_SHARD)))
    groups = (rows.groupBy("run", "digest").agg(F.sum("size").alias("bytes"))
              .groupBy("digest").agg(F.sum("bytes").alias("bytes")))
    bundled = cut(_bundled(groups, capacity))
    # At most two bundles per capacity's worth of bytes, and one half-filled one per partition.
    bundles = sorted(bundled.groupBy("part", "bundle").agg(F.sum("bytes").alias("bytes")).collect(),
                     key=lambda b: (-b["bytes"], b["part"], b["bundle"]))
    placed = fit_into([b["bytes"] for b in bundles], shards)
    shard_of = documents.sparkSession.createDataFrame(
        [(b["part"], b["bundle"], shard) for b, shard in zip(bundles, placed)],
        "part int, bundle int, shard int")
    sharded = look_up(rows, bundled.join(F.broadcast(shard_of), ["part", "bundle"])
                      .select("digest", "shard"), "digest")
    return _with_slots(sharded.select("doc_id", "size", "text_crc32", "shard", "run", "row"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: within an input partition by row, and across
    partitions by the counts of the partitions before."""
    rows = cut(rows)
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "run").agg(F.count("*").alias("rows"))
               .select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row")) - 1
    return (rows.withColumn("place", place).join(offsets, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot")))
