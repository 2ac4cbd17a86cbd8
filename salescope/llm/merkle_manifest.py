"""A Merkle manifest: one digest for a whole table, and for each row a proof that it belongs to it.

Rows are the leaves of one tree per group (such as the source of a document), and the roots of these
trees are the leaves of one more tree. A tree is cut into aligned blocks, each hashed by one task up
to its own root. Above the blocks, a butterfly exchange finishes all proofs in one upward movement:
in round r every block meets the blocks whose number differs from its own in digit r only, all of
them hash the same ancestor, and each keeps what the others brought. After as many rounds as the
number of blocks has digits, every block knows its whole way to the root, so nothing has to travel
back down. Places that a tree doesn't fill take part in the exchange with nothing to bring.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.rows import cut, look_up

FANOUT = 3
# A block holds FANOUT to this power leaves: what one task hashes at a time.
BLOCK_LEVELS = 6

_PATH = "array<struct<left:string,right:string>>"


def row_digest(*columns):
    """SHA-256, in lowercase hex, of the columns written one after another: `-` for null, else the
    number of UTF-8 bytes, a colon and the value."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf, path):
    """The root that a leaf digest leads to by its proof."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def _parents(nodes):
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _levels(leaves, height):
    """The leaves of a block and all nodes above them, level by level."""
    return F.aggregate(F.array_repeat(F.lit(0), height), F.array(leaves),
                       lambda known, _: F.concat(known, F.array(_parents(F.element_at(known, -1)))))


def _siblings(nodes, own):
    """The digests to the left and right of node number `own` in its run of a level."""
    first = own - own % FANOUT
    return F.struct(F.array_join(F.slice(nodes, first + 1, own - first), "").alias("left"),
                    F.array_join(F.slice(nodes, own + 2, first + FANOUT - 1 - own), "").alias("right"))


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """`leaves` with `place`, the row's number within its tree in the given order. Rows are sorted
    in ranges, so one tree may spread over any number of tasks."""
    keys = [F.col(name).asc_nulls_first() for name in ("tree", *order)]
    ranges = cut(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row")))
    parts = ranges.groupBy("run", "tree").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("run", "tree", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranges.join(shifts, ["run", "tree"]).withColumn("place", F.col("row") + F.col("shift"))


def _exchange(blocks: DataFrame) -> DataFrame:
    """From one row per block (tree, block, blocks of the tree, rounds, node: its root) to one with
    the block's `path` to the root of its tree, and that `root`."""
    start = blocks.select("tree", "block", "rounds", "node", F.lit(None).cast(_PATH).alias("path"))
    rounds = blocks.agg(F.max("rounds")).first()[0] or 0
    # One place more than the exchange needs, as a sequence can't be empty. It meets nobody.
    empty = blocks.filter("block = 0 AND rounds > 0").select(
        "tree", F.explode(F.expr(f"sequence(blocks, cast(pow({FANOUT}, rounds) as long))")).alias("block"),
        "rounds", F.lit(None).cast("string").alias("node"), F.lit(None).cast(_PATH).alias("path"))
    ring = start.unionByName(empty).withColumn("path", F.array().cast(_PATH))
    for number in range(rounds):
        step = FANOUT ** number
        digit = F.floor(F.col("block") / step) % FANOUT
        # Trees that are finished stay as they are.
        meeting = F.when(F.col("rounds") > number, F.col("block") - digit * step).otherwise(F.col("block"))
        met = ring.groupBy("tree", "rounds", meeting.alias("meeting")).agg(
            F.sort_array(F.collect_list(F.struct("block", "node", "path"))).alias("members"))
        nodes = F.transform("members", lambda m: m["node"])
        joined = F.array_join(nodes, "")
        goes_on = F.col("rounds") > number

        def moved(member, i):
            # array_join leaves out the empty places.
            step_up = F.struct(F.array_join(F.slice(nodes, F.lit(1), i), "").alias("left"),
                               F.array_join(F.slice(nodes, i + 2, F.lit(FANOUT)), "").alias("right"))
            return F.struct(
                member["block"].alias("block"),
                F.when(~goes_on, member["node"]).when(joined != "", F.sha2(joined, 256)).alias("node"),
                F.when(goes_on, F.concat(member["path"], F.array(step_up))).otherwise(member["path"]).alias("path"))

        ring = met.select("tree", "rounds", F.inline(F.transform("members", moved)))
    return ring.select("tree", "block", "path", F.col("node").alias("root"))


def _forest(leaves: DataFrame, order: list[str], carried: list[str], block_levels: int) -> tuple[DataFrame, DataFrame]:
    """Hash the trees of `leaves` (tree, leaf, order and carried columns). Returns the blocks (tree,
    block, height, rows) and their ways up (tree, block, run, path, root)."""
    size = FANOUT ** block_levels
    placed = _placed(leaves, order)
    blocks = cut(placed.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
                 .agg(F.sort_array(F.collect_list(F.struct("place", "leaf", *carried))).alias("rows")))
    trees = blocks.groupBy("tree").agg(F.sum(F.size("rows")).alias("leaves"), F.count("*").alias("blocks"))
    # The height is the number of powers of the fanout below the number of leaves.
    powers = ", ".join(f"{FANOUT ** level}L" for level in range(39))
    trees = trees.select("tree", "blocks", F.expr(f"size(filter(array({powers}), p -> p < leaves))").alias("levels"))
    per_block = look_up(blocks.select("tree", "block", "rows", F.spark_partition_id().alias("run")), trees, "tree")
    height = F.least("levels", F.lit(block_levels))
    top = F.element_at(F.element_at(_levels(F.transform("rows", lambda r: r["leaf"]), height), -1), 1)
    roots = cut(per_block.select("tree", "block", "blocks", height.alias("height"),
                                 (F.col("levels") - height).alias("rounds"), top.alias("node")))
    ways = _exchange(roots)
    ways = cut(ways.join(roots.select("tree", "block", "height"), ["tree", "block"])
               .withColumn("run", F.spark_partition_id()))
    return blocks, ways


def _proofs(blocks: DataFrame, ways: DataFrame) -> DataFrame:
    """One row per leaf with its columns, `path`, `subroot` and `root`."""
    joined = blocks.join(ways, ["tree", "block"])
    leaves = F.transform("rows", lambda r: r["leaf"])

    def proved(levels):
        def own_path(i):
            inside = F.transform(F.slice(levels, F.lit(1), F.col("height")), lambda nodes, level: _siblings(
                nodes, F.floor(i / F.pow(F.lit(FANOUT), level)).cast("int")))
            return F.concat(inside, F.col("path"))
        return F.transform("rows", lambda row, i: F.struct(row.alias("own"), own_path(i).alias("path")))

    # The levels are bound to a name in a list of one, so they are hashed once for the whole block.
    rows = F.transform(F.array(_levels(leaves, F.col("height"))), proved)[0]
    return joined.select("tree", "subroot", "root", F.inline(rows).alias("own", "path")).select(
        "tree", "own.*", "path", "subroot", "root").drop("place")


def merkle_manifest(documents: DataFrame, fields: list[str], id_col: str = "doc_id",
                    tree_col: str = "source", carried: dict | None = None,
                    block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of `documents`: its id, `tree_col`, `leaf` (the `row_digest` of `fields`),
    `subroot` (of its tree), `root` (of the whole table), `path` (its proof: the digests to the left
    and right on each level, from the leaf to the root, for `fold`), and the columns `carried`, given
    as expressions over `documents`.

    Leaves ascend by id within a tree, null first; rows of one id by digest, so equal rows have equal
    leaves and neighbouring places. Trees ascend by name in UTF-8 bytes; rows without one form the
    first. Every run of three nodes has one parent, as has a last run of one or two. An empty table
    gives an empty manifest.
    """
    carried = carried or {}
    names = [f"carried_{number}" for number in range(len(carried))]
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), row_digest(*fields).alias("leaf"),
        *[value.alias(name) for name, value in zip(names, carried.values())])
    blocks, ways = _forest(leaves, ["id", "leaf", *names], ["id", *names], block_levels)
    subroots = ways.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                               F.col("root").alias("leaf"))
    top_blocks, top_ways = _forest(subroots, ["name"], ["name"], block_levels)
    tops = _proofs(top_blocks, top_ways.withColumn("subroot", F.col("root"))).select(
        F.col("name").alias("tree"), F.col("path").alias("above"), F.col("root").alias("whole"))
    full = look_up(ways, tops, "tree").select(
        "tree", "block", "height", F.concat("path", "above").alias("path"),
        F.col("root").alias("subroot"), F.col("whole").alias("root"))
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return _proofs(blocks, full).select(
        F.col("id").alias(id_col), source.alias(tree_col), "leaf", "subroot", "root", "path",
        *[F.col(name).alias(wanted) for name, wanted in zip(names, carried)])
