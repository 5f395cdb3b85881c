"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

Rows are the leaves of one tree per group (such as a source); the trees' roots are
the leaves of a last tree, whose root stands for the whole dataset.  Every ``RUN``
neighbouring nodes are hashed into their parent.  Only every few levels are
stored, as blocks of neighbouring nodes.  Proofs are taken from the top down: each
block computes the levels between its nodes and the next stored level again,
passes on the siblings along every path, and drops them.

No task holds more than ``RUN ** STORED_EVERY`` nodes at a time, however large a group is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlflow.operators.joins import dimension_join

# Neighbouring nodes hashed into one parent.
RUN = 3

# Levels from one stored level to the next.
STORED_EVERY = 4
BLOCK = RUN**STORED_EVERY

_PATH = "array<struct<left:string,right:string>>"


def record_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""

    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings along its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


@dataclass
class Trees:
    """The stored levels of some trees, from the leaves up; the last holds the roots.

    Each level has one row per block: ``tree, height, block, nodes``, where ``nodes`` lists
    the block's nodes in order.
    """

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """``tree, root`` of every tree."""
        return self.levels[-1].select("tree", F.element_at("nodes.node", 1).alias("root"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Number each tree's leaves from 0 in order, and add the height of the tree.

    A leaf's number is its place in its partition plus the tree's leaves in the
    partitions before it, so only one row per partition and tree is gathered.
    """
    ranged = leaves.repartitionByRange("tree", "order", "node").sortWithinPartitions("tree", "order", "node")
    # The checkpoint fixes the ids, which count up along each partition.
    at = ranged.select("tree", "node", "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    pieces = at.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    pieces = pieces.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("leaves"))
    powers = F.array(*[F.lit(RUN**level).cast("long") for level in range(40)])
    height = F.size(F.filter(powers, lambda reach: reach < F.col("leaves")))
    pieces = pieces.select("tree", "part", "shift", height.alias("height")).checkpoint()
    numbered = dimension_join(at, pieces, on=["tree", "part"], how="inner", small_rows=pieces.count(), row_bytes=256)
    return numbered.select("tree", "height", (F.col("at") + F.col("shift")).alias("idx"), "node", "row")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Store nodes as blocks of neighbours."""
    block = F.floor(F.col("idx") / BLOCK).alias("block")
    node = F.struct("idx", *[c for c in nodes.columns if c in ("node", "row")])
    return nodes.groupBy("tree", "height", block).agg(F.sort_array(F.collect_list(node)).alias("nodes")).checkpoint()


def _parents(nodes: Column) -> Column:
    last = F.floor((F.size(nodes) - 1) / RUN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, RUN), ""), 256))


def _with_levels(blocks: DataFrame, level: int) -> DataFrame:
    """Add each block's nodes as ``n0`` and the levels above them as ``n1`` and on; a finished root stays as it is."""
    blocks = blocks.withColumn("n0", F.col("nodes.node"))
    for up in range(STORED_EVERY):
        below = F.col(f"n{up}")
        blocks = blocks.withColumn(f"n{up + 1}", F.when(F.col("height") > level + up, _parents(below)).otherwise(below))
    return blocks


def grow(leaves: DataFrame) -> Trees:
    """One tree per value of ``tree`` over the digests in ``node``, ordered by ``order``; ``row`` is kept with each leaf."""
    levels = [_blocks(_placed(leaves))]
    tallest = levels[0].agg(F.max("height")).first()[0] or 0
    for level in range(0, tallest, STORED_EVERY):
        top = F.element_at(f"n{STORED_EVERY}", 1)
        levels.append(_blocks(_with_levels(levels[-1], level).select("tree", "height", F.col("block").alias("idx"), top.alias("node"))))
    return Trees(levels)


def _siblings(nodes: Column, at: Column) -> Column:
    """The other nodes of a node's run, those before and those after it."""
    first = at - F.pmod(at, F.lit(RUN))
    left = F.array_join(F.slice(nodes, first + 1, at - first), "")
    right = F.array_join(F.slice(nodes, at + 2, first + RUN - 1 - at), "")
    return F.struct(left.alias("left"), right.alias("right"))


def paths(trees: Trees, above: DataFrame) -> DataFrame:
    """Every leaf's ``node`` and ``row`` with ``path``, the siblings from the leaf up.

    ``above`` gives for each tree the rest of the path and other columns to pass on.
    """
    passed = [c for c in above.columns if c not in ("tree", "path")]
    nodes = trees.levels[-1].join(above, "tree").select("tree", *passed, "path", F.inline("nodes"))
    for stored in reversed(range(len(trees.levels) - 1)):
        level = stored * STORED_EVERY
        known = nodes.select("tree", F.col("idx").alias("block"), *passed, "path")
        blocks = _with_levels(trees.levels[stored], level).join(known, ["tree", "block"])
        placed = blocks.select("*", F.posexplode("nodes").alias("pos", "leaf"))
        steps = []
        for up in range(STORED_EVERY):
            step = F.array(_siblings(F.col(f"n{up}"), F.floor(F.col("pos") / RUN**up).cast("int")))
            steps.append(F.when(F.col("height") > level + up, step).otherwise(F.array().cast(_PATH)))
        nodes = placed.select("tree", *passed, F.concat(*steps, "path").alias("path"), "leaf.*")
    return nodes


@dataclass
class Manifest:
    """The trees of all groups, and the tree over their roots."""

    groups: Trees
    top: Trees

    def root(self) -> DataFrame:
        """The digest of the whole dataset, in one row; an empty dataset has none."""
        return self.top.roots().select("root")

    def proofs(self) -> DataFrame:
        """Every row's ``row, leaf, subroot, root`` and ``path``, by which the leaf leads to the root."""
        whole = self.top.roots().withColumn("path", F.array().cast(_PATH))
        groups = paths(self.top, whole).select(F.col("row.tree").alias("tree"), F.col("node").alias("subroot"), "root", "path")
        return paths(self.groups, groups).select("row", F.col("node").alias("leaf"), "subroot", "root", "path")


def build(rows: DataFrame, group: str | Column, order: str | Column, digest: Column, keep: list[str]) -> Manifest:
    """Build the manifest of a table.

    ``digest`` is a row's digest, such as ``record_digest`` of its columns.  Rows are ordered by
    ``order`` within their group (nulls first, ties by digest), and groups by their text (null
    first).  The columns in ``keep`` come back with the proofs, as fields of ``row``.
    Repeated rows are leaves of their own.  Other columns are ignored.
    """
    group = F.col(group) if isinstance(group, str) else group
    order = F.col(order) if isinstance(order, str) else order
    # The first character keeps a null group apart from an empty one, and ahead of it.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), order.alias("order"), digest.alias("node"), F.struct(*keep).alias("row"))
    groups = grow(leaves)
    subroots = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("node"), F.struct("tree").alias("row"))
    return Manifest(groups, grow(subroots))
