"""Vectors as short codes: product quantisation with codebooks learned by dual-tree Lloyd rounds.

Vectors are turned into whole numbers and cut into equal parts, and each part position has a codebook.
A round gives every part the nearest entry of its codebook and moves each entry to the mean of
its parts.  Most distances are never computed: blocks of vectors keep a tree over
their parts, and the entries have a tree as well.  Bounds between a box of parts and a
box of entries rule out entries for all parts of the box at once.  A box with one
entry left is assigned whole, by the sums kept with its leaves; only leaves that
stay undecided compare their parts one by one.  All of it is integer arithmetic, so bounds are
exact and results don't depend on how the table is partitioned.

Trees are built once and stored by a checkpoint.  Each round gathers only sums, which are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6

# One unit of a component, as a power of two.
SCALE = 4096

# Larger components are cut to this size, so that squares and sums stay exact.
LARGEST = 1 << 24

# Numbers in one block of vectors, and the least parts in a leaf of its trees.
BLOCK_NUMBERS = 1 << 20
LEAF_ROWS = 16

_TREES = ("places", "parts", "low", "high", "sums")


def usable(column: str) -> Column:
    """Whether a vector is there and has finite components only."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(column).isNotNull() & ~bad


def whole_numbers(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Components in units of 1 / SCALE, rounded down, one row of ``PARTS * width`` per vector; missing ones are zero."""
    sizes = vectors.value_lengths().to_numpy()
    flat = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    out = np.zeros((len(vectors), PARTS * width), np.int32)
    out[np.arange(PARTS * width) < sizes[:, None]] = np.clip(flat, -LARGEST, LARGEST)
    return out


def _edges(rows: int, depth: int) -> np.ndarray:
    """Where the nodes of a tree's level start and end: halves of halves of all rows."""
    return rows * np.arange((1 << depth) + 1) >> depth


def _depth(rows: int, leaf: int) -> int:
    return max(rows // leaf, 1).bit_length() - 1


def tree_order(parts: np.ndarray, depth: int) -> np.ndarray:
    """An order of parts in which each node of each level is a run: nodes are halved along their widest side."""
    order = np.arange(len(parts))
    for level in range(depth):
        edges = _edges(len(parts), level)
        here = parts[order]
        side = np.argmax(np.maximum.reduceat(here, edges[:-1]) - np.minimum.reduceat(here, edges[:-1]), axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(edges))
        order = order[np.lexsort((here[np.arange(len(here)), side[node]], node))]
    return order


@dataclass
class Boxes:
    """A tree's leaves, as boxes around their parts; nodes further up are runs of leaves."""

    low: np.ndarray
    high: np.ndarray

    def at(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        width = self.low.shape[1]
        return self.low.reshape(1 << depth, -1, width).min(1), self.high.reshape(1 << depth, -1, width).max(1)


def boxes(parts: np.ndarray, depth: int) -> Boxes:
    edges = _edges(len(parts), depth)[:-1]
    return Boxes(np.minimum.reduceat(parts, edges), np.maximum.reduceat(parts, edges))


def candidates(leaves: Boxes, entries: np.ndarray) -> np.ndarray:
    """For each leaf, which entries may be the nearest of any of its parts; one alone is the nearest of all.

    Both trees are walked down together.  An entry is ruled out only if it is
    farther than another at every point of a box, so ties survive.
    """
    depth = len(leaves.low).bit_length() - 1
    entry_depth = _depth(len(entries), 1)
    order = tree_order(entries, entry_depth)
    entry_edges = _edges(len(entries), entry_depth)
    entry_boxes = boxes(entries[order], entry_depth)
    found = np.zeros((len(leaves.low), len(entries)), bool)
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(max(depth, entry_depth) + 1):
        here, there = min(level, depth), min(level, entry_depth)
        low, high = (side[node] for side in leaves.at(here))
        entry_low, entry_high = (side[group] for side in entry_boxes.at(there))
        gap = np.maximum(0, np.maximum(entry_low - high, low - entry_high))
        reach = np.maximum(entry_high - low, high - entry_low)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        sizes = np.diff(np.append(first, len(node)))
        sure = np.repeat(np.minimum.reduceat((reach**2).sum(1), first), sizes)
        near = (gap**2).sum(1) <= sure
        node, group = node[near], group[near]
        alone = np.bincount(node, minlength=1 << here)[node] == 1
        done = alone & (there == entry_depth) if level < max(depth, entry_depth) else np.ones(len(node), bool)
        leaves_each = 1 << (depth - here)
        rows = (node[done, None] * leaves_each + np.arange(leaves_each)).ravel()
        groups = np.repeat(group[done], leaves_each)
        for place in range(int(np.diff(entry_edges).max())):
            inside = entry_edges[groups] + place < entry_edges[groups + 1]
            found[rows[inside], order[(entry_edges[groups] + place)[inside]]] = True
        node, group = node[~done], group[~done]
        if not len(node):
            break
        if here < depth:
            node, group = np.concatenate([2 * node, 2 * node + 1]), np.tile(group, 2)
        if there < entry_depth:
            node, group = np.tile(node, 2), np.concatenate([2 * group, 2 * group + 1])
        by_node = np.argsort(node, kind="stable")
        node, group = node[by_node], group[by_node]
    return found


def nearest(parts: np.ndarray, edges: np.ndarray, found: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each part, by comparing the entries that its leaf has left; of equally near ones the first."""
    best = np.full(len(parts), np.iinfo(np.int64).max)
    sizes = np.diff(edges)
    for number, entry in enumerate(entries):
        rows = np.flatnonzero(np.repeat(found[:, number], sizes))
        best[rows] = np.minimum(best[rows], ((parts[rows] - entry) ** 2).sum(1) * len(entries) + number)
    return best % len(entries)


def _plant(width: int):
    """Turn batches of vectors into blocks: their rows, and a tree for each part position."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(BLOCK_NUMBERS // (PARTS * width), 1)
        for batch in batches:
            for at in range(0, len(batch), size):
                piece = batch.slice(at, size)
                numbers = whole_numbers(piece["vector"], width).reshape(len(piece), PARTS, width)
                depth = _depth(len(piece), LEAF_ROWS)
                edges = _edges(len(piece), depth)
                stored: list[list[bytes]] = [[] for _ in _TREES]
                for position in range(PARTS):
                    order = tree_order(numbers[:, position], depth)
                    parts = np.ascontiguousarray(numbers[order, position])
                    leaves = boxes(parts, depth)
                    sums = np.add.reduceat(parts.astype(np.int64), edges[:-1])
                    for values, array in zip(stored, (order.astype(np.int32), parts, leaves.low, leaves.high, sums)):
                        values.append(array.tobytes())
                rows = piece["row"]
                listed = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([listed, *[pa.array([b"".join(v)], pa.binary()) for v in stored]], ["rows", *_TREES])

    return plant


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray, list]]:
    """Each block's rows, the edges of its leaves, and per part position ``(places, parts, leaf boxes, leaf sums)``."""
    for batch in batches:
        for i in range(len(batch)):
            rows = batch["rows"][i].values
            edges = _edges(len(rows), _depth(len(rows), LEAF_ROWS))

            def read(name: str, kind: type, *shape: int) -> np.ndarray:
                return np.frombuffer(batch[name][i].as_buffer(), kind).reshape(PARTS, -1, *shape)

            places, sums = read("places", np.int32), read("sums", np.int64, width)
            parts, low, high = (read(name, np.int32, width).astype(np.int64) for name in ("parts", "low", "high"))
            yield rows, edges, [(places[p], parts[p], Boxes(low[p], high[p]), sums[p]) for p in range(PARTS)]


def _sums(codebooks: np.ndarray):
    """Sum up the parts that each entry is nearest to, over all blocks of a task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts_of, entries_of, width = codebooks.shape
        total = np.zeros((parts_of, entries_of, width + 1), np.int64)  # the last column counts parts
        for _, edges, trees in _blocks(batches, width):
            for position, (_, parts, leaves, sums) in enumerate(trees):
                found = candidates(leaves, codebooks[position])
                whole = found.sum(1) == 1
                entry = np.argmax(found[whole], axis=1)
                np.add.at(total[position], entry, np.column_stack([sums[whole], np.diff(edges)[whole]]))
                open_rows = np.repeat(~whole, np.diff(edges))
                open_edges = np.concatenate([[0], np.cumsum(np.diff(edges)[~whole])])
                left = parts[open_rows]
                chosen = nearest(left, open_edges, found[~whole], codebooks[position])
                for number in range(entries_of):
                    mine = left[chosen == number]
                    total[position, number] += np.append(mine.sum(0), len(mine))
        place = np.indices(total.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(total.ravel())], ["part", "entry", "place", "total"])

    return add_up


def _encode(codebooks: np.ndarray, fields: list[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, edges, trees in _blocks(batches, codebooks.shape[2]):
            codes, errors = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for position, (places, parts, leaves, _) in enumerate(trees):
                entries = codebooks[position]
                chosen = nearest(parts, edges, candidates(leaves, entries), entries)
                codes[places, position] = chosen
                errors[places] += ((parts - entries[chosen]) ** 2).sum(1)
            text = codes.tobytes().hex()
            digits = 2 * PARTS
            code = pa.array([text[i : i + digits] for i in range(0, len(text), digits)], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.flatten(), code, pa.array(errors)], [*fields, "code", "error"])

    return encode


def compress(vectors: DataFrame, vector_column: str, order: str, keep: list[str]) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks on all vectors and encode them.

    Returns the columns in ``keep`` with each vector's ``code`` (two hex digits per part) and squared
    ``error``, and the codebooks by part, entry and component.  Codebooks start as the vectors that
    come first by ``order`` (nulls last, ties by the vector).  Vectors that are null or hold a null or
    non-finite component are left out.  Shorter vectors count as filled up with zeros, to the longest one's
    length and to a multiple of ``PARTS``.  Without vectors, the codebooks are empty.
    """
    spark = vectors.sparkSession
    kept = vectors.where(usable(vector_column)).select(F.col(vector_column).alias("vector"), F.struct(*keep).alias("row"), F.col(order).alias("order"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(-(-longest // PARTS), 1)
    first = kept.orderBy(F.col("order").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    start = whole_numbers(pa.array([r.vector for r in first], pa.list_(pa.float64())), width)
    codebooks = start.reshape(len(first), PARTS, width).swapaxes(0, 1).astype(np.int64)
    row_type = kept.schema["row"].dataType.simpleString()
    trees = ", ".join(f"{name} binary" for name in _TREES)
    blocks = kept.select("vector", "row").mapInArrow(_plant(width), f"rows array<{row_type}>, {trees}")
    if first:
        blocks = blocks.checkpoint()
        for _ in range(ROUNDS):
            codebooks = _moved(blocks, codebooks)
    fields = kept.schema["row"].dataType.fields
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return blocks.mapInArrow(_encode(codebooks, [f.name for f in fields]), f"{schema}, code string, error long"), codebooks


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Entries at the mean of the parts nearest to them, rounded down; unused ones stay."""
    sums = blocks.mapInArrow(_sums(codebooks), "part int, entry int, place int, total long")
    parts, entries, width = codebooks.shape
    total = np.zeros((parts, entries, width + 1), np.int64)
    for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():  # a row per number in the codebooks
        total[r.part, r.entry, r.place] = r.total
    counts = total[:, :, -1:]
    return np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), codebooks)
