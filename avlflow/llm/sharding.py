"""Deal a table into shuffled shards of equal bytes by histogram sort.

Rows are ordered by a hash of id and text, so each shard mixes all sources.
Splitters are found before any text moves: in each round all partitions count exactly
how many bytes lie below a set of candidate keys, and the candidates close in on the
boundaries until every one is within tolerance.  Then rows are exchanged once.
A shard consists of pieces small enough for one task, so it can have any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes that one task sorts after the exchange.
PIECE_BYTES = 32 << 20

# A boundary may be off by this share of a piece.
TOLERANCE = 0.002

# Candidate keys of a round, shared among the boundaries still open.
PROBES = 4096


def _below(sizes: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Bytes and rows with keys below each probe, counted over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(probes) + 1, 2), np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            np.add.at(sums[:, 0], place, batch.column(1).to_numpy())
            sums[:, 1] += np.bincount(place, minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), *map(pa.array, sums.T)], ["place", "bytes", "rows"])

    counted = sizes.mapInArrow(count, "place long, bytes long, rows long").groupBy("place").agg(F.sum("bytes"), F.sum("rows"))
    sums = np.zeros((len(probes) + 1, 2), np.int64)
    for place, size, rows in counted.collect():  # a row for each probe
        sums[place] = size, rows
    return np.cumsum(sums, axis=0)[:-1]


def find_splitters(sizes: DataFrame, pieces: int, total: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut ``sizes`` (``key`` and ``size``, longs) into pieces of equal bytes.

    Returns the ``pieces - 1`` splitters, each the first key of its piece, and
    the number of rows below each.
    """
    goal = np.arange(1, pieces) * (total[0] / pieces)
    low, high = np.full(len(goal), -(2**63)), np.full(len(goal), 2**63 - 1)
    at_low, at_high = np.zeros((len(goal), 2), np.int64), np.tile(np.int64(total), (len(goal), 1))
    while True:
        near_low = np.abs(at_low[:, 0] - goal) <= np.abs(at_high[:, 0] - goal)
        error = np.abs(np.where(near_low, at_low[:, 0], at_high[:, 0]) - goal)
        width = high.astype(np.uint64) - low.astype(np.uint64)
        open_ = np.flatnonzero((error > TOLERANCE * total[0] / pieces) & (width > 1))
        if not len(open_):
            return np.where(near_low, low, high), np.where(near_low, at_low[:, 1], at_high[:, 1])
        each = max(1, PROBES // len(open_))
        step = np.maximum(width[open_] // np.uint64(each + 1), np.uint64(1))
        probes = low[open_, None].astype(np.uint64) + step[:, None] * np.arange(1, each + 1, dtype=np.uint64)
        probes = np.unique(np.minimum(probes.astype(np.int64), high[open_, None]))
        below = _below(sizes, probes)
        for i in open_:
            a = np.searchsorted(below[:, 0], goal[i], "right") - 1
            if a >= 0 and probes[a] > low[i]:
                low[i], at_low[i] = probes[a], below[a]
            if a + 1 < len(probes) and probes[a + 1] < high[i]:
                high[i], at_high[i] = probes[a + 1], below[a + 1]


def shard_by_bytes(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` to every row.

    ``size`` is the text's length in UTF-8 and one more byte; a null text has size
    1.  Shards differ in bytes by the tolerance and about one row.  Slots
    number the rows of a shard from 0 without gaps.  Rows with equal id and text
    have neighbouring slots, in any order.  All columns are kept; columns of the
    input named like the added ones are replaced.
    """
    keyed = docs.drop("size", "shard", "slot").withColumns(
        {"size": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1, "__key": F.xxhash64(id_column, text_column)}
    )
    sizes = keyed.select(F.col("__key").alias("key"), "size").checkpoint()
    total = tuple(x or 0 for x in sizes.agg(F.sum("size"), F.count("*")).first())
    in_shard = -(-total[0] // (shards * piece_bytes)) or 1
    splitters, before = find_splitters(sizes, shards * in_shard, total)
    offsets = np.concatenate([[0], before])

    @F.pandas_udf("long")
    def piece(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), "right"))

    @F.pandas_udf("long")
    def rows_before(piece: pd.Series) -> pd.Series:
        at = piece.to_numpy()
        return pd.Series(offsets[at] - offsets[at // in_shard * in_shard])

    dealt = keyed.withColumn("__piece", piece("__key"))
    place = F.row_number().over(Window.partitionBy("__piece").orderBy("__key")) - 1
    placed = dealt.withColumns({"shard": F.floor(F.col("__piece") / in_shard).cast("int"), "__place": place})
    return placed.withColumn("slot", F.col("__place") + rows_before("__piece")).drop("__key", "__piece", "__place")
