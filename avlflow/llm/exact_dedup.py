"""Exact duplicates by merging sorted runs of text digests in a tree.

Each partition sorts its digests into a run.  In every round neighbouring partitions
merge their runs into one, so after a few rounds one run is left.  Runs are cut at
fixed digest boundaries first, and each slice has a tree of its own: no task
ever holds more than a bounded slice.  A merge folds equal digests into one entry, so
a text with thousands of copies shrinks at the first level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs that one merge takes in, as a power of two.
FAN_IN_BITS = 3

# Digests in the last run of a slice.
SLICE_ROWS = 1 << 20

_RUN = "slice int, run int, digest binary, bytes int, keep long, row long, copies long"


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold neighbouring rows of the same text: the largest id stays, copies add up.

    Of several rows with that id, the one with the smallest row number stays.  Texts are
    taken for equal only if digest and length both agree.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not len(table):
            continue
        table = table.combine_chunks()
        digest = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)
        place = np.stack([table[c].to_numpy() for c in ("slice", "run", "bytes")])
        new = (digest[1:] != digest[:-1]).any(axis=1) | (place[:, 1:] != place[:, :-1]).any(axis=0)
        edge = np.flatnonzero(np.concatenate([[True], new]))
        folded = table.take(pa.array(edge))
        ids = table["keep"].to_numpy()
        keep = np.maximum.reduceat(ids, edge)
        stays = ids == np.repeat(keep, np.diff(np.append(edge, len(table))))
        row = np.minimum.reduceat(np.where(stays, table["row"].to_numpy(), np.iinfo(np.int64).max), edge)
        copies = pa.array(np.add.reduceat(table["copies"].to_numpy(), edge))
        # Columns keep their fields: rows held back join the next batch only if both have one schema.
        for column, values in ((4, pa.array(keep)), (5, pa.array(row)), (6, copies)):
            folded = folded.set_column(column, table.schema.field(column), values)
        held = folded.slice(len(folded) - 1)  # its text may go on in the next batch
        yield from folded.slice(0, len(folded) - 1).to_batches()
    if held is not None:
        yield from held.to_batches()


def _merged(runs: DataFrame) -> DataFrame:
    return runs.sortWithinPartitions("slice", "run", "digest", "bytes").mapInArrow(_fold, _RUN)


def merge_runs(runs: DataFrame, partitions: int) -> DataFrame:
    """Merge the runs of ``partitions`` partitions into one per slice."""
    runs = _merged(runs)
    while partitions > 1:
        partitions = -(-partitions >> FAN_IN_BITS)
        runs = _merged(runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)).repartition("slice", "run"))
    return runs


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows whose texts are equal without any change; of each group one row with the largest id stays.

    Returns one row per input row: ``id, text_sha256, keep_id, group_size, kept``.
    A null text counts as empty.  A null id orders before all others, so it stays
    only in a group without other ids.  Of rows that repeat both id and text, one is
    kept at most.  Other columns are ignored.
    """
    least = F.lit(-(2**63)).cast("long")
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("bytes"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()  # row numbers must not change between the merge and the join
    partitions, total = rows.agg(F.max("run"), F.count("*")).first()
    slices = total // SLICE_ROWS + 1
    head = F.conv(F.substring("text_sha256", 1, 8), 16, 10).cast("long")  # 32 bits of the digest
    runs = rows.select(
        F.shiftright(head * slices, 32).cast("int").alias("slice"),
        "run",
        F.unhex("text_sha256").alias("digest"),
        "bytes",
        F.coalesce("id", least).alias("keep"),
        "row",
        F.lit(1).cast("long").alias("copies"),
    )
    texts = merge_runs(runs, (partitions or 0) + 1).select(
        F.lower(F.hex("digest")).alias("text_sha256"), "bytes", F.nullif("keep", least).alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size")
    )
    return rows.join(texts, ["text_sha256", "bytes"]).select("id", "text_sha256", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"))
