"""Remove passages that already occur earlier in a document table.

Every window of words is looked up by its hash among all windows before it, and
overlapping or adjoining windows that were found make one passage.  The reference is
indexed in blocks.  A window belongs to the block that the hash of its smallest word
group names, so equal windows always meet, and neighbouring windows mostly travel
together.  Windows are counted first: a block that a common line would fill beyond a
task's memory is split by the hash of the whole window, so equal windows still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avlflow.llm.textblocks import WHITE_SPACE, TextBlock, Words, byte_strings, byte_table, covered, find_words, joined, lists, runs, text_blocks, xxh64

WINDOW_WORDS = 20
GROUP_WORDS = 8

# Text bytes whose windows form one reference block, sorted in one task's memory.
REFERENCE_BYTES = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PARCEL = "block long, hashes binary, ids binary, digests binary, starts binary, sizes binary"
_NAMES = ["block", "hashes", "ids", "digests", "starts", "sizes"]
_RUN = "id long, digest long, start int, size int"


def _phrases(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + words[i : i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _smallest_groups(groups: np.ndarray, span: int) -> np.ndarray:
    """The smallest group hash among each ``span`` consecutive ones."""
    n = max(0, len(groups) - span + 1)
    best = groups[:n].copy()
    for i in range(1, span):
        np.minimum(best, groups[i : i + n], out=best)
    return best


def _first_places(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which entries stand at the smallest place of all entries with their hash."""
    order = np.argsort(hashes)
    edge = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0])) if len(order) else order
    least = np.minimum.reduceat(place[order], edge) if len(order) else place
    out = np.zeros(len(hashes), bool)
    out[order] = place[order] == np.repeat(least, np.diff(np.append(edge, len(order))))
    return out


def _ranks(ids: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Places in the order of documents: by id, and by digest where texts share an id."""
    order = np.lexsort((digests, ids))
    new = (np.diff(ids[order]) != 0) | (np.diff(digests[order]) != 0)
    out = np.zeros(len(ids), np.int64)
    out[order[1:]] = np.cumsum(new)
    return out


def _parcels(block: np.ndarray, hashes: np.ndarray, ids: np.ndarray, digests: np.ndarray, doc: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row per reference block, runs of consecutive windows written once.

    ``doc`` gives each window's place in ``ids`` and ``digests``.  Without hashes, the
    runs are windows already known to repeat.
    """
    order = np.argsort(block, kind="stable")
    block, doc, starts = block[order], doc[order], starts[order]
    parcel = np.concatenate([[True], np.diff(block) != 0])
    new = parcel | np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(starts) != 1)])
    run, edge = np.flatnonzero(new), np.flatnonzero(parcel)
    in_run = np.append(np.searchsorted(run, edge), len(run))
    sizes = np.diff(np.append(run, len(block)))
    of_hashes = np.append(edge, len(block)) if len(hashes) else np.zeros(len(edge) + 1, np.int64)
    columns = [
        pa.array(block[edge]),
        byte_strings((hashes[order] if len(hashes) else hashes).view(np.uint8), of_hashes * 8),
        byte_strings(ids[doc[run]].view(np.uint8), in_run * 8),
        byte_strings(digests[doc[run]].view(np.uint8), in_run * 8),
        byte_strings(starts[run].astype(np.int32).view(np.uint8), in_run * 4),
        byte_strings(sizes.astype(np.int32).view(np.uint8), in_run * 4),
    ]
    return pa.RecordBatch.from_arrays([columns[0], *(c.cast(pa.binary()) for c in columns[1:])], _NAMES)


def _resolve(rows: list[tuple[bytes, ...]]) -> pa.RecordBatch:
    """All windows of one reference block: the runs that an earlier place also has."""
    hashes = np.frombuffer(b"".join(r[0] for r in rows), np.uint64)
    ids, digests = (np.frombuffer(b"".join(r[i] for r in rows), np.int64) for i in (1, 2))
    starts, sizes = (np.frombuffer(b"".join(r[i] for r in rows), np.int32).astype(np.int64) for i in (3, 4))
    first = np.cumsum(sizes) - sizes
    run = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(run)) - first[run] + starts[run]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    place = (_ranks(ids, digests)[run[again]] << 32) | start[again]
    late = ~_first_places(hashes[again], place)
    again, place = again[late], place[late]
    order = np.argsort(place)
    again, place = again[order], place[order]
    new = np.flatnonzero(np.concatenate([[True], np.diff(place) != 1])) if len(place) else np.zeros(0, np.int64)
    doc = run[again[new]]
    return _found(ids[doc], digests[doc], start[again[new]], np.diff(np.append(new, len(place))))


def _found(ids: np.ndarray, digests: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(digests), pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32))], ["id", "digest", "start", "size"])


def _windows(block: TextBlock, window_words: int, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word, hash and reference block of every window in a block of texts."""
    words = find_words(block.data, block.bounds, byte_table(WHITE_SPACE))
    hashes = xxh64(block.data, words.start, words.end)
    usable = np.maximum(np.diff(words.first) - window_words + 1, 0)
    doc = np.repeat(np.arange(len(usable)), usable)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(usable) - usable, usable)
    at = start + words.first[doc]
    group = min(GROUP_WORDS, window_words)
    target = _smallest_groups(_phrases(hashes, group), window_words - group + 1)[at] % np.uint64(blocks)
    return doc, start, _phrases(hashes, window_words)[at], target.astype(np.int64)


def window_parcels(docs: DataFrame, window_words: int = WINDOW_WORDS, reference_bytes: int = REFERENCE_BYTES) -> DataFrame:
    """All windows of the documents, dealt to reference blocks of bounded size.

    A block with more than ``reference_bytes / 2`` windows is split.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // reference_bytes + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found, n = np.unique(_windows(block, window_words, blocks)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["block", "n"])

    sizes = docs.select("text").mapInArrow(count, "block long, n long").groupBy("block").agg(F.sum("n").alias("n"))
    large = sizes.where(F.col("n") > reference_bytes // 2).orderBy("block").collect()
    split = np.array([row.block for row in large], np.int64)
    parts = np.array([row.n * 4 // reference_bytes + 1 for row in large], np.int64)
    first_part = blocks + np.cumsum(parts) - parts

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            doc, start, window, target = _windows(block, window_words, blocks)
            if not len(doc):
                continue
            if len(split):
                which = np.minimum(np.searchsorted(split, target), len(split) - 1)
                part = first_part[which] + (window % parts[which].astype(np.uint64)).astype(np.int64)
                target = np.where(split[which] == target, part, target)
            ids, digests = (block.rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            new = _first_places(window, (_ranks(ids, digests)[doc] << 32) | start)
            yield _parcels(target[new], window[new], ids, digests, doc[new], start[new])
            if not new.all():  # found within this block of texts
                old = ~new
                yield _parcels(digests[doc[old]] % blocks, window[:0], ids, digests, doc[old], start[old])

    return docs.select("id", "digest", "text").mapInArrow(send, _PARCEL)


def repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS, reference_bytes: int = REFERENCE_BYTES) -> DataFrame:
    """Runs of windows (``id, digest, start, size``) whose words also start earlier in the table.

    ``docs`` has ``text``, a long ``id``, which orders the documents, and a long
    ``digest`` of the text, which orders those that share an id.  Rows with equal id
    and digest are taken for one.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for block, *parcel in zip(*(c.to_pylist() for c in batch.columns)):
                if not parcel[0]:
                    yield _found(*(np.frombuffer(p, t) for p, t in zip(parcel[1:], (np.int64, np.int64, np.int32, np.int32))))
                    continue
                if block != current and rows:
                    yield _resolve(rows)
                    rows = []
                current = block
                rows.append(parcel)
        if rows:
            yield _resolve(rows)

    parcels = window_parcels(docs, window_words, reference_bytes)
    return parcels.repartition("block").sortWithinPartitions("block").mapInArrow(look_up, _RUN)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Cut every passage of ``window_words`` or more words that occurs earlier in the table.

    Earlier means in a document with a smaller id, or further up in the same
    document.  Words are separated by ASCII white space.  Windows are judged on
    the input texts, so what is cut from one document still counts as earlier text
    for the next.

    Returns one row per input row: ``id, n_words, n_removed, removed`` (word
    ranges, end exclusive) and ``text``, the kept words joined by one space.  A
    null text has no words.  A null id orders before all others.  Texts that share an
    id, or have none, are documents of their own, in the order of their digests; of
    rows that repeat both id and text, one is the earliest.  Other columns are ignored.
    """
    least = F.lit(-(2**63)).cast("long")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("given"), F.coalesce(F.col(id_column).cast("long"), least).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    found = repeated_windows(rows, window_words).groupBy("id", "digest").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    if rows.groupBy("id", "digest").count().where("count > 1").isEmpty():
        rows = rows.withColumn("again", F.lit(False))
    else:  # all windows of a row's further copies occur in the first
        rows = rows.withColumn("again", F.row_number().over(Window.partitionBy("id", "digest").orderBy("id")) > 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = byte_table(WHITE_SPACE)
        for block in text_blocks(batches):
            words = find_words(block.data, block.bounds, in_word)
            starts, sizes = (block.rows.column(i) for i in (2, 3))
            counts = np.diff(np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in starts])]))
            start = starts.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)
            end = start + sizes.flatten().to_numpy(zero_copy_only=False) + window_words - 1
            limit = np.repeat(words.first[1:], counts)
            gone = covered(len(words.start), np.minimum(start, limit).astype(np.int64), np.minimum(end, limit).astype(np.int64))
            n = np.diff(words.first)
            gone |= np.repeat(block.rows.column(4).to_numpy(zero_copy_only=False) & (n >= window_words), n)
            before = np.concatenate([[0], np.cumsum(gone)])[words.first]
            doc, a, b = runs(words.first, gone)
            spans = pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["start", "end"])
            kept = Words(words.start[~gone], words.end[~gone], words.first - before)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column(0),
                    pa.array(n),
                    pa.array(np.diff(before)),
                    lists(np.bincount(doc, minlength=len(counts)), spans),
                    joined(block.data, kept),
                ],
                ["id", "n_words", "n_removed", "removed", "text"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    both = rows.join(found, ["id", "digest"], "left").select("given", "text", "starts", "sizes", "again")
    return both.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string")
