"""Find and cut benchmark phrases in training documents.

Each shard of documents that a task reads gets an FM-index over its words.  All
benchmark phrases are searched in it backwards, occurrences are located, and
overlapping ones merge into spans to remove.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlflow.llm.fm_index import FMIndex
from avlflow.llm.textblocks import TextBlock, Words, byte_strings, byte_table, covered, find_words, lists, runs, text_blocks, xxh64

WINDOW_WORDS = 10

# Benchmark text that one pass sends to every task; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

_WORD_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# In a shard's index, all words that no phrase has are one symbol.
_OTHER = 1


def _read(block: TextBlock) -> tuple[np.ndarray, Words, np.ndarray]:
    data = _LOWER[block.data]
    words = find_words(data, block.bounds, _WORD_BYTES)
    return data, words, xxh64(data, words.start, words.end)


@dataclass
class Phrases:
    """Benchmark windows as word numbers, by length, with the items that hold them."""

    vocabulary: np.ndarray
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[str]


def read_phrases(ids: list[str], texts: list[str], window_words: int) -> Phrases:
    """All windows of the items; an item with fewer words than a window is one phrase."""
    _, words, hashes = _read(next(text_blocks(iter([pa.record_batch([pa.array(texts or [""], pa.string())], ["text"])]), block_bytes=1 << 62)))
    vocabulary = np.unique(hashes)
    number = np.searchsorted(vocabulary, hashes) + _OTHER + 1
    n = np.diff(words.first)
    by_length = []
    for length in np.unique(np.minimum(n, window_words)[n > 0]):
        rows = np.flatnonzero((n == length) if length < window_words else (n >= length))
        count = n[rows] - length + 1
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(words.first[rows], count)
        phrases, which = np.unique(number[start[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.repeat(rows, count)]), axis=1)
        by_length.append((phrases, np.searchsorted(pairs[0], np.arange(len(phrases) + 1)), pairs[1]))
    return Phrases(vocabulary, by_length, ids)


def _expand(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of many ranges, and the range of each."""
    size = end - first
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size), which


def search(block: TextBlock, phrases: Phrases) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Which words of a shard a phrase covers, and the (document, item) pairs met."""
    _, words, hashes = _read(block)
    n = len(hashes)
    number = np.searchsorted(phrases.vocabulary, hashes)
    known = np.append(phrases.vocabulary, 0)[number] == hashes
    symbol = np.where(known, number + _OTHER + 1, _OTHER)
    # A mark at the end of each document keeps phrases from running on into the next.
    text = np.insert(symbol, words.first[1:], _OTHER)
    place = np.insert(np.arange(n), words.first[1:], -1)
    keep = (text != _OTHER) | np.concatenate([[True], text[:-1] != _OTHER])
    text, place = text[keep], place[keep]
    index = FMIndex(text)
    none = np.zeros(0, np.int64)
    starts, ends, docs, items = [none], [none], [none], [none]
    for phrase, first, item in phrases.by_length:
        suffix, which = _expand(*index.find(phrase))
        start = place[index.locate(suffix)]
        starts.append(start)
        ends.append(start + phrase.shape[1])
        doc = np.searchsorted(words.first, start, "right") - 1
        pairs = np.unique((doc << 32) | which)
        member, of = _expand(first[pairs & 0xFFFFFFFF], first[(pairs & 0xFFFFFFFF) + 1])
        docs.append((pairs >> 32)[of])
        items.append(item[member])
    hit = covered(n, np.concatenate(starts), np.concatenate(ends))
    met = np.unique(np.stack([np.concatenate(docs), np.concatenate(items)]), axis=1)
    return hit, words, met[0], met[1]


def _without(block: TextBlock, words: Words, hit: np.ndarray) -> pa.Array:
    """The texts without the hit spans; a cut takes the gap after it along."""
    doc, a, b = runs(words.first, hit)
    start = words.start[a + words.first[doc]]
    after = b + words.first[doc]
    inside = after < words.first[doc + 1]
    end = np.where(inside, np.append(words.start, 0)[after], block.bounds[doc + 1])
    gone = covered(len(block.data), start, end)
    left = np.concatenate([[0], np.cumsum(~gone)])[block.bounds]
    return byte_strings(block.data[~gone], left, pa.large_string()).cast(pa.string())


def _passes(benchmark: DataFrame, window_words: int) -> Iterator[tuple[Phrases, bool]]:
    """The benchmark's phrases in parts of bounded size, at least one, and whether a part is the last."""
    ids, texts, held = [], [], 0
    for item, text in benchmark.toLocalIterator():
        if held > PASS_BYTES:
            yield read_phrases(ids, texts, window_words), False
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(text)
        held += len(text)
    yield read_phrases(ids, texts, window_words), True


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Find phrases of ``window_words`` benchmark words in documents, and cut them.

    A-Z count as a-z; words are runs of letters, digits and non-ASCII characters.
    An item with fewer words than a window is one phrase; an item without words,
    or null, is none.

    Returns one row per input row: ``id, n_words, n_hit`` (words inside any
    occurrence), ``items`` (ids of the items met, each once, sorted as strings),
    ``spans`` (hit word ranges, end exclusive, merged) and ``text`` without the
    spans; a text without hits stays as it is, a null text comes back empty.
    Repeated rows and null ids are judged like any other row.  Items that share an
    id count as one; those with a null id cut text but are not listed.  Other
    columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
        F.col(text_column).alias("text"),
    )
    questions = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column)).where(F.col(item_text_column).isNotNull())
    for phrases, last in _passes(questions, window_words):
        rows = _one_pass(rows, phrases, cut=last)
        if not last:
            rows = rows.checkpoint()  # done with these phrases before the next are read
        del phrases
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return rows.select("id", "n_words", length.alias("n_hit"), F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"), "spans", "text")


def _one_pass(rows: DataFrame, phrases: Phrases, cut: bool) -> DataFrame:
    """Add the hits of some phrases to those of earlier passes; the last pass cuts the text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hit, words, met, item = search(block, phrases)
            n = len(block.rows)
            earlier_items, earlier = block.rows.column(2), block.rows.column(3)
            if len(earlier.flatten()):
                start, end = (f.to_numpy(zero_copy_only=False) for f in earlier.flatten().flatten())
                offset = np.repeat(words.first[:-1], np.diff(earlier.offsets.to_numpy()))
                hit |= covered(len(hit), start + offset, end + offset)
            if len(earlier_items.flatten()):
                names = np.array([*phrases.items, *earlier_items.flatten().to_pylist()], object)
                met = np.concatenate([met, np.repeat(np.arange(n), np.diff(earlier_items.offsets.to_numpy()))])
                item = np.concatenate([item, np.arange(len(phrases.items), len(names))])
                order = np.argsort(met, kind="stable")
                met, item = met[order], item[order]
            else:
                names = np.array(phrases.items, object)
            doc, a, b = runs(words.first, hit)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column(0),
                    pa.array(np.diff(words.first)),
                    lists(np.bincount(met, minlength=n), pa.array(names[item], pa.string())),
                    lists(np.bincount(doc, minlength=n), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["start", "end"])),
                    _without(block, words, hit) if cut else block.rows.column(4),
                ],
                block.rows.schema.names,
            )

    return rows.mapInArrow(scan, rows.schema)
