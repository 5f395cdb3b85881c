"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within three bits of each other are found by covering: the 64 bits
are read as two halves, one of which can differ in one bit at most.  The
codewords of the Hamming code of length 31 are the anchors of a half.  Every
31-bit word lies within one bit of exactly one anchor, its home.  A fingerprint
is sent to all anchors within two bits (the covering radius plus the half's
share of the threshold), so two close fingerprints always meet at a home anchor,
where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlflow.llm.textblocks import WHITE_SPACE, byte_table, find_words, single_spaced, text_blocks, xxh64
from avlflow.operators.graph import component_stars

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

_HALF = (1 << 31) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOW_BITS = np.uint64(0x0101010101010101)


def bit_majorities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group of hashes (group ``i`` is ``first[i]:first[i + 1]``), the bits set in over half of them.

    Eight bit counts share one 64-bit sum, a byte each, over at most 255 hashes.
    """
    size = np.diff(first)
    out = np.zeros(len(size), np.uint64)
    full = np.flatnonzero(size)
    if not len(full):
        return out
    within = np.arange(len(hashes)) - np.repeat(first[:-1], size)
    cuts = np.flatnonzero(within % 255 == 0)
    groups = np.searchsorted(cuts, first[:-1][full])
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LOW_BITS, cuts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), groups, axis=0, dtype=np.int64)
        for byte in range(8):
            out[full] |= (counts[:, byte] * 2 > size[full]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The 64-bit SimHash of every text: ``id, fingerprint``.

    Words are separated by ASCII white space, A-Z count as a-z, and each run of
    ``shingle_words`` words is hashed by XXH64.  A text with fewer words is one
    shingle; a text without words, or null, has fingerprint zero.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = byte_table(WHITE_SPACE)
        for block in text_blocks(batches):
            data, words = single_spaced(_LOWER[block.data], find_words(block.data, block.bounds, in_word))
            n = np.diff(words.first)
            count = np.where(n >= shingle_words, n - shingle_words + 1, n > 0)
            first = np.concatenate([[0], np.cumsum(count)])
            at = np.arange(first[-1]) - np.repeat(first[:-1], count) + np.repeat(words.first[:-1], count)
            last = at + np.repeat(np.minimum(n, shingle_words), count) - 1
            hashes = xxh64(data, words.start[at], words.end[last], SEED)
            found = bit_majorities(hashes, first).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(found)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(prints, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _syndromes() -> np.ndarray:
    """XOR of the positions (1 to 16) of the set bits of every 16-bit number."""
    out = np.zeros(1 << 16, np.int64)
    for bit in range(16):
        out[1 << bit : 2 << bit] = out[: 1 << bit] ^ (bit + 1)
    return out


def _steps_to_anchors() -> np.ndarray:
    """For each syndrome, the changes of at most two bits that lead to a codeword; the home comes first."""
    steps = np.zeros((32, 16), np.int64)
    for s in range(1, 32):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s]
        steps[s] = [1 << (s - 1), *pairs]
    return steps


def to_anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor ids for fingerprints, and which fingerprint each belongs to."""
    low, steps = _syndromes(), _steps_to_anchors()
    anchors, rows = [], []
    for half in range(2):
        word = ((prints >> np.uint64(32 * half)) & np.uint64(_HALF)).astype(np.int64)
        high = low[word >> 16]
        # The upper 15 bits stand at positions 17 to 31: 16 more for each set bit.
        odd = np.bitwise_count(word >> 16).astype(np.int64) & 1
        # XOR of (16 + p) over set bits: bit 16 by parity; p up to 15 fits below it.
        syndrome = low[word & 0xFFFF] ^ high ^ (odd << 4)
        near = word[:, None] ^ steps[syndrome]
        keep = np.ones(near.shape, bool)
        keep[syndrome == 0, 1:] = False
        anchors.append(near[keep] | (half << 31))
        rows.append(np.nonzero(keep)[0])
    return np.concatenate(anchors), np.concatenate(rows)


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest row number of their group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, flat := label[label]):
            label[:] = flat


def _links(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprints that share an anchor; link each to one of its group, never all pairs."""
    label = np.arange(len(anchors))
    same, shift, pairs, held = np.arange(len(anchors)), 0, [], 0
    while True:
        shift += 1
        same = same[same + shift < len(anchors)]
        same = same[anchors[same] == anchors[same + shift]]
        if not len(same):
            break
        near = np.bitwise_count(prints[same] ^ prints[same + shift]) <= max_bits
        a = same[near & (label[same] != label[same + shift])]
        if len(a):
            pairs.append((a, a + shift))
            held += len(a)
        if held > 1_000_000:
            _unite(label, *map(np.concatenate, zip(*pairs)))
            pairs, held = [], 0
    if pairs:
        _unite(label, *map(np.concatenate, zip(*pairs)))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[moved], prints[label[moved]]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one row for each distinct ``fingerprint``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover differences of 0 to 3 bits")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            anchors, rows = to_anchors(found)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(found[rows].view(np.int64))], ["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, found = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def linked(anchors, found):
            src, dst = _links(anchors, found, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], ["src", "dst"])

        for batch in batches:
            if not len(batch):
                continue
            a, f = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            parts.append((a, f.view(np.uint64)))
            if a[-1] == parts[0][0][0]:
                continue  # one anchor goes on over whole batches
            anchors, found = map(np.concatenate, zip(*parts))
            end = np.searchsorted(anchors, anchors[-1])
            yield linked(anchors[:end], found[:end])
            parts = [(anchors[end:], found[end:])]
        if parts:
            yield linked(*map(np.concatenate, zip(*parts)))

    dealt = prints.select("fingerprint").mapInArrow(deal, "anchor long, fingerprint long")
    return dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "src long, dst long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others, at ``max_bits`` bits or fewer.

    Returns one row per input row: ``id, fingerprint`` (long) and ``component_id``,
    the smallest id of the group.  Repeated rows stay repeated.  Rows with a null
    id get their group's id, which is null when no row of the group has one.
    Columns other than the two named ones are ignored; an empty table gives an
    empty result.
    """
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    stars = component_stars(close_links(distinct, max_bits)).withColumnRenamed("id", "fingerprint")
    rooted = distinct.join(stars, "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component_id")
