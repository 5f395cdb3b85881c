"""Texts of an Arrow batch as flat byte arrays, so that NumPy works on many documents at once.

Python tasks of this package receive Arrow batches from Spark.  Per-word Python
objects would dominate their run time and memory, so words are found, hashed and
compared as positions in one byte buffer per block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text bytes handled at once; a single longer text forms a block of its own.
BLOCK_BYTES = 8 << 20

# The XXH64 primes.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)

WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


@dataclass
class TextBlock:
    """Some consecutive rows of a batch; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches into blocks of about ``block_bytes`` of text; a null text counts as empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        n = len(texts)
        if n == 0:
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < n:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1)
            yield TextBlock(batch.slice(at, end - at), data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
            at = end


@dataclass
class Words:
    """Words of a block: byte ranges, and for document ``i`` the words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of word bytes that do not cross from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(start, end, np.searchsorted(start, bounds))


def single_spaced(data: np.ndarray, words: Words) -> tuple[np.ndarray, Words]:
    """The words alone, each followed by one space."""
    size = words.end - words.start + 1
    end = np.cumsum(size)
    start = end - size
    source = np.arange(end[-1] if len(end) else 0) + np.repeat(words.start - start, size)
    out = np.append(data, np.uint8(32))[source]
    out[end - 1] = 32
    return out, Words(start, end - 1, words.first)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of many byte ranges of one buffer.

    Ranges under 32 bytes, nearly all words and short phrases, are hashed
    together, one length after the other; longer ones go to the xxhash library.
    """
    size = end - start
    out = np.zeros(len(start), np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    short = np.minimum(size, 32).astype(np.uint8)
    order = np.argsort(short, kind="stable")
    edges = np.searchsorted(short[order], np.arange(34))
    for length in range(32):
        rows = order[edges[length] : edges[length + 1]]
        if not len(rows):
            continue
        at = start[rows]
        acc = np.full(len(rows), np.uint64((seed + int(_P5) + length) % 2**64))
        for lane in range(length // 8):
            acc ^= _rotate(wide[at + 8 * lane] * _P2, 31) * _P1
            acc = _rotate(acc, 27) * _P1 + _P4
        done = length // 8 * 8
        if length - done >= 4:
            acc ^= (wide[at + done] & np.uint64(0xFFFFFFFF)) * _P1
            acc = _rotate(acc, 23) * _P2 + _P3
            done += 4
        for byte in range(done, length):
            acc ^= data[at + byte].astype(np.uint64) * _P5
            acc = _rotate(acc, 11) * _P1
        acc ^= acc >> np.uint64(33)
        acc *= _P2
        acc ^= acc >> np.uint64(29)
        acc *= _P3
        out[rows] = acc ^ (acc >> np.uint64(32))
    view = memoryview(np.ascontiguousarray(data))
    for row in order[edges[32] :]:
        out[row] = xxhash.xxh64_intdigest(view[start[row] : end[row]], seed)
    return out


def joined(data: np.ndarray, words: Words) -> pa.Array:
    """Per document, its words joined by one space."""
    text, spaced = single_spaced(data, words)
    last = words.first[1:][np.diff(words.first) > 0] - 1
    keep = np.ones(len(text), bool)
    keep[spaced.end[last]] = False
    size = np.zeros(len(words.first), np.int64)
    edge = np.append(spaced.start, len(text))[words.first]
    size[1:] = np.diff(edge) - (np.diff(words.first) > 0)
    return byte_strings(text[keep], np.cumsum(size), pa.large_string()).cast(pa.string())


def byte_strings(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Slices of one buffer as an Arrow array of strings or binaries."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind or pa.large_binary(), len(bounds) - 1, buffers)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, start, 1)
    np.add.at(step, end, -1)
    return np.cumsum(step[:-1]) > 0


def runs(first: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true places within each document: document, and start and end counted within it."""
    padded = np.concatenate([[False], mask, [False]])
    cut = np.zeros(len(mask) + 1, bool)
    cut[first] = True
    start = np.flatnonzero(padded[1:] & (~padded[:-1] | cut))
    end = np.flatnonzero(padded[:-1] & (~padded[1:] | cut))
    doc = np.searchsorted(first, start, "right") - 1
    return doc, start - first[doc], end - first[doc]


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """Values cut into one list per document."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
