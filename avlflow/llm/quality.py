"""A text quality classifier on subword embeddings.

A document is the average of learned vectors: one for each of its words, for each
pair of neighbouring words, and for each run of three and four characters inside a
word, where a word's first and last run take in the white space beside it.  Vectors
are found by hashing.  A softmax
layer turns the average into the probabilities of the two labels.  NumPy trains it
by stochastic gradient descent on a bounded sample of labelled documents.

The output is linear in the vectors before the softmax.  So scoring needs one number
per bucket, and a whole table is scored in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlflow.llm.textblocks import WHITE_SPACE, TextBlock, byte_table, find_words, text_blocks, xxh64

THRESHOLD = 0.7

# Text bytes handled at once: each character takes several numbers.
BLOCK_BYTES = 2 << 20

# Labelled documents that training reads at most; a model this size gains little from more.
SAMPLE_ROWS = 4000

BUCKETS = 1 << 18
DIMENSIONS = 8
# Training steps, a document each.
STEPS = 20_000
RATE = 1.0

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, word pairs and character runs of a block, and where each document's begin.

    Several sets are returned in turn, each in document order.
    """
    words = find_words(block.data, block.bounds, byte_table(WHITE_SPACE))
    hashes = xxh64(block.data, words.start, words.end)
    yield _bucket(hashes), words.first
    paired = np.ones(len(hashes), bool)
    paired[words.first[1:][np.diff(words.first) > 0] - 1] = False
    at = np.flatnonzero(paired)
    # The two hashes cancel out where a word is repeated, so all repeats share a vector.
    yield _bucket(hashes[at] ^ hashes[at + 1]), np.searchsorted(at, words.first)
    chars = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lead = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.bounds]
    blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
    cut = np.zeros(len(chars) + 4, bool)
    cut[lead] = True
    for size in (3, 4):
        n = max(0, len(chars) - size + 1)
        hashes, inside = np.full(n, np.uint64(size)), np.ones(n, bool)
        for i in range(size):
            hashes *= _MIX
            hashes += chars[i : i + n]
            if i:
                inside &= ~cut[i : i + n]
                if i < size - 1:
                    inside &= ~blank[i : i + n]
        at = np.flatnonzero(inside)
        yield _bucket(hashes[at] ^ (hashes[at] >> np.uint64(32))), np.searchsorted(at, lead)


@dataclass
class QualityModel:
    """Log odds of label 1: a bias, and a number per bucket to average over a document."""

    weights: np.ndarray
    bias: float

    def scores(self, block: TextBlock) -> np.ndarray:
        """Probability of label 1 for each text of a block; a text without words gets the bias alone."""
        total, count = np.zeros(len(block.rows)), np.zeros(len(block.rows))
        for bucket, first in features(block):
            sums = np.concatenate([[0], np.cumsum(self.weights[bucket], dtype=np.float64)])
            total += np.diff(sums[first])
            count += np.diff(first)
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(count, 1))))


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer in ``STEPS`` steps, whatever the number of documents."""
    docs = []
    batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
    for block in text_blocks(iter([batch]), block_bytes=BLOCK_BYTES):
        sets = list(features(block))
        for i in range(len(block.rows)):
            bucket = np.concatenate([b[first[i] : first[i + 1]] for b, first in sets])
            found, count = np.unique(bucket, return_counts=True)
            docs.append((found, (count / max(1, len(bucket))).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    for step in range(STEPS):
        if step % len(docs) == 0:
            order = rng.permutation(len(docs))
        doc = order[step % len(docs)]
        (bucket, share), label = docs[doc], int(labels[doc])
        mean = share @ vectors[bucket]
        out = np.exp((z := mean @ layer + bias) - z.max())
        error = out / out.sum()
        error[label] -= 1
        rate = RATE * (1 - step / STEPS)
        vectors[bucket] -= rate * np.outer(share, layer @ error)
        layer -= rate * np.outer(mean, error)
        bias -= rate * error
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(id_column: str = "doc_id"):
    """A fixed quarter of all ids, never trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents that are not held out.

    The sample is the same for the same labels: ids in the order of a hash.
    Documents or labels that are null, and labels without a document, are left out.
    """
    usable = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1) & ~held_out(id_column))
    picked = usable.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_column).alias("id"), "text").where(F.col("text").isNotNull())
    rows = sorted(texts.join(F.broadcast(picked), "id").select("id", "label", "text").collect())
    if not rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return train([r.text for r in rows], np.array([r.label for r in rows]))


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``id`` and ``score``, the probability of label 1.

    One row per input row.  Null and empty texts get the score of a text without
    words.  Other columns are never read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(model.scores(block))], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def accepted(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text_column: str = "text") -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with all their columns.

    Tasks filter the batches they read, so no row is shuffled or joined.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_column, BLOCK_BYTES):
            yield block.rows.filter(pa.array(model.scores(block) >= threshold))

    return docs.mapInArrow(run, docs.schema)
