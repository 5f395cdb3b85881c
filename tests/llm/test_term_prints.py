"""Term fingerprints: plain Python gives the same sets of terms, and near copies share most hashes."""

import math
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from avlflow.llm import term_prints as tp

SCHEMA = "doc_id long, text string, fingerprint string, term int"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = np.array(["".join(rng.choice(list("abcdeéß日1"), rng.integers(2, 7))) for _ in range(3000)])
    weights = 1 / np.arange(5, 3005)
    prose = [" ".join(rng.choice(words, n, p=weights / weights.sum())) for n in rng.integers(30, 400, 80)]
    return [None, "", " .\n", "word", *prose, prose[0], prose[0].upper(), prose[1] * 300, "rare"]


def hashed(value, kind, seed=42):
    """XXH64 as Spark computes it."""
    return xxhash.xxh64_intdigest(value.encode() if kind is str else value.to_bytes(kind, "little", signed=True), seed)


def plain_terms(text):
    return {hashed(w, str) % (1 << tp.TERM_BITS) for w in re.split(r"[\W_]+", (text or "").lower()) if w}


def prints(spark, texts, table):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    return {r.doc_id: r.p for r in docs.select("doc_id", tp.fingerprint(F.col("text"), table).alias("p")).collect()}


def lexicon(spark, texts, band):
    return tp.lexicon(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), band=band)


BAND = (math.log(3), math.log(40))


def test_lexicon_holds_terms_within_the_band(spark, texts):
    counts = {}
    for text in texts:
        for term in plain_terms(text):
            counts[term] = counts.get(term, 0) + 1
    want = {term for term, n in counts.items() if BAND[0] <= math.log(len(texts) / n) <= BAND[1]}
    assert {term for term, known in enumerate(lexicon(spark, texts, BAND)) if known} == want


def test_hashes_agree_where_the_kept_terms_do(spark, texts):
    table = lexicon(spark, texts, BAND)
    found = prints(spark, texts, table)
    kept = {}
    for i, text in enumerate(texts):
        terms = [t for t in plain_terms(text) if table[t]]
        kept[i] = []
        for number in range(1, tp.LEXICONS + 1):
            # Spark hashes several values one after the other, each with the last one's hash as seed.
            places = {hashed(number, 4, hashed(t, 4)) >> 1: t for t in terms}
            size = min(places, default=0).bit_length()
            kept[i].append(frozenset(t for p, t in places.items() if p.bit_length() == size) or text or "")
    width = tp.DIGITS
    for i in found:
        assert len(found[i]) == width * tp.LEXICONS
        for j in found:
            assert [found[i][at : at + width] == found[j][at : at + width] for at in range(0, len(found[i]), width)] == [a == b for a, b in zip(kept[i], kept[j])]


def test_likeness(spark, texts):
    table = lexicon(spark, texts, BAND)
    long = max((t for t in texts[4:84]), key=len)
    half = len(long) * 9 // 10
    docs = spark.createDataFrame([(long, long), (long, long[:half]), (long, "other words"), (None, "")], "a string, b string")
    near = [r[0] for r in docs.select(tp.likeness(tp.fingerprint(F.col("a"), table), tp.fingerprint(F.col("b"), table))).collect()]
    assert near[0] == near[3] == 1 and 0.4 < near[1] < 1 and near[2] == 0


def test_no_documents(spark):
    assert prints(spark, [], lexicon(spark, [], tp.IDF_BAND)) == {}
