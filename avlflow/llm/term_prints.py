"""Document fingerprints from the terms that tell texts apart (I-Match with random lexicons).

Terms that nearly every document has say little, and terms that hardly any has are mostly
noise, so only those within a band of inverse document frequency count.  Each of ``LEXICONS``
random lexicons is cut into parts, each half as large as the one before.  A document
keeps its terms of the smallest part that still has any, and the hash of these, sorted, is
one part of its fingerprint.  Few terms decide each hash, whatever the length of the text, so the
share of equal hashes tells how much two documents have in common.

Terms are counted by a hash of ``TERM_BITS`` bits, which bounds the lexicon by construction: terms
with the same hash count as one.  All steps are column expressions and one aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_BITS = 17

# Terms in more than every 5th or less than every 2,000th document don't count.
IDF_BAND = (math.log(5), math.log(2000))

LEXICONS = 16

# Hex digits of each lexicon's hash within a fingerprint.
DIGITS = 8

_BREAKS = r"[^\p{L}\p{N}]+"


def _terms(text: Column) -> Column:
    """Distinct terms of a text as small hashes; case doesn't matter."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAKS), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(1 << TERM_BITS)).cast("int")))


def lexicon(docs: DataFrame, text_column: str = "text", band: tuple[float, float] = IDF_BAND) -> bytes:
    """One byte for each hash of terms: 1 if its inverse document frequency over all documents lies in the band."""
    counts = docs.select(F.explode(_terms(F.col(text_column))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = docs.count()
    least, most = (total / math.exp(idf) for idf in reversed(band))
    known = counts.where(F.col("n").between(least, most)).agg(F.collect_list("term")).first()[0]  # at most 2 ** TERM_BITS numbers
    table = bytearray(1 << TERM_BITS)
    for term in known:
        table[term] = 1
    return bytes(table)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _lexicon_hash(terms: Column, number: Column) -> Column:
    """Hash of the terms left in the smallest part of one random lexicon that has any of them.

    Each lexicon gives every term a random place.  Places with equally many binary digits
    form a part, and a part is half as large as the next.
    """
    places = F.transform(terms, lambda term: F.shiftrightunsigned(F.xxhash64(term, number), 1))

    def kept(places: Column) -> Column:
        # A place has as many digits as the smallest one if combining them clears the leading digit.
        return _let(F.array_min(places), lambda least: F.filter(places, lambda place: place.bitwiseXOR(least) <= least))

    return F.xxhash64(F.sort_array(_let(places, kept)))


def fingerprint(text: Column, table: bytes) -> Column:
    """A text's fingerprint: the hashes of its terms in ``LEXICONS`` lexicons, ``DIGITS`` hex digits each.

    ``table`` is the result of ``lexicon``.  A null text counts as empty.  A text without terms in the
    band is hashed as a whole, so that it is like equal texts only.
    """
    known, whole = F.lit(bytearray(table)), F.coalesce(text, F.lit(""))
    terms = F.filter(_terms(text), lambda term: F.substring(known, term + 1, F.lit(1)) == F.lit(bytearray(b"\x01")))

    def digits(terms: Column) -> Column:
        hashes = F.transform(_numbers(), lambda number: F.when(F.size(terms) > 0, _lexicon_hash(terms, number)).otherwise(F.xxhash64(whole, number)))
        return F.array_join(F.transform(hashes, lambda value: F.lower(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(DIGITS)))), "")

    return _let(terms, digits)


def _numbers() -> Column:
    return F.sequence(F.lit(1), F.lit(LEXICONS))


def likeness(one: Column, other: Column) -> Column:
    """Share of lexicons in which two fingerprints agree, from 0 to 1."""
    equal = F.filter(_numbers(), lambda number: F.substring(one, number * DIGITS - (DIGITS - 1), F.lit(DIGITS)) == F.substring(other, number * DIGITS - (DIGITS - 1), F.lit(DIGITS)))
    return F.size(equal) / F.lit(float(LEXICONS))
