"""Text-field expressions for raw reading lines.

Everything here is a built-in column expression, so it runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around a line or a field: space, tab, CR and LF.
WHITESPACE = " \t\r\n"

# An optionally signed decimal integer; leading zeros are allowed.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Any decimal notation, with surrounding white space: no type suffix, no hexadecimal.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A plain decimal number: sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding space, tab, CR and LF (``trim`` alone keeps tabs and line ends)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def split_fields(c: Column | str) -> Column:
    """Split on every comma, keeping empty and trailing fields; no quote handling."""
    return F.split(col_of(c), ",", -1)


def field(arr: Column, i: int) -> Column:
    """0-based element of a split line, NULL when the line is shorter."""
    return F.get(arr, i)


def line_key(value: Column | str) -> Column:
    """The line code of a raw line: its third field as text, untrimmed."""
    return field(split_fields(value), 2)


def strict_int(c: Column | str) -> Column:
    """Integer value of text that is an optionally signed decimal in int range, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def is_strict_int(c: Column | str) -> Column:
    return strict_int(c).isNotNull()


def finite_decimal(c: Column | str) -> Column:
    """Double value of plain decimal text with a finite value, else NULL (``NaN`` fails)."""
    c = col_of(c)
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def finite_number(c: Column | str) -> Column:
    """Double value of text in any decimal notation whose value is finite, else NULL.

    Used where a coordinate is only required to read as a number, as in the
    streaming matcher.  A cast alone would also accept ``1d``, ``2f`` and ``0x1p3``.
    """
    c = col_of(c)
    d = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def line_number(code: Column | str) -> Column:
    """The line that a code as typed stands for: white space around it does not count."""
    return strict_int(strip_ws(code))


def empty_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def concat_nullable(*parts: Column | str) -> Column:
    """Concatenate text, where a NULL part adds nothing (unlike ``concat``)."""
    return F.concat(*[F.coalesce(p if isinstance(p, Column) else F.lit(p), F.lit("")) for p in parts])
