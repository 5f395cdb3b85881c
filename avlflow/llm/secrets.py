"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are matched by pattern.  For the rest, runs of characters of one class are
candidates.  A window slides over each, keeping the count of every character; the
counts give the window's Shannon entropy.  Windows above the class's threshold make
a span.  Parts on the allow list are cut out of a candidate first, and what is left on
either side is judged by itself.  Everything is a column expression, so Spark runs it
without Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A credential with a known form; ``group`` must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Runs of these characters are candidates where a window has at least ``bits`` of entropy per character.

    A run must also match ``needs``.
    """

    kind: str
    characters: str
    window: int
    bits: float
    needs: str = ""


# Known forms, in the order in which spans with equal starts are listed.
FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Form("access", r"AKIA[A-Z0-9]+", least=20),
    Form("hex", r"[0-9a-f]{24,}"),
)

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Each threshold lies below the entropy of at least 94 in 100 random strings of one window over the class's own
# characters.  Long words have as much in a window of 16, but no digits.  Runs of hexadecimal digits alone are left to
# the first class.
CLASSES = (
    CharacterClass("random_hex", _DIGITS + "abcdefABCDEF", window=20, bits=3.0),
    CharacterClass("random_text", _DIGITS + _LETTERS + _LETTERS.upper() + "+/_=-", window=24, bits=4.0),
    CharacterClass("random_lower", _DIGITS + _LETTERS, window=16, bits=3.1, needs="(?=.*[0-9]).*[g-z]"),
    CharacterClass("random_base32", _LETTERS.upper() + "234567", window=16, bits=3.0, needs="(?=.*[2-7]).*[G-Z]"),
    CharacterClass("random_mixed", _DIGITS + _LETTERS + _LETTERS.upper(), window=16, bits=3.3, needs="(?=.*[0-9])(?=.*[a-z]).*[A-Z]"),
)

# Parts of candidates that are identifiers, counting rows or stand-ins, not secrets.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"(?i:0123456789(?:abcdef)?|abcdefghij(?:klmnopqrstuvwxyz(?:234567)?)?|example|placeholder|changeme|your_)",
    r"^[0-9]+$",
)


def _matches(text: Column, form: Form) -> Column:
    """Start, end and value of all matches, leftmost first and without overlap.

    Places are the summed lengths of matches and of the text between them.
    """
    pattern = F.lit(form.pattern)
    parts = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(form.group)).alias("value"),
    )
    kind = "struct<at: int, found: array<struct<start: int, end: int, value: string>>>"

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        found = F.when(F.length(part["value"]) >= form.least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found")).cast(kind)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(kind)
    return F.aggregate(parts, start, step, lambda state: state["found"])


def _runs(characters: str, least: int) -> Form:
    return Form("run", f"[{re.escape(characters)}]{{{least},}}")


def _within(spans: Column, find: Callable[[Column], Column]) -> Column:
    """What ``find`` finds in the value of each span, at its place in the whole text."""

    def moved(span: Column) -> Column:
        return F.transform(
            find(span["value"]), lambda part: F.struct((span["start"] + part["start"]).alias("start"), (span["start"] + part["end"]).alias("end"), part["value"].alias("value"))
        )

    return F.flatten(F.transform(spans, moved))


def _times_log(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def _random_part(value: Column, kind: CharacterClass) -> Column:
    """First start and last end of the windows whose entropy reaches the threshold, or nulls.

    Entropy is log2(w) - sum(c * log2(c)) / w over the counts c of a window of w
    characters.  A step changes two counts, and the sum by their terms alone.
    """
    chars = F.split(value, "")
    entering = F.transform(chars, lambda char: F.instr(F.lit(kind.characters), char) - 1)
    leaving = F.slice(F.concat(F.array_repeat(F.lit(-1), kind.window), entering), F.lit(1), F.size(entering))
    state = "struct<counts: array<int>, sum: double, at: int, start: int, end: int>"

    def step(was: Column, char: Column) -> Column:
        new, old = char["new"], char["old"]
        more = F.get(was["counts"], new)
        less = F.get(was["counts"], old)
        change = _times_log(more + 1) - _times_log(more) + F.coalesce(_times_log(less - 1) - _times_log(less), F.lit(0.0))
        total = F.when(new == old, was["sum"]).otherwise(was["sum"] + change)
        at = was["at"] + 1
        random = (at >= kind.window) & (F.log2(F.lit(float(kind.window))) - total / kind.window >= kind.bits)
        counts = F.transform(was["counts"], lambda n, i: n + (i == new).cast("int") - (i == old).cast("int"))
        return F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            at.alias("at"),
            F.when(random & was["start"].isNull(), at - kind.window).otherwise(was["start"]).alias("start"),
            F.when(random, at).otherwise(was["end"]).alias("end"),
        ).cast(state)

    none = F.lit(None).cast("int")
    first = F.struct(F.array_repeat(F.lit(0), len(kind.characters)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("at"), none.alias("start"), none.alias("end"))
    found = F.aggregate(
        F.arrays_zip(entering.alias("new"), leaving.alias("old")), first.cast(state), step, lambda was: F.struct(was["start"].alias("start"), was["end"].alias("end"))
    )
    # Too few different characters cannot reach the threshold in any window.
    return F.when(F.size(F.array_distinct(chars)) >= 2**kind.bits, found)


def _fits(value: Column, kind: CharacterClass) -> Column:
    return (F.length(value) >= kind.window) & value.rlike(kind.needs)


def _not_allowed(value: Column, allow_list: tuple[str, ...]) -> Column:
    """The parts of a candidate before, between and after those on the allow list."""
    pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    parts = F.arrays_zip(F.split(value, pattern, -1).alias("rest"), F.regexp_extract_all(value, F.lit(pattern), F.lit(0)).alias("allowed"))
    kind = "struct<at: int, found: array<struct<start: int, end: int, value: string>>>"

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part["rest"])
        span = F.struct(state["at"].alias("start"), end.alias("end"), part["rest"].alias("value"))
        return F.struct((end + F.coalesce(F.length(part["allowed"]), F.lit(0))).alias("at"), F.array_append(state["found"], span).alias("found")).cast(kind)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(kind)
    return F.aggregate(parts, start, step, lambda state: state["found"])


def _listed(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda span: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    forms: tuple[Form, ...] = FORMS,
    classes: tuple[CharacterClass, ...] = CLASSES,
    allow_list: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """Spans of likely secrets in every whole text.

    Returns one row per input row: ``id, known, random``, two arrays of spans
    (``start, rank, end, kind``; code points, end exclusive) sorted by start and then
    by the order of the kinds.  A string can be listed under several kinds.  The allow
    list applies to random strings only.  A null text has no spans.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    text = F.col("text")
    # One scan of the text finds the runs in which those of every class lie.
    anything = _runs("".join(sorted({char for kind in classes for char in kind.characters})), min(kind.window for kind in classes))
    rows = rows.select("id", "text", _matches(text, anything).alias("runs"))
    known = [_listed(_matches(text, form), form.kind, rank) for rank, form in enumerate(forms)]
    random = []
    for rank, kind in enumerate(classes, len(forms)):
        candidates = _within(F.col("runs"), lambda value: _matches(value, _runs(kind.characters, kind.window)))
        suspicious = F.filter(_within(candidates, lambda value: _not_allowed(value, allow_list)), lambda c: _fits(c["value"], kind))
        parts = F.transform(suspicious, lambda c: F.struct(c["start"].alias("at"), _random_part(c["value"], kind).alias("part")))
        spans = F.transform(
            F.filter(parts, lambda c: c["part"]["end"].isNotNull()),
            lambda c: F.struct((c["at"] + c["part"]["start"]).alias("start"), (c["at"] + c["part"]["end"]).alias("end")),
        )
        random.append(_listed(spans, kind.kind, rank))
    return rows.select("id", F.array_sort(F.concat(*known)).alias("known"), F.array_sort(F.concat(*random)).alias("random"))
