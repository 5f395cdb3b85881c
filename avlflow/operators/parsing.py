"""Parsing raw reading lines: strict, padded and typed (conformed) forms.

All three are narrow projections over the raw text, so they pipeline with
the scan and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from avlflow.functions.text import (
    empty_to_null,
    field,
    finite_decimal,
    split_fields,
    strict_int,
    strip_ws,
)
from avlflow.schemas import READING_FIELDS

LON_LAT = "lon_lat"
LAT_LON = "lat_lon"


def _field_names(coord_order: str) -> tuple[str, ...]:
    if coord_order == LON_LAT:
        return READING_FIELDS
    if coord_order == LAT_LON:
        names = list(READING_FIELDS)
        names[3], names[4] = names[4], names[3]
        return tuple(names)
    raise ValueError(f"coord_order must be {LON_LAT!r} or {LAT_LON!r}")


def parse_strict(raw: DataFrame, value_col: str = "value", coord_order: str = LON_LAT) -> DataFrame:
    """Keep lines that split into exactly eight fields once stripped, and name them.

    Fields are kept exactly as split (no trimming, no type check).  ``value``
    becomes the stripped line.  Other input columns pass through.
    """
    names = _field_names(coord_order)
    passthrough = [c for c in raw.columns if c != value_col]
    return (
        raw.select(*passthrough, strip_ws(value_col).alias("__line"))
        .select(*passthrough, "__line", split_fields("__line").alias("__f"))
        .where(F.size("__f") == 8)
        .select(
            *passthrough,
            *[field(F.col("__f"), i).alias(n) for i, n in enumerate(names)],
            F.col("__line").alias(value_col),
        )
    )


def parse_padded(raw: DataFrame, value_col: str = "value", coord_order: str = LON_LAT, fill: str | None = "0", keep_value: bool = False) -> DataFrame:
    """Name the eight fields of every line, dropping none.

    Each field is trimmed of space, tab, CR and LF; a missing field becomes
    ``fill`` and an empty one stays empty; fields past the eighth are dropped.
    """
    names = _field_names(coord_order)
    parts = split_fields(value_col)
    passthrough = [c for c in raw.columns if c != value_col] + ([value_col] if keep_value else [])
    fill_col = F.lit(fill) if fill is not None else F.lit(None).cast("string")
    return raw.select(
        *passthrough,
        *[F.coalesce(strip_ws(field(parts, i)), fill_col).alias(n) for i, n in enumerate(names)],
    )


def key_by_line(raw: DataFrame, value_col: str = "value", key_col: str = "key") -> DataFrame:
    """Key each raw line by its third field as untrimmed text (NULL under three fields)."""
    return raw.withColumn(key_col, field(split_fields(value_col), 2))


# Validation outcomes of a line, in the order they are checked.
REASONS = ("blank", "field_count", "idlinha", "coordinate", "optional_int")


def _checked(raw: DataFrame, value_col: str, passthrough: list[str]) -> DataFrame:
    """Typed fields and the first failing check, computed in layered projections.

    Each layer is referenced by attribute from the next, so every field is
    split, trimmed and parsed once, and a filter pushed down through the
    layers stays small.
    """
    pt = [F.col(c) for c in passthrough]
    s1 = raw.select(*pt, strip_ws(value_col).alias("__line"))
    s2 = s1.select(*pt, "__line", split_fields("__line").alias("__f"))
    s3 = s2.select(
        *pt,
        "__line",
        F.size("__f").alias("__n"),
        *[strip_ws(field(F.col("__f"), i)).alias(f"__t{i}") for i in range(8)],
    )
    t = {n: F.col(f"__t{i}") for i, n in enumerate(READING_FIELDS)}
    typed: dict[str, Column] = {
        "dtservidor": empty_to_null(t["dtservidor"]),
        "dtavl": empty_to_null(t["dtavl"]),
        "idlinha": strict_int(t["idlinha"]),
        "longitude": finite_decimal(t["longitude"]),
        "latitude": finite_decimal(t["latitude"]),
        "idavl": strict_int(t["idavl"]),
        "evento": strict_int(t["evento"]),
        "idponto": strict_int(t["idponto"]),
    }
    optional = ("idavl", "evento", "idponto")
    s4 = s3.select(
        *pt,
        "__line",
        "__n",
        *[(t[n] == "").alias(f"__e_{n}") for n in optional],
        *[v.alias(k) for k, v in typed.items()],
    )

    def optional_ok(name: str) -> Column:
        return F.col(f"__e_{name}") | F.col(name).isNotNull()

    reason = (
        F.when(F.col("__line").isNull() | (F.col("__line") == ""), F.lit("blank"))
        .when(F.col("__n") != 8, F.lit("field_count"))
        .when(F.col("idlinha").isNull(), F.lit("idlinha"))
        .when(F.col("longitude").isNull() | F.col("latitude").isNull(), F.lit("coordinate"))
        .when(~(optional_ok("idavl") & optional_ok("evento") & optional_ok("idponto")), F.lit("optional_int"))
    )
    return s4.select(*pt, *READING_FIELDS, reason.alias("reason"))


def conform_readings(raw: DataFrame, value_col: str = "value", keep_value: bool = False) -> DataFrame:
    """Type every line by the reading record and say why a line is rejected.

    Adds ``valid`` and ``reason`` (the first failing check, NULL when valid)
    and the eight typed fields, which are NULL on rejected rows.  Times stay
    text; empty optional fields and empty times become NULL.  Other input
    columns pass through, so valid plus rejected is always the input.
    """
    passthrough = [c for c in raw.columns if c != value_col] + ([value_col] if keep_value else [])
    checked = _checked(raw, value_col, passthrough)
    valid = F.col("reason").isNull()
    return checked.select(
        *passthrough,
        valid.alias("valid"),
        "reason",
        *[F.when(valid, F.col(n)).alias(n) for n in READING_FIELDS],
    )


def conform_valid(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Only the valid typed readings of ``raw``, other input columns passed through."""
    passthrough = [c for c in raw.columns if c != value_col]
    checked = _checked(raw, value_col, passthrough)
    # A generator rather than a filter: Catalyst would push a filter on
    # ``reason`` down through the layers and re-derive every typed field
    # inside the predicate; rows leave the generator already typed.
    kept = F.when(F.col("reason").isNull(), F.array(F.struct(*passthrough, *READING_FIELDS)))
    return checked.select(F.inline(kept))


def valid_readings(conformed: DataFrame) -> DataFrame:
    """The typed rows that passed every check."""
    return conformed.where(F.col("valid")).drop("valid", "reason")
