"""Nearest-route-vertex matching.

Each reading is compared with the vertices of one line's route shape and the
nearest vertex (planar distance in degrees, ties to the smaller
``shape_idx``) gives the direction, the vertex index and the distance.

Design
------
The shape table is small next to the readings, so readings are never
shuffled for the match.  Each line's vertices are packed into one row that
holds

* ``vertices``: all vertices sorted by ``shape_idx``, and
* ``cells``: a grid index, map from a ``cell_deg`` grid cell to the vertices
  inside it.

A reading first looks only at the 3 x 3 cells around it.  Any vertex outside
that block is at least one cell size away, so when the best vertex of the
block is clearly closer than one cell size it is the exact answer.  Only the
rest (strays, no-fix positions, sparse shapes) falls back to scanning the
whole line.  Everything is built-in array and map expressions: no Python
worker is involved.

The packed table is broadcast when its size, checked from the vertex count,
is under a limit.  Beyond it the join shuffles on the line, with the line's
packed row replicated over salt buckets so that a hot line is split across
many tasks instead of landing in one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlflow.functions.text import col_of
from avlflow.schemas import MATCH_BOUND_DEG

# Default grid cell of the exact matcher's index, in degrees (about 200 m).
EXACT_CELL_DEG = 0.002

# A packed vertex costs about this many bytes in the broadcast table (array
# entry plus grid entry).
BYTES_PER_VERTEX = 160

# Largest packed shape table that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Salt buckets of the shuffled join; a hot line is spread over this many tasks.
SALT_BUCKETS = 32

_KEY_STRIDE = 1_000_000

_VERTEX_FIELDS = ("shape_idx", "direction_id", "shape_pt_lat", "shape_pt_lon", "route_id")


def _cell(x: Column, cell_deg: float) -> Column:
    return F.floor(x / F.lit(cell_deg))


def _cell_key(cx: Column, cy: Column) -> Column:
    return cx * F.lit(_KEY_STRIDE) + cy


@dataclass
class ShapeIndex:
    """Packed route shapes: one row per line with its vertices and grid cells."""

    packed: DataFrame
    n_vertices: int
    cell_deg: float

    @property
    def estimated_bytes(self) -> int:
        return self.n_vertices * BYTES_PER_VERTEX


def build_shape_index(shapes: DataFrame, cell_deg: float = EXACT_CELL_DEG, line_col: str = "line_id") -> ShapeIndex:
    """Pack the route shapes per line, with a grid index of ``cell_deg`` degrees.

    Counts the vertices once (a scan of the small shape table) so that the
    join can prove the broadcast side's size.
    """
    vertex = F.struct(*[F.col(c) for c in _VERTEX_FIELDS])
    v = shapes.select(
        F.col(line_col).alias("line_id"),
        vertex.alias("v"),
        _cell_key(_cell(F.col("shape_pt_lat"), cell_deg), _cell(F.col("shape_pt_lon"), cell_deg)).alias("cell"),
    )
    cells = (
        v.groupBy("line_id", "cell")
        .agg(F.array_sort(F.collect_list("v")).alias("vs"))
        .groupBy("line_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "vs"))).alias("cells"),
            F.flatten(F.collect_list("vs")).alias("all_vs"),
        )
        .select("line_id", "cells", F.array_sort("all_vs").alias("vertices"))
    )
    n = shapes.count()
    return ShapeIndex(cells, n, cell_deg)


def _scored_min(cands: Column, lat: Column, lon: Column) -> Column:
    """Smallest (distance, vertex) pair: distance first, then ``shape_idx``."""
    def score(v):
        dlat = v["shape_pt_lat"] - lat
        dlon = v["shape_pt_lon"] - lon
        return F.struct(F.sqrt(dlat * dlat + dlon * dlon).alias("d"), v.alias("v"))

    return F.array_min(F.transform(cands, score))


def _distances(cands: Column, lat: Column, lon: Column) -> Column:
    def dist(v):
        dlat = v["shape_pt_lat"] - lat
        dlon = v["shape_pt_lon"] - lon
        return F.sqrt(dlat * dlat + dlon * dlon)

    return F.transform(cands, dist)


def _nearest_of(cands: Column, ds: Column, lat: Column, lon: Column, sorted_by_idx: bool) -> Column:
    """(d, v) of the nearest candidate from precomputed distances ``ds``.

    The first position of the minimum is the answer when the candidates are
    sorted by ``shape_idx`` or the minimum is not tied; a tie among unsorted
    candidates falls back to comparing (distance, vertex) pairs.
    """
    d = F.array_min(ds)
    first = F.struct(d.alias("d"), F.get(cands, (F.array_position(ds, d) - 1).cast("int")).alias("v"))
    if sorted_by_idx:
        return first
    ties = F.size(F.filter(ds, lambda x: x == d))
    return F.when(ties <= 1, first).otherwise(_scored_min(cands, lat, lon))


def _block_candidates(cells: Column, lat: Column, lon: Column, cell_deg: float) -> Column:
    cx = _cell(lat, cell_deg)
    cy = _cell(lon, cell_deg)
    keys = F.array(*[_cell_key(cx + dx, cy + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    empty = F.array().cast("array<struct<shape_idx:bigint,direction_id:int,shape_pt_lat:double,shape_pt_lon:double,route_id:string>>")
    return F.flatten(F.transform(keys, lambda k: F.coalesce(F.try_element_at(cells, k), empty)))


def _usable(lat: Column, lon: Column) -> Column:
    inf = F.lit(float("inf"))
    return lat.isNotNull() & lon.isNotNull() & (F.abs(lat) < inf) & (F.abs(lon) < inf)


def _join_index(readings: DataFrame, index: ShapeIndex, line: Column, max_broadcast_bytes: int, salt_buckets: int) -> DataFrame:
    keyed = readings.withColumn("__line", line)
    if index.estimated_bytes <= max_broadcast_bytes:
        right = F.broadcast(index.packed.withColumnRenamed("line_id", "__line"))
        return keyed.join(right, on="__line", how="left").drop("__line")
    # Too large to broadcast: shuffle on (line, salt).  The salt comes from a
    # hash of the reading itself, so a recomputed task gets the same buckets.
    salted = keyed.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in readings.columns]), F.lit(salt_buckets)))
    right = index.packed.withColumnRenamed("line_id", "__line").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>"))
    )
    return salted.join(right, on=["__line", "__salt"], how="left").drop("__line", "__salt")


def match_nearest_vertex(
    readings: DataFrame,
    index: ShapeIndex,
    line: Column | str,
    lat: Column | str = "latitude",
    lon: Column | str = "longitude",
    bound: float | None = MATCH_BOUND_DEG,
    on_unmatched: str = "keep",
    exact: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Add the six match fields to every reading.

    ``line`` names the candidate line (an int column or expression); the
    reading's own line column is not consulted unless it is passed here.
    ``lat``/``lon`` must be doubles; NULL or non-finite coordinates leave
    the reading unmatched, as does a line with no shape.  With a ``bound``
    only distances strictly below it match.  ``exact=False`` keeps the grid
    block search only: a reading is unmatched when nothing lies in its block
    or the best there is not within one cell size.

    ``on_unmatched``: ``keep`` (NULL match fields), ``drop`` or ``error``.
    """
    cols = readings.columns
    joined = _join_index(readings, index, col_of(line), max_broadcast_bytes, salt_buckets)
    la, lo = col_of(lat), col_of(lon)
    g = index.cell_deg
    in_grid = _usable(la, lo) & (F.abs(la) <= 90.0) & (F.abs(lo) <= 180.0)
    staged = joined.select(
        *cols,
        "vertices",
        F.when(in_grid & F.col("cells").isNotNull(), _block_candidates(F.col("cells"), la, lo, g)).alias("__c"),
        _usable(la, lo).alias("__ok"),
    )
    staged = staged.select(*cols, "vertices", "__c", "__ok", _distances(F.col("__c"), la, lo).alias("__cd"))
    staged = staged.select(
        *cols, "vertices", "__ok",
        F.when(F.size("__c") > 0, _nearest_of(F.col("__c"), F.col("__cd"), la, lo, sorted_by_idx=False)).alias("__b"),
    )
    # The block result is exact when clearly inside one cell size; a small
    # margin absorbs rounding at cell borders.
    threshold = F.lit(g * 0.999)
    block_exact = F.col("__b").isNotNull() & (F.col("__b.d") < threshold)
    if exact:
        full = _nearest_of(F.col("vertices"), _distances(F.col("vertices"), la, lo), la, lo, sorted_by_idx=True)
        best = F.when(block_exact, F.col("__b")).when(F.col("__ok") & (F.size("vertices") > 0), full)
    else:
        best = F.when(block_exact, F.col("__b"))
    chosen = staged.select(*cols, best.alias("__m"))
    accept = F.col("__m.d").isNotNull() & ~F.isnan(F.col("__m.d"))
    if bound is not None:
        accept = accept & (F.col("__m.d") < F.lit(bound))
    fields = [
        (F.col("__m.v.direction_id"), "sentido"),
        (F.col("__m.v.shape_idx"), "shape_idx"),
        (F.col("__m.v.shape_pt_lat"), "shape_lat"),
        (F.col("__m.v.shape_pt_lon"), "shape_lon"),
        (F.col("__m.d"), "shape_distance"),
        (F.col("__m.v.route_id"), "linha"),
    ]
    # The match leaves through a generator with top-level outputs, never a
    # plain projection or a struct: a later filter or a narrow selection of
    # match columns then stays above it, where Catalyst would otherwise push
    # it down (or prune nested fields through it) and re-derive the whole
    # match inside the rewritten expressions.
    if on_unmatched == "drop":
        row = F.when(accept, F.struct(*[c.alias(n) for c, n in fields]))
        rows = F.array_compact(F.array(row))
    elif on_unmatched == "keep":
        rows = F.array(F.struct(*[F.when(accept, c).alias(n) for c, n in fields]))
    elif on_unmatched == "error":
        rows = F.array(
            F.when(accept, F.struct(*[c.alias(n) for c, n in fields])).otherwise(
                F.raise_error(F.lit("reading without a matching route vertex")).cast(
                    "struct<sentido:int,shape_idx:bigint,shape_lat:double,shape_lon:double,shape_distance:double,linha:string>"
                )
            )
        )
    else:
        raise ValueError("on_unmatched must be 'keep', 'drop' or 'error'")
    return chosen.select(*cols, F.inline(rows))


def filter_route_shape(shapes: DataFrame, line: Column | int) -> DataFrame:
    """All vertices of one line (a number or a constant expression); the equality reaches the scan as a pushed filter."""
    return shapes.where(F.col("line_id") == (line if isinstance(line, Column) else F.lit(line)))


def number_shape_points(shapes: DataFrame, order_by: tuple[str, ...] = (), name: str = "shape_idx") -> DataFrame:
    """Number each line's vertices from 1 in the order of some columns.

    Without columns, vertices count in the order in which the table is read.
    """
    order = [F.col(c) for c in order_by] or [F.monotonically_increasing_id()]
    ordered = shapes.withColumn("__order", F.struct(*order))
    place = F.row_number().over(Window.partitionBy("line_id").orderBy("__order"))
    return ordered.withColumn(name, place.cast("bigint")).drop("__order")
