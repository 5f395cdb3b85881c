"""Route shape analytics: audits, extents, lengths and transfer clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avlflow.functions.geo import haversine_m, planar_distance
from avlflow.operators.graph import connected_components
from avlflow.sources import tables

# Terminals of two lines closer than this (degrees, inclusive) allow a transfer.
TRANSFER_RADIUS_DEG = 0.003


def _with_previous(shapes: DataFrame) -> DataFrame:
    w = Window.partitionBy("line_id", "direction_id").orderBy("shape_idx")
    return shapes.select(
        "*",
        F.lag("shape_pt_lat").over(w).alias("prev_lat"),
        F.lag("shape_pt_lon").over(w).alias("prev_lon"),
    )


def shape_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per line: vertices, directions, route ids, repeated vertices, largest step, complete distances."""
    s = _with_previous(tables.load(spark, root, tables.SHAPES))
    step = planar_distance("prev_lat", "prev_lon", "shape_pt_lat", "shape_pt_lon")
    repeated = (F.col("shape_pt_lat") == F.col("prev_lat")) & (F.col("shape_pt_lon") == F.col("prev_lon"))
    return s.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.countDistinct("direction_id").alias("n_directions"),
        F.countDistinct("route_id").alias("n_route_ids"),
        F.count(F.when(repeated, 1)).alias("n_repeated"),
        F.max(step).alias("max_step_deg"),
        (F.count(F.lit(1)) == F.count("shape_dist_traveled")).alias("all_dist"),
    )


_PREV_SQL = """
(SELECT *, lag(shape_pt_lat) OVER w AS prev_lat, lag(shape_pt_lon) OVER w AS prev_lon
 FROM route_shapes WINDOW w AS (PARTITION BY line_id, direction_id ORDER BY shape_idx))"""

SHAPE_AUDIT_SQL = f"""
SELECT line_id, count(*) AS n_vertices, count(DISTINCT direction_id) AS n_directions,
       count(DISTINCT route_id) AS n_route_ids,
       count(*) FILTER (WHERE shape_pt_lat = prev_lat AND shape_pt_lon = prev_lon) AS n_repeated,
       max(sqrt((shape_pt_lat - prev_lat) * (shape_pt_lat - prev_lat) + (shape_pt_lon - prev_lon) * (shape_pt_lon - prev_lon))) AS max_step_deg,
       count(*) = count(shape_dist_traveled) AS all_dist
FROM {_PREV_SQL} GROUP BY line_id"""


def shape_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    s = tables.load(spark, root, tables.SHAPES)
    return s.groupBy("line_id").agg(
        F.min("shape_pt_lat").alias("min_lat"),
        F.max("shape_pt_lat").alias("max_lat"),
        F.min("shape_pt_lon").alias("min_lon"),
        F.max("shape_pt_lon").alias("max_lon"),
        F.count(F.lit(1)).alias("n_vertices"),
    )


SHAPE_BOUNDING_BOXES_SQL = """
SELECT line_id, min(shape_pt_lat) AS min_lat, max(shape_pt_lat) AS max_lat,
       min(shape_pt_lon) AS min_lon, max(shape_pt_lon) AS max_lon, count(*) AS n_vertices
FROM route_shapes GROUP BY line_id"""


def shape_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of each line and direction: planar degrees and great-circle metres along the shape."""
    s = _with_previous(tables.load(spark, root, tables.SHAPES))
    return s.groupBy("line_id", "direction_id").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.coalesce(F.sum(planar_distance("prev_lat", "prev_lon", "shape_pt_lat", "shape_pt_lon")), F.lit(0.0)).alias("length_deg"),
        F.coalesce(F.sum(haversine_m("prev_lat", "prev_lon", "shape_pt_lat", "shape_pt_lon")), F.lit(0.0)).alias("length_m"),
    )


SHAPE_LENGTHS_SQL = f"""
SELECT line_id, direction_id, count(*) AS n_vertices,
  coalesce(sum(sqrt((shape_pt_lat - prev_lat) * (shape_pt_lat - prev_lat) + (shape_pt_lon - prev_lon) * (shape_pt_lon - prev_lon))), 0.0) AS length_deg,
  coalesce(sum(2 * 6371000.0 * asin(sqrt(pow(sin((radians(shape_pt_lat) - radians(prev_lat)) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(shape_pt_lat)) * pow(sin((radians(shape_pt_lon) - radians(prev_lon)) / 2), 2)))), 0.0) AS length_m
FROM {_PREV_SQL} GROUP BY line_id, direction_id"""


def route_terminals(shapes: DataFrame) -> DataFrame:
    """The first and last vertex of each line and direction."""
    ends = shapes.groupBy("line_id", "direction_id").agg(F.min("shape_idx").alias("lo"), F.max("shape_idx").alias("hi"))
    return shapes.join(ends, ["line_id", "direction_id"]).where(
        (F.col("shape_idx") == F.col("lo")) | (F.col("shape_idx") == F.col("hi"))
    ).select("line_id", F.col("shape_pt_lat").alias("lat"), F.col("shape_pt_lon").alias("lon"))


def terminal_links(terminals: DataFrame, radius: float = TRANSFER_RADIUS_DEG) -> DataFrame:
    """Pairs of different lines with terminals within ``radius`` degrees.

    A grid of a little over ``radius`` turns the distance test into an
    equi-join on cells: each terminal probes its own and the eight
    neighbouring cells, so no pair of terminals is ever compared blindly.
    """
    cell = radius * 1.01

    def cells(df):
        return df.select("*", F.floor(F.col("lat") / cell).alias("cx"), F.floor(F.col("lon") / cell).alias("cy"))

    a = cells(terminals).select(
        F.col("line_id").alias("src"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.explode(F.array(*[F.struct((F.col("cx") + dx).alias("cx"), (F.col("cy") + dy).alias("cy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])).alias("c"),
    ).select("src", "a_lat", "a_lon", "c.cx", "c.cy")
    b = cells(terminals).select(F.col("line_id").alias("dst"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "cx", "cy")
    pairs = a.join(b, ["cx", "cy"]).where(
        (F.col("src") != F.col("dst")) & (planar_distance("a_lat", "a_lon", "b_lat", "b_lon") <= radius)
    )
    return pairs.select("src", "dst").distinct()


def line_transfer_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of lines whose route terminals lie close together, joined transitively."""
    shapes = tables.load(spark, root, tables.SHAPES)
    lines = shapes.select(F.col("line_id").alias("id")).distinct()
    links = terminal_links(route_terminals(shapes))
    comp = connected_components(lines, links)
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return comp.select(F.col("id").alias("line_id"), F.col("component").cast("int"), size.alias("size"))


LINE_TRANSFER_COMPONENTS_SQL = """
WITH RECURSIVE t AS (
  SELECT s.line_id, s.shape_pt_lat AS lat, s.shape_pt_lon AS lon FROM route_shapes s
  JOIN (SELECT line_id, direction_id, min(shape_idx) AS lo, max(shape_idx) AS hi FROM route_shapes GROUP BY ALL) e
    ON e.line_id = s.line_id AND e.direction_id = s.direction_id AND s.shape_idx IN (e.lo, e.hi)),
links AS (SELECT DISTINCT a.line_id AS src, b.line_id AS dst FROM t a JOIN t b
          ON a.line_id <> b.line_id AND sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.003),
reach(a, b) AS (SELECT DISTINCT line_id, line_id FROM route_shapes
                UNION SELECT r.a, l.dst FROM reach r JOIN links l ON l.src = r.b),
comp AS (SELECT a AS line_id, CAST(min(b) AS INTEGER) AS component FROM reach GROUP BY a)
SELECT line_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
