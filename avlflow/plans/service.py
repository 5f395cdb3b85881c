"""Service as it was run, from the feed: segment speeds, daily service and long stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from avlflow.operators import service
from avlflow.plans.feed import clean_feed
from avlflow.plans.vehicles import _VISITS, notable_point_visits
from avlflow.sources import tables


def segment_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Median running speed per segment between neighbouring notable points and hour, for planning timetables."""
    points, shapes = (tables.load(spark, root, name, spread=False) for name in (tables.POINTS, tables.SHAPES))
    return service.segment_speeds(notable_point_visits(spark, root), points, shapes)


SEGMENT_SPEED_PROFILE_SQL = f"""
WITH steps AS (
  SELECT line_id, direction_id, shape_idx, coalesce(2 * 6371000.0 * asin(sqrt(pow(sin(radians(shape_pt_lat - lag(shape_pt_lat) OVER w) / 2), 2)
         + cos(radians(lag(shape_pt_lat) OVER w)) * cos(radians(shape_pt_lat)) * pow(sin(radians(shape_pt_lon - lag(shape_pt_lon) OVER w) / 2), 2))), 0) AS step
  FROM route_shapes WINDOW w AS (PARTITION BY line_id, direction_id ORDER BY shape_idx)),
along AS (SELECT *, sum(step) OVER (PARTITION BY line_id, direction_id ORDER BY shape_idx ROWS UNBOUNDED PRECEDING) AS m FROM steps),
points AS (SELECT p.*, m FROM notable_points p JOIN along USING (line_id, direction_id, shape_idx)),
segments AS (
  SELECT line_id, direction_id, idponto AS from_point, lead(idponto) OVER w AS to_point, m AS start_m, lead(m) OVER w AS end_m,
         shape_idx AS from_idx, lead(shape_idx) OVER w AS to_idx, row_number() OVER w AS place
  FROM points WINDOW w AS (PARTITION BY line_id, direction_id ORDER BY shape_idx, idponto)),
visits AS (SELECT v.*, s.direction_id, s.place, s.from_idx AS idx, s.start_m AS m FROM {_VISITS} v JOIN segments s ON s.from_point = v.idponto AND s.line_id = v.idlinha),
runs AS (
  SELECT idlinha, direction_id, place, departure, lead(direction_id) OVER w AS d2, lead(place) OVER w AS place2, lead(idx) OVER w > idx AS onward,
         lead(m) OVER w - m AS length, date_diff('second', departure, lead(arrival) OVER w) AS s
  FROM visits WINDOW w AS (PARTITION BY idavl, idlinha ORDER BY arrival, departure, idponto)),
samples AS (SELECT *, length / s * 3.6 AS kmh FROM runs WHERE d2 = direction_id AND onward AND s BETWEEN 1 AND 1800)
SELECT g.line_id, g.direction_id, from_point, to_point, CAST(hour(departure) AS INTEGER) AS hour, any_value(end_m - start_m) AS length_m, count(*) AS n, median(kmh) AS median_kmh
FROM samples r JOIN segments g ON g.line_id = r.idlinha AND g.direction_id = r.direction_id AND g.place >= r.place AND g.place < r.place2
WHERE kmh <= 120 GROUP BY 1, 2, 3, 4, 5"""


def service_delivered_daily(spark: SparkSession, root: str) -> DataFrame:
    """Trips, vehicles, kilometres, hours and commercial speed per line and service day."""
    return service.service_delivered(clean_feed(spark, root))


def stop_dwell_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Stops at notable points that lasted far longer than usual there at that hour."""
    return service.long_stops(notable_point_visits(spark, root))


STOP_DWELL_OUTLIERS_SQL = f"""
SELECT v.idavl, v.idlinha, v.idponto, v.arrival, v.dwell_s, u.usual_s, u.n_visits
FROM {_VISITS} v JOIN (SELECT idponto, hour(arrival) AS h, median(dwell_s) AS usual_s, count(*) AS n_visits FROM {_VISITS} GROUP BY 1, 2) u
  ON u.idponto = v.idponto AND u.h = hour(v.arrival)
WHERE v.dwell_s > 60 AND v.dwell_s > 3 * u.usual_s"""
