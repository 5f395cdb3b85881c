"""Vehicle and time analytics over the clean readings of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from avlflow.functions.timefmt import hour_of
from avlflow.operators import vehicles
from avlflow.plans.feed import clean_feed
from avlflow.plans.sqlparts import CLEAN_FEED
from avlflow.schemas import CLEAN_READING, EVENT_TRIP_CLOSED
from avlflow.session import run_folder
from avlflow.sources.files import write_partitioned

GRID_DEG = 0.01

_VORDER = "unit_time, server_time NULLS FIRST, idlinha, longitude, latitude, evento NULLS FIRST, idponto NULLS FIRST"
_HAV = """2 * 6371000.0 * asin(sqrt(pow(sin((radians(latitude) - radians(prev_lat)) / 2), 2)
      + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(prev_lon)) / 2), 2)))"""
_PREV = f"""
(SELECT *, lag(unit_time) OVER w AS prev_unit_time, lag(longitude) OVER w AS prev_lon, lag(latitude) OVER w AS prev_lat
 FROM {CLEAN_FEED} WINDOW w AS (PARTITION BY idavl ORDER BY {_VORDER}))"""
_SPEEDS = f"""
(SELECT idavl, idlinha, unit_time, prev_unit_time, date_diff('second', prev_unit_time, unit_time) AS gap_s,
        {_HAV} AS distance_m
 FROM {_PREV} WHERE prev_unit_time IS NOT NULL)"""


def vehicle_speeds(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.vehicle_speeds(clean_feed(spark, root))


VEHICLE_SPEEDS_SQL = f"""
SELECT *, CASE WHEN gap_s <> 0 THEN distance_m / gap_s * 3.6 END AS speed_kmh FROM {_SPEEDS}"""


def gps_jump_readings(spark: SparkSession, root: str, limit_kmh: float = vehicles.MAX_BUS_SPEED_KMH) -> DataFrame:
    s = vehicles.vehicle_speeds(clean_feed(spark, root))
    return s.where(F.col("speed_kmh") > limit_kmh).select("idavl", "idlinha", "unit_time", "prev_unit_time", "distance_m", "speed_kmh")


GPS_JUMP_READINGS_SQL = f"""
SELECT idavl, idlinha, unit_time, prev_unit_time, distance_m, distance_m / gap_s * 3.6 AS speed_kmh
FROM {_SPEEDS} WHERE gap_s <> 0 AND distance_m / gap_s * 3.6 > 120"""


def vehicle_silences(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.silences(clean_feed(spark, root))


VEHICLE_SILENCES_SQL = f"""
SELECT idavl, prev_unit_time AS gap_start, unit_time AS gap_end, date_diff('second', prev_unit_time, unit_time) AS gap_s
FROM {_PREV} WHERE prev_unit_time IS NOT NULL AND date_diff('second', prev_unit_time, unit_time) > 600"""


def last_position_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.last_positions(clean_feed(spark, root))


LAST_POSITION_PER_VEHICLE_SQL = f"""
SELECT idavl, idlinha, unit_time, server_time, longitude, latitude, evento, idponto FROM (
  SELECT *, row_number() OVER (PARTITION BY idavl ORDER BY unit_time DESC, server_time DESC NULLS LAST, idlinha DESC,
         longitude DESC, latitude DESC, evento DESC NULLS LAST, idponto DESC NULLS LAST) AS rn
  FROM {CLEAN_FEED}) WHERE rn = 1"""


def vehicle_day_summary(spark: SparkSession, root: str) -> DataFrame:
    c = clean_feed(spark, root)
    return c.groupBy("idavl", F.to_date("unit_time").alias("service_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("unit_time").alias("first_time"),
        F.max("unit_time").alias("last_time"),
        F.countDistinct("idlinha").alias("n_lines"),
        F.count(F.when(F.col("evento") == EVENT_TRIP_CLOSED, 1)).alias("n_closed"),
    )


VEHICLE_DAY_SUMMARY_SQL = f"""
SELECT idavl, CAST(unit_time AS DATE) AS service_date, count(*) AS n, min(unit_time) AS first_time, max(unit_time) AS last_time,
       count(DISTINCT idlinha) AS n_lines, count(*) FILTER (WHERE evento = 64) AS n_closed
FROM {CLEAN_FEED} GROUP BY ALL"""


def vehicles_on_several_lines(spark: SparkSession, root: str) -> DataFrame:
    c = clean_feed(spark, root)
    g = c.groupBy("idavl", F.to_date("unit_time").alias("service_date")).agg(F.array_sort(F.collect_set("idlinha")).alias("lines"))
    return g.select("idavl", "service_date", "lines", F.size("lines").cast("bigint").alias("n_lines")).where(F.col("n_lines") >= 2)


VEHICLES_ON_SEVERAL_LINES_SQL = f"""
SELECT idavl, CAST(unit_time AS DATE) AS service_date, list_sort(list(DISTINCT idlinha)) AS lines, count(DISTINCT idlinha) AS n_lines
FROM {CLEAN_FEED} GROUP BY ALL HAVING count(DISTINCT idlinha) >= 2"""


def readings_per_line_hour(spark: SparkSession, root: str) -> DataFrame:
    c = clean_feed(spark, root)
    return c.groupBy("idlinha", hour_of("unit_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("idavl").alias("n_vehicles")
    )


READINGS_PER_LINE_HOUR_SQL = f"""
SELECT idlinha, date_trunc('hour', unit_time) AS hour, count(*) AS n, count(DISTINCT idavl) AS n_vehicles
FROM {CLEAN_FEED} GROUP BY ALL"""


def grid_density_hourly(spark: SparkSession, root: str, cell_deg: float = GRID_DEG) -> DataFrame:
    c = clean_feed(spark, root)
    return c.groupBy(
        hour_of("unit_time").alias("hour"),
        F.floor(F.col("latitude") / cell_deg).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / cell_deg).cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("idavl").alias("n_vehicles"))


GRID_DENSITY_HOURLY_SQL = f"""
SELECT date_trunc('hour', unit_time) AS hour, CAST(floor(latitude / 0.01) AS INTEGER) AS cell_lat,
       CAST(floor(longitude / 0.01) AS INTEGER) AS cell_lon, count(*) AS n, count(DISTINCT idavl) AS n_vehicles
FROM {CLEAN_FEED} GROUP BY ALL"""


def top_lines_by_readings(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    c = clean_feed(spark, root)
    per = c.groupBy("idlinha").agg(F.count(F.lit(1)).alias("n"))
    best = per.orderBy(F.col("n").desc(), F.col("idlinha").asc()).limit(top)
    w = Window.orderBy(F.col("n").desc(), F.col("idlinha").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "idlinha", "n")


TOP_LINES_BY_READINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, idlinha) AS INTEGER) AS rank, idlinha, n
FROM (SELECT idlinha, count(*) AS n FROM {CLEAN_FEED} GROUP BY idlinha) ORDER BY n DESC, idlinha LIMIT 10"""


def notable_point_visits(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.point_visits(clean_feed(spark, root))


_VISITS = f"""
(SELECT idavl, any_value(idlinha) AS idlinha, any_value(idponto) AS idponto, min(unit_time) AS arrival, max(unit_time) AS departure,
        count(*) AS n_readings, date_diff('second', min(unit_time), max(unit_time)) AS dwell_s
 FROM (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY idavl ORDER BY {_VORDER} ROWS UNBOUNDED PRECEDING) AS run
       FROM (SELECT *, (lag(idponto) OVER w IS NULL OR lag(idponto) OVER w <> idponto OR lag(idlinha) OVER w <> idlinha) AS st
             FROM {CLEAN_FEED} WINDOW w AS (PARTITION BY idavl ORDER BY {_VORDER})))
 WHERE idponto IS NOT NULL GROUP BY idavl, run)"""

NOTABLE_POINT_VISITS_SQL = f"SELECT idavl, idlinha, idponto, arrival, departure, n_readings, dwell_s FROM {_VISITS}"


def headways_at_points(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.headways(vehicles.point_visits(clean_feed(spark, root)))


HEADWAYS_AT_POINTS_SQL = f"""
SELECT idlinha, idponto, idavl, arrival, prev_idavl, date_diff('second', prev_arrival, arrival) AS headway_s FROM (
  SELECT *, lag(idavl) OVER w AS prev_idavl, lag(arrival) OVER w AS prev_arrival
  FROM {_VISITS} WINDOW w AS (PARTITION BY idlinha, idponto ORDER BY arrival, idavl))
WHERE prev_arrival IS NOT NULL"""


def notable_point_locations(spark: SparkSession, root: str) -> DataFrame:
    """Where each notable point lies: exact medians of the positions reported there."""
    c = clean_feed(spark, root).where(F.col("idponto").isNotNull())
    return c.groupBy("idponto").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("idlinha").alias("n_lines"),
        F.median("latitude").alias("median_lat"),
        F.median("longitude").alias("median_lon"),
    )


NOTABLE_POINT_LOCATIONS_SQL = f"""
SELECT idponto, count(*) AS n, count(DISTINCT idlinha) AS n_lines, median(latitude) AS median_lat, median(longitude) AS median_lon
FROM {CLEAN_FEED} WHERE idponto IS NOT NULL GROUP BY idponto"""


def vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.trips(clean_feed(spark, root))


VEHICLE_TRIPS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER w AS rn,
                  coalesce(lag(evento) OVER w = 0 AND lag(idlinha) OVER w = idlinha
                           AND date_diff('second', lag(unit_time) OVER w, unit_time) <= 1800, false) AS follows
           FROM {CLEAN_FEED} WHERE evento IN (0, 64)
           WINDOW w AS (PARTITION BY idavl ORDER BY {_VORDER})),
g AS (SELECT *, sum(CASE WHEN evento = 0 AND NOT follows THEN 1 ELSE 0 END) OVER (PARTITION BY idavl ORDER BY rn ROWS UNBOUNDED PRECEDING) AS trip FROM s)
SELECT idavl, any_value(idlinha) AS idlinha, min(unit_time) AS trip_start, max(unit_time) AS trip_end, count(*) AS n_readings,
       bool_or(evento = 64) AS closed
FROM g WHERE evento = 0 OR follows GROUP BY idavl, trip"""


def iterative_jump_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return vehicles.jump_cleaning(clean_feed(spark, root))


def archive_readings_by_line_day(spark: SparkSession, root: str) -> DataFrame:
    """Write clean readings partitioned by line and service day, then read the archive back.

    Only the partitions being written are replaced (dynamic partition
    overwrite), so a rerun leaves other days untouched and the row set the same.
    """
    out = run_folder(spark, "archive")
    rows = clean_feed(spark, root).withColumn("service_date", F.to_date("unit_time"))
    write_archive(rows, out)
    return read_archive(spark, out)


def write_archive(rows: DataFrame, path: str) -> None:
    """Replace the (line, day) partitions present in ``rows``, leaving all others untouched."""
    write_partitioned(rows, path, ["idlinha", "service_date"], dynamic=True)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(CLEAN_READING.fields + [T.StructField("service_date", T.DateType())])
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


ARCHIVE_READINGS_BY_LINE_DAY_SQL = f"SELECT *, CAST(unit_time AS DATE) AS service_date FROM {CLEAN_FEED}"
