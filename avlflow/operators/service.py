"""Service as it was run: speeds between notable points, service delivered per line and day, and long stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlflow.functions.geo import haversine_m
from avlflow.functions.timefmt import seconds_between
from avlflow.operators.cleaning import VEHICLE_ORDER_COLUMNS
from avlflow.operators.joins import dimension_join
from avlflow.operators.trajectories import route_progress_table
from avlflow.operators.vehicles import MAX_BUS_SPEED_KMH, jump_rounds, trip_readings, with_neighbours

MAX_RUN_S = 1800

# A stop is out of the ordinary when it takes this many times the usual, and longer than units take to report.
LONG_FACTOR = 3
REPORT_S = 60


def points_in_order(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Notable points with ``place``, their number along their direction, and ``progress_m`` from its start."""
    along = route_progress_table(shapes).drop("length_m")
    order = Window.partitionBy("line_id", "direction_id").orderBy("shape_idx", "idponto")
    return points.join(along, ["line_id", "direction_id", "shape_idx"]).withColumn("place", F.row_number().over(order))


def segment_speeds(visits: DataFrame, points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Median speed per segment between neighbouring notable points and hour of day.

    A run between two reported points counts for every segment that it covers, found by the points' places
    along the route.
    """
    placed = points_in_order(points, shapes).checkpoint()
    n_points = placed.count()
    registered = placed.select(F.col("line_id").alias("idlinha"), "idponto", "direction_id", "shape_idx", "place", "progress_m")
    at = dimension_join(visits, registered, on=["idlinha", "idponto"], how="inner", small_rows=n_points)
    # A vehicle's visits on one line form a sequence of their own; the columns are named for the order of readings.
    nothing = {c: F.lit(None).cast("double") for c in VEHICLE_ORDER_COLUMNS if c not in ("idlinha", "idponto")}
    nothing |= {"idavl": F.struct("idavl", "idlinha"), "unit_time": F.col("arrival"), "server_time": F.col("departure")}
    near = with_neighbours(at.withColumns(nothing), ["arrival", "direction_id", "shape_idx", "place", "progress_m"], previous=False, following=True)
    took = seconds_between("departure", "next_arrival")
    length = F.col("next_progress_m") - F.col("progress_m")
    onward = (F.col("next_direction_id") == F.col("direction_id")) & (F.col("next_shape_idx") > F.col("shape_idx")) & took.between(1, MAX_RUN_S)
    runs = near.where(onward).select("idlinha", "direction_id", "place", "next_place", F.hour("departure").alias("hour"), (length / took * 3.6).alias("kmh"))
    covered = runs.where(F.col("kmh") <= MAX_BUS_SPEED_KMH).withColumn("place", F.explode(F.sequence("place", F.col("next_place") - 1)))
    speeds = covered.groupBy(F.col("idlinha").alias("line_id"), "direction_id", "place", "hour").agg(F.count(F.lit(1)).alias("n"), F.median("kmh").alias("median_kmh"))

    order = Window.partitionBy("line_id", "direction_id").orderBy("place")
    segments = placed.select(
        "line_id", "direction_id", "place", F.col("idponto").alias("from_point"), F.lead("idponto").over(order).alias("to_point"),
        (F.lead("progress_m").over(order) - F.col("progress_m")).alias("length_m"),
    )
    named = dimension_join(speeds, segments, on=["line_id", "direction_id", "place"], how="inner", small_rows=n_points)
    return named.select(F.col("line_id").cast("bigint").alias("line_id"), "direction_id", "from_point", "to_point", "hour", "length_m", "n", "median_kmh")


def _track_m(track: Column) -> Column:
    """Great-circle metres from reading to reading."""
    n = F.greatest(F.size(track) - 1, F.lit(0))
    steps = F.zip_with(F.slice(track, 1, n), F.slice(track, 2, n), lambda a, b: haversine_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"]))
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)


def service_delivered(clean: DataFrame) -> DataFrame:
    """Trips, vehicles, kilometres and hours per line and the day on which trips start; jumps don't count as distance."""
    kept, removed = jump_rounds(clean)
    readings = kept.withColumn("jump", F.lit(False))
    if removed is not None:
        readings = readings.unionByName(removed.drop("round").withColumn("jump", F.lit(True)))
    sound = F.when(~F.col("jump"), F.struct(*VEHICLE_ORDER_COLUMNS))
    trips = trip_readings(readings, keep=("jump",)).groupBy("idavl", "trip").agg(
        F.max("unit_time").alias("trip_end"), F.max("closes").alias("closed"), F.sort_array(F.collect_list(sound)).alias("track")
    )
    trips = trips.select("idavl", "trip.idlinha", F.col("trip.unit_time").alias("trip_start"), "trip_end", "closed", (_track_m(F.col("track")) / 1000).alias("km"))
    daily = trips.groupBy("idlinha", F.to_date("trip_start").alias("service_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if("closed").alias("n_closed"),
        F.countDistinct("idavl").alias("n_vehicles"),
        F.sum("km").alias("km"),
        (F.sum(seconds_between("trip_start", "trip_end")) / 3600).alias("hours"),
    )
    return daily.withColumn("speed_kmh", F.when(F.col("hours") > 0, F.col("km") / F.col("hours")))


def long_stops(visits: DataFrame) -> DataFrame:
    """Visits that lasted far longer than usual at the same notable point and hour of day."""
    timed = visits.withColumn("hour", F.hour("arrival"))
    usual = timed.groupBy("idponto", "hour").agg(F.median("dwell_s").alias("usual_s"), F.count(F.lit(1)).alias("n_visits"))
    long = timed.where(F.col("dwell_s") > REPORT_S).join(usual, ["idponto", "hour"])
    return long.where(F.col("dwell_s") > LONG_FACTOR * F.col("usual_s")).select("idavl", "idlinha", "idponto", "arrival", "dwell_s", "usual_s", "n_visits")
