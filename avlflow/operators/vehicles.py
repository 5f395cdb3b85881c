"""Per-vehicle sequences over clean readings: steps, runs, visits, trips and positions.

Sequences follow the vehicle order of ``cleaning.vehicle_order``.  Steps
between neighbours and runs use window functions partitioned by vehicle and
service day, with day boundaries stitched from one row per vehicle-day;
per-vehicle summaries use aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlflow.functions.geo import haversine_m
from avlflow.functions.timefmt import seconds_between
from avlflow.operators.cleaning import VEHICLE_ORDER_COLUMNS, vehicle_order
from avlflow.schemas import EVENT_TRIP_CLOSED, EVENT_TRIP_OPEN

MAX_BUS_SPEED_KMH = 120.0
SILENCE_S = 600
TRIP_GAP_S = 1800


def vehicle_day_window() -> Window:
    """Vehicle order within one vehicle and service day."""
    return Window.partitionBy("idavl", "__day").orderBy(*vehicle_order())


def with_neighbours(df: DataFrame, cols: list[str], previous: bool = True, following: bool = False) -> DataFrame:
    """Each reading with ``cols`` of the vehicle's previous and/or following reading.

    Windows are partitioned by vehicle and service day, so no task sorts
    more than one vehicle-day however long a vehicle's history is.  The
    first (last) reading of a day takes its neighbour from the vehicle's
    previous (next) day with readings, found from one pre-aggregated row per
    vehicle-day.  Days are contiguous in vehicle order because the unit
    time leads the order, so the result equals a window over the whole
    history.  Adds ``prev_<col>`` / ``next_<col>``, and the service day as ``__day``,
    by which the rows are then partitioned.
    """
    keyed = df.withColumn("__day", F.to_date("unit_time"))
    w = vehicle_day_window()
    added = {}
    if previous:
        added |= {"__opens": F.lag(F.lit(1)).over(w).isNull(), **{f"prev_{c}": F.lag(c).over(w) for c in cols}}
    if following:
        added |= {"__ends": F.lead(F.lit(1)).over(w).isNull(), **{f"next_{c}": F.lead(c).over(w) for c in cols}}
    out = keyed.withColumns(added)
    payload = F.struct(*VEHICLE_ORDER_COLUMNS, *[F.col(c).alias(f"__v_{c}") for c in cols])
    ends = keyed.groupBy("idavl", "__day").agg(F.min(payload).alias("__first"), F.max(payload).alias("__last"))
    dw = Window.partitionBy("idavl").orderBy("__day")
    bounds = ends.select("idavl", "__day", F.lag("__last").over(dw).alias("__before"), F.lead("__first").over(dw).alias("__after"))
    out = out.join(bounds, ["idavl", "__day"], "left")
    stitched = {}
    for c in cols:
        if previous:
            stitched[f"prev_{c}"] = F.when(F.col("__opens"), F.col(f"__before.__v_{c}")).otherwise(F.col(f"prev_{c}"))
        if following:
            stitched[f"next_{c}"] = F.when(F.col("__ends"), F.col(f"__after.__v_{c}")).otherwise(F.col(f"next_{c}"))
    return out.withColumns(stitched).drop("__before", "__after", "__opens", "__ends")


def with_previous(clean: DataFrame) -> DataFrame:
    """Each reading with the unit time and position of the vehicle's previous reading."""
    n = with_neighbours(clean, ["unit_time", "longitude", "latitude"])
    return n.withColumnRenamed("prev_longitude", "prev_lon").withColumnRenamed("prev_latitude", "prev_lat")


def speed_kmh(distance_m: Column, gap_s: Column) -> Column:
    return F.when(gap_s != 0, distance_m / gap_s * 3.6)


def vehicle_speeds(clean: DataFrame) -> DataFrame:
    """Great-circle distance, time gap and speed from each reading's predecessor."""
    p = with_previous(clean).where(F.col("prev_unit_time").isNotNull())
    gap = seconds_between("prev_unit_time", "unit_time")
    dist = haversine_m("prev_lat", "prev_lon", "latitude", "longitude")
    return p.select(
        "idavl", "idlinha", "unit_time", "prev_unit_time", gap.alias("gap_s"), dist.alias("distance_m")
    ).withColumn("speed_kmh", speed_kmh(F.col("distance_m"), F.col("gap_s")))


def silences(clean: DataFrame, min_gap_s: int = SILENCE_S) -> DataFrame:
    p = with_previous(clean).where(F.col("prev_unit_time").isNotNull())
    gap = seconds_between("prev_unit_time", "unit_time")
    return p.select(
        "idavl", F.col("prev_unit_time").alias("gap_start"), F.col("unit_time").alias("gap_end"), gap.alias("gap_s")
    ).where(F.col("gap_s") > min_gap_s)


def last_positions(clean: DataFrame) -> DataFrame:
    """Each vehicle's last reading in vehicle order (late uploads do not replace newer ones).

    A max over a struct that leads with the order columns: partial
    aggregation keeps one candidate per vehicle per partition before the
    shuffle, whatever the size of a vehicle's history.
    """
    last = F.max(F.struct(*[F.col(c) for c in VEHICLE_ORDER_COLUMNS])).alias("r")
    return clean.groupBy("idavl").agg(last).select(
        "idavl", "r.idlinha", "r.unit_time", "r.server_time", "r.longitude", "r.latitude", "r.evento", "r.idponto"
    )


def run_keys(df: DataFrame, starts: Column) -> DataFrame:
    """Give every reading the key of the run it belongs to: the order of that run's first reading.

    ``starts`` marks a reading that begins a run (computed with stitched
    neighbours, so it is right at day boundaries).  Keys are carried forward
    within a vehicle-day by a window over that day, and into a day from the
    last run started on an earlier day through one row per vehicle-day, so
    no window covers more than a vehicle-day and a run can still span
    midnight (or several days).  ``df`` comes from ``with_neighbours``, so its rows already lie
    together by vehicle and day.  Adds ``__run``.
    """
    order = F.struct(*[F.col(c) for c in VEHICLE_ORDER_COLUMNS])
    keyed = df.withColumn("__start_key", F.when(starts, order))
    w = vehicle_day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = keyed.withColumn("__in_day", F.last("__start_key", ignorenulls=True).over(w))
    per_day = keyed.groupBy("idavl", "__day").agg(F.max("__start_key").alias("__day_last"))
    dw = Window.partitionBy("idavl").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("idavl", "__day", F.last("__day_last", ignorenulls=True).over(dw).alias("__carry"))
    out = keyed.join(carry, ["idavl", "__day"], "left")
    return out.withColumn("__run", F.coalesce("__in_day", "__carry")).drop("__day", "__start_key", "__in_day", "__carry")


def point_visits(clean: DataFrame) -> DataFrame:
    """Maximal runs of one vehicle's readings at the same notable point and line."""
    near = with_neighbours(clean, ["idponto", "idlinha"])
    start = (
        F.col("prev_idponto").isNull()
        | (F.col("prev_idponto") != F.col("idponto"))
        | (F.col("prev_idlinha") != F.col("idlinha"))
    )
    numbered = run_keys(near, start)
    visits = numbered.where(F.col("idponto").isNotNull()).groupBy("idavl", "__run").agg(
        F.first("idlinha").alias("idlinha"),
        F.first("idponto").alias("idponto"),
        F.min("unit_time").alias("arrival"),
        F.max("unit_time").alias("departure"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return visits.select(
        "idavl", "idlinha", "idponto", "arrival", "departure", "n_readings",
        seconds_between("arrival", "departure").alias("dwell_s"),
    )


def headways(visits: DataFrame) -> DataFrame:
    w = Window.partitionBy("idlinha", "idponto").orderBy("arrival", "idavl")
    prev_arrival = F.lag("arrival").over(w)
    prev_vehicle = F.lag("idavl").over(w)
    h = visits.select("idlinha", "idponto", "idavl", "arrival", prev_vehicle.alias("prev_idavl"), prev_arrival.alias("__prev"))
    return h.where(F.col("__prev").isNotNull()).select(
        "idlinha", "idponto", "idavl", "arrival", "prev_idavl", seconds_between("__prev", "arrival").alias("headway_s")
    )


def trip_readings(clean: DataFrame, max_gap_s: int = TRIP_GAP_S, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings that belong to a trip, with the trip's first reading as ``trip`` and whether they close it as ``closes``.

    A trip is a run of open-trip readings of one line and the closed-trip reading that
    follows it in time.  Neighbours and run numbers are computed per vehicle-day with stitched
    boundaries, so a trip may run past midnight while no task sorts more
    than a vehicle-day.
    """
    seq = clean.where(F.col("evento").isin(EVENT_TRIP_OPEN, EVENT_TRIP_CLOSED))
    near = with_neighbours(seq, ["evento", "idlinha", "unit_time"])
    continues = (
        (F.col("prev_evento") == EVENT_TRIP_OPEN)
        & (F.col("prev_idlinha") == F.col("idlinha"))
        & (seconds_between("prev_unit_time", "unit_time") <= max_gap_s)
    )
    near = near.withColumn("__continues", F.coalesce(continues, F.lit(False)))
    is_open = F.col("evento") == EVENT_TRIP_OPEN
    numbered = run_keys(near, is_open & ~F.col("__continues")).where(is_open | F.col("__continues"))
    return numbered.select("idavl", *VEHICLE_ORDER_COLUMNS, *keep, F.col("__run").alias("trip"), (~is_open).alias("closes"))


def trips(clean: DataFrame, max_gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Each trip with its first and last reading's time, its number of readings, and whether it was closed."""
    return (
        trip_readings(clean, max_gap_s)
        .groupBy("idavl", "trip")
        .agg(F.max("unit_time").alias("trip_end"), F.count(F.lit(1)).alias("n_readings"), F.max("closes").alias("closed"))
        .select("idavl", "trip.idlinha", F.col("trip.unit_time").alias("trip_start"), "trip_end", "n_readings", "closed")
    )


def jump_cleaning(clean: DataFrame, limit_kmh: float = MAX_BUS_SPEED_KMH) -> DataFrame:
    """The isolated jumps among readings, with the round that removed each."""
    _, removed = jump_rounds(clean, limit_kmh)
    if removed is None:
        return clean.sparkSession.createDataFrame([], "idavl int, idlinha int, unit_time timestamp_ntz, longitude double, latitude double, round int")
    return removed.select("idavl", "idlinha", "unit_time", "longitude", "latitude", "round")


def jump_rounds(clean: DataFrame, limit_kmh: float = MAX_BUS_SPEED_KMH) -> tuple[DataFrame, DataFrame | None]:
    """Split readings from isolated jumps: readings too fast both from their predecessor and to their successor.

    Rounds repeat on the remaining readings until a round removes nothing;
    after the first round only vehicles that lost a reading are examined
    again.  Each round's survivors are checkpointed, which keeps the lineage
    one round long.  Returns the readings that stay, and the removed ones with the round that removed
    them (None if there are none).
    """
    base = clean.select("idavl", "idlinha", "unit_time", "longitude", "latitude", *[c for c in VEHICLE_ORDER_COLUMNS if c not in ("idlinha", "unit_time", "longitude", "latitude")])
    # The id is fixed by the checkpoint, so later rounds can refer to rows by it.
    kept = base.withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    removed_all = None
    candidates = kept
    for rnd in count(1):
        def too_fast(t0, lat0, lon0, t1, lat1, lon1):
            gap = seconds_between(t0, t1)
            dist = haversine_m(lat0, lon0, lat1, lon1)
            moved = (lat0 != lat1) | (lon0 != lon1)
            return F.when(gap == 0, moved).otherwise(dist / gap * 3.6 > limit_kmh)

        near = with_neighbours(candidates, ["unit_time", "latitude", "longitude"], previous=True, following=True)
        flagged = near.select(
            *candidates.columns,
            too_fast(F.col("prev_unit_time"), F.col("prev_latitude"), F.col("prev_longitude"), F.col("unit_time"), F.col("latitude"), F.col("longitude")).alias("__in"),
            too_fast(F.col("unit_time"), F.col("latitude"), F.col("longitude"), F.col("next_unit_time"), F.col("next_latitude"), F.col("next_longitude")).alias("__out"),
        )
        removed = flagged.where(F.coalesce(F.col("__in") & F.col("__out"), F.lit(False))).drop("__in", "__out").checkpoint()
        if removed.limit(1).count() == 0:
            break
        tagged = removed.drop("__id").withColumn("round", F.lit(rnd))
        removed_all = tagged if removed_all is None else removed_all.unionByName(tagged)
        kept = kept.join(removed.select("__id"), on="__id", how="left_anti").checkpoint()
        touched = removed.select("idavl").distinct()
        candidates = kept.join(touched, "idavl", "left_semi")
    return kept.drop("__id"), removed_all
