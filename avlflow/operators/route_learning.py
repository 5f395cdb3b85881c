"""Route lines learned from the tracks of past trips.

No single trip is a good route: positions are noisy, some stray far off, and a trip may be cut short or hold
two.  So for every line some of its trips are tried as a draft, and every trip votes for the drafts
along which it runs.  The draft with the most votes becomes one direction, and the best one for the trips
left over the other.  Each vertex of a draft then moves to the median of the readings next to it.

Only the number of drafts per line is fixed; votes and medians take in all trips, and both are
aggregations, so a busy line is spread over its days and combined before any exchange.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from avlflow.operators.alignment import beside_routes, distances, forward_cost, forward_path, points_of, trip_tracks

# Closed trips that a line needs for its route to be learned.
MIN_TRIPS = 5

# Trips of a line tried as drafts of its route.
DRAFTS = 16

# Distance between vertices, and the mean distance at which a trip still runs along a draft, in degrees.
SPACING_DEG = 0.001
FIT_DEG = 0.005

# A trip votes only for drafts of which it covers this share, so one that runs there and back doesn't pass for a direction.
COVERAGE = 0.6

# Readings farther from the route than this are strays.
STRAY_DEG = 0.003

# Rank accuracy of the mergeable medians.
ACCURACY = 1000


def track_length(track: Column) -> Column:
    """Planar length of a track in degrees, from reading to reading."""

    def step(a: Column, b: Column) -> Column:
        lat, lon = a["latitude"] - b["latitude"], a["longitude"] - b["longitude"]
        return F.sqrt(lat * lat + lon * lon)

    n = F.size(track) - 1
    return F.aggregate(F.zip_with(F.slice(track, 1, n), F.slice(track, 2, n), step), F.lit(0.0), lambda total, x: total + x)


def without_spikes(points: np.ndarray) -> np.ndarray:
    """Drop points that lie far from both neighbours while these lie close together."""
    if len(points) < 3:
        return points
    before, after = np.hypot(*(points[1:-1] - points[:-2]).T), np.hypot(*(points[2:] - points[1:-1]).T)
    across = np.hypot(*(points[2:] - points[:-2]).T)
    spike = np.minimum(before, after) > 2 * across + SPACING_DEG
    return points[np.concatenate([[True], ~spike, [True]])]


def evenly_spaced(points: np.ndarray, spacing: float = SPACING_DEG) -> np.ndarray:
    """Points at equal distances of at most ``spacing`` along a line; the result is never longer."""
    along = np.concatenate([[0.0], np.cumsum(np.hypot(*np.diff(points, axis=0).T))])
    places = np.linspace(0, along[-1], int(np.ceil(along[-1] / spacing)) + 1)
    return np.column_stack([np.interp(places, along, points[:, i]) for i in (0, 1)])


def _draft(batches):
    for batch in batches:
        trips = pa.Table.from_batches([batch])
        lines = [evenly_spaced(without_spikes(p)) for p in points_of(trips)]
        lats, lons = (pa.array([line[:, i] for line in lines], pa.list_(pa.float64())) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([batch["idlinha"], batch["trip"], lats, lons], ["idlinha", "draft", "lats", "lons"])


def _lines(routes: pa.Table) -> list[np.ndarray]:
    return [np.column_stack([a.values.to_numpy(), b.values.to_numpy()]) for a, b in zip(routes["lats"].combine_chunks(), routes["lons"].combine_chunks())]


def _vote(trips: pa.Table, drafts: pa.Table) -> pa.Table:
    names, lines = drafts["draft"].to_pylist(), _lines(drafts)
    rows = []
    for trip, points in zip(trips["trip"].to_pylist(), points_of(trips)):
        for name, line in zip(names, lines):
            cost = forward_cost(points, line)[0] / len(points)
            if cost <= FIT_DEG:
                path = forward_path(distances(points, line))
                if path[-1] - path[0] + 1 >= COVERAGE * len(line):
                    rows.append((trip, name, len(points), cost))
    columns = zip(("trip", "draft", "readings", "away"), zip(*rows) if rows else [()] * 4)
    return pa.table({"idlinha": [drafts["idlinha"][0].as_py()] * len(rows)} | {name: list(values) for name, values in columns})


def _best(votes: DataFrame) -> DataFrame:
    """Each line's draft with the most readings of trips in its favour; the closer they run, the more they count."""
    weight = F.sum(F.col("readings") * (FIT_DEG - F.col("away")))
    return votes.groupBy("idlinha", "draft").agg(weight.alias("n")).groupBy("idlinha").agg(F.max_by("draft", F.struct("n", "draft")).alias("draft"))


def _near_vertices(trips: pa.Table, routes: pa.Table) -> pa.Table:
    directions, lines = routes["direction_id"].to_numpy(), _lines(routes)
    found = []
    for points in points_of(trips):
        costs = [forward_cost(points, line)[0] for line in lines]
        best = int(np.argmin(costs))
        if costs[best] <= FIT_DEG * len(points):
            away = distances(points, lines[best])
            vertex = forward_path(away)
            near = away[np.arange(len(points)), vertex] <= STRAY_DEG
            found.append((np.full(near.sum(), directions[best]), vertex[near], points[near]))
    direction, vertex, points = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0), np.empty(0), np.empty((0, 2)))
    columns = {"direction_id": direction.astype(np.int32), "vertex": vertex.astype(np.int32), "latitude": points[:, 0], "longitude": points[:, 1]}
    return pa.table({"idlinha": pa.array(np.full(len(vertex), routes["idlinha"][0].as_py(), np.int32))} | {k: pa.array(np.ascontiguousarray(v)) for k, v in columns.items()})


def _smoothed(points: np.ndarray) -> np.ndarray:
    """The running mean of three neighbours; both ends stay."""
    if len(points) < 3:
        return points
    return np.vstack([points[:1], (points[:-2] + points[1:-1] + points[2:]) / 3, points[-1:]])


def _finish(line: pa.Table) -> pa.Table:
    """Turn a line's drafts and medians into numbered vertices; no direction is longer than the longest trip."""
    line = line.sort_by([("direction_id", "ascending"), ("vertex", "ascending")])
    direction = line["direction_id"].to_numpy()
    points = np.column_stack([line["lat"].to_numpy(), line["lon"].to_numpy()])
    longest = line["longest"][0].as_py()
    parts = []
    for d in np.unique(direction):
        route = evenly_spaced(_smoothed(points[direction == d]))
        along = np.concatenate([[0.0], np.cumsum(np.hypot(*np.diff(route, axis=0).T))])
        route = route[along < longest * (1 - 1e-9)] if along[-1] > 0 else route
        parts.append((np.full(len(route), d), route))
    direction, points = np.concatenate([d for d, _ in parts]), np.vstack([r for _, r in parts])
    return pa.table({
        "line_id": pa.array(np.full(len(points), line["idlinha"][0].as_py(), np.int32)),
        "direction_id": pa.array(direction.astype(np.int32)),
        "shape_idx": pa.array(np.arange(1, len(points) + 1)),
        "shape_pt_lat": pa.array(np.ascontiguousarray(points[:, 0])),
        "shape_pt_lon": pa.array(np.ascontiguousarray(points[:, 1])),
    })


def learn_routes(clean: DataFrame, min_trips: int = MIN_TRIPS, drafts: int = DRAFTS) -> DataFrame:
    """Vertices of each line's route in both directions, learned from its closed trips.

    Returns ``line_id, direction_id, shape_idx, shape_pt_lat, shape_pt_lon``.  Lines with fewer than
    ``min_trips`` closed trips are left out, and a line that only ever runs one way, or in a loop, has one direction.
    """
    places = F.transform("track", lambda r: F.struct(r["latitude"].alias("latitude"), r["longitude"].alias("longitude")))
    closed = trip_tracks(clean).where("closed").select("idavl", "idlinha", "trip_start", places.alias("track"))
    # The checkpoint fixes the trips' numbers.
    tracks = closed.select("*", track_length(F.col("track")).alias("length"), F.monotonically_increasing_id().alias("trip")).checkpoint()
    lines = tracks.groupBy("idlinha").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).where((F.col("n") >= min_trips) & (F.col("longest") > 0))
    # A random choice in which a trip's chance grows with its readings, since many trips are cut short.
    chance = (F.pmod(F.xxhash64("trip"), F.lit(1 << 30)) + 1) / F.lit(float(1 << 30))
    order = Window.partitionBy("idlinha").orderBy(-F.log(chance) / F.size("track"), "trip")
    tried = tracks.join(lines.select("idlinha"), "idlinha").withColumn("place", F.row_number().over(order))
    tried = tried.where(F.col("place") <= drafts).select("idlinha", "trip", "track")
    routes = tried.mapInArrow(_draft, "idlinha int, draft long, lats array<double>, lons array<double>").checkpoint()

    votes = beside_routes(tracks, routes, _vote, "idlinha int, trip long, draft long, readings long, away double").checkpoint()
    first = _best(votes)
    rest = votes.join(votes.join(first, ["idlinha", "draft"]).select("idlinha", "trip"), ["idlinha", "trip"], "left_anti")
    directions = first.withColumn("direction_id", F.lit(0)).unionByName(_best(rest).withColumn("direction_id", F.lit(1)))
    routes = routes.join(directions, ["idlinha", "draft"]).drop("draft").checkpoint()

    near = beside_routes(tracks, routes, _near_vertices, "idlinha int, direction_id int, vertex int, latitude double, longitude double")
    middle = near.groupBy("idlinha", "direction_id", "vertex").agg(*[F.percentile_approx(c, 0.5, ACCURACY).alias(f"median_{c}") for c in ("latitude", "longitude")])
    vertices = routes.select("idlinha", "direction_id", F.posexplode(F.arrays_zip("lats", "lons")).alias("vertex", "at"))
    moved = vertices.join(middle, ["idlinha", "direction_id", "vertex"], "left").join(lines.select("idlinha", "longest"), "idlinha")
    moved = moved.select("idlinha", "direction_id", "vertex", "longest", F.coalesce("median_latitude", "at.lats").alias("lat"), F.coalesce("median_longitude", "at.lons").alias("lon"))
    return moved.groupBy("idlinha").applyInArrow(_finish, "line_id int, direction_id int, shape_idx long, shape_pt_lat double, shape_pt_lon double")
