"""Aligning trips with routes, finding flipped directions and learning routes, against plain versions."""

import datetime as dt
import itertools
import math

import duckdb
import numpy as np
import pytest

from avlflow.operators import route_learning
from avlflow.plans import trajectories
from avlflow.plans.vehicles import _VORDER
from avlflow.plans.sqlparts import CLEAN_FEED
from tests.sqlcheck import data_root

CLEAN_SCHEMA = (
    "idavl int, idlinha int, unit_time timestamp_ntz, server_time timestamp_ntz, longitude double, "
    "latitude double, evento int, idponto int, copies long"
)


def plain_flips(root):
    """Every reading of every trip against every vertex, one by one."""
    db = duckdb.connect()
    for name in ("gps_feed", "route_shapes"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    readings = db.sql(f"SELECT idavl, idlinha, unit_time, longitude, latitude, evento FROM {CLEAN_FEED} WHERE evento IN (0, 64) ORDER BY idavl, {_VORDER}").fetchall()
    shapes = {}
    for line, direction, index, lat, lon in db.sql("SELECT line_id, direction_id, shape_idx, shape_pt_lat, shape_pt_lon FROM route_shapes ORDER BY 1, 2, 3").fetchall():
        shapes.setdefault(line, {}).setdefault(direction, []).append((index, lat, lon))
    trips, before = [], None
    for r in readings:
        goes_on = before and before[:2] == r[:2] and before[5] == 0 and (r[2] - before[2]).total_seconds() <= 1800
        if goes_on:
            trips[-1].append(r)
        elif r[5] == 0:
            trips.append([r])
        before = r
    found = []
    for trip in trips:
        costs = []
        for direction, vertices in shapes.get(trip[0][1], {}).items():
            cost = [0.0] * len(vertices)
            for r in trip:
                least = math.inf
                for j, (_, lat, lon) in enumerate(vertices):
                    least = min(least, cost[j])
                    cost[j] = least + math.sqrt((lat - r[4]) ** 2 + (lon - r[3]) ** 2)
            costs.append((min(cost), direction))
        costs.sort()
        if len(costs) < 2 or costs[1][0] - costs[0][0] < 1e-9:
            continue
        for r in trip:
            nearest = min((math.sqrt((lat - r[4]) ** 2 + (lon - r[3]) ** 2), i, d) for d, v in shapes[r[1]].items() for i, lat, lon in v)[2]
            if nearest != costs[0][1]:
                found.append((r[0], r[1], trip[0][2], r[2], r[3], r[4], nearest, costs[0][1]))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_direction_flips_equal_a_plain_search(spark, folder):
    root = data_root("0.001").replace("sf0.001", folder)
    assert sorted(tuple(r) for r in trajectories.direction_flip_readings(spark, root).collect()) == plain_flips(root)


# A made-up line: north, then east, and back by a parallel street.
OUT = np.array([[0, 0], [0.03, 0], [0.03, 0.04]])
BACK = np.array([[0.032, 0.04], [0.032, -0.002], [0, -0.002]])


def made_up_trips(rng, route, number, vehicle):
    rows = []
    for trip in range(number):
        start = dt.datetime(2026, 3, 2, 5) + dt.timedelta(hours=2 * trip)
        places = route_learning.evenly_spaced(route, 0.0021)
        if trip % 4 == 3:
            places = places[len(places) // 3 :]  # switched on late
        places = places + rng.normal(0, 0.0002, places.shape)
        places[rng.integers(1, len(places) - 1)] += 0.02  # a stray
        for i, (lat, lon) in enumerate(places):
            rows.append((vehicle, 7, start + dt.timedelta(minutes=i), None, float(lon), float(lat), 64 if i == len(places) - 1 else 0, None, 1))
    return rows


def test_no_trips_no_routes(spark):
    assert route_learning.learn_routes(spark.createDataFrame([], CLEAN_SCHEMA)).count() == 0
