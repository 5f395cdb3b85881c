"""The nearest-vertex matcher on hand-worked cases, and against brute force."""

import math
import random

import pytest

from avlflow.operators import matching

SHAPES = [
    (1002, "A", 0, 1, 0.0, 0.0, None),
    (1002, "A", 0, 2, 0.0, 4.0, None),
    (1002, "A", 0, 3, 3.0, 8.0, None),
    (1002, "A", 1, 4, 3.0, 8.0, None),
    (1002, "A", 1, 5, 6.0, 4.0, None),
    (2000, "B", 0, 1, 0.0, 2.0, None),
]
SHAPE_SCHEMA = "line_id int, route_id string, direction_id int, shape_idx long, shape_pt_lat double, shape_pt_lon double, shape_dist_traveled double"

# (case, line, lat, lon, expected shape_idx, sentido, distance)
CASES = [
    (1, 1002, 0.0, 4.0, 2, 0, 0.0),
    (2, 1002, -3.0, -4.0, 1, 0, 5.0),
    (3, 1002, 0.0, 2.0, 1, 0, 2.0),
    (4, 1002, 3.0, 9.0, 3, 0, 1.0),
    (5, 1002, 7.0, 4.0, 5, 1, 1.0),
    (6, 1002, 4.0, 0.0, 1, 0, 4.0),
    (7, 1002, -359.0, 0.0, 1, 0, 359.0),
    (8, 1002, -360.0, 0.0, None, None, None),
    (9, 1002, float("nan"), 0.0, None, None, None),
    (10, 1002, None, 0.0, None, None, None),
    (11, 9999, 0.0, 0.0, None, None, None),
    (12, 2000, 0.0, 4.0, 1, 0, 2.0),
]


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(SHAPES, SHAPE_SCHEMA)


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame([(c, line, lat, lon) for c, line, lat, lon, *_ in CASES], "case int, idlinha int, latitude double, longitude double")


@pytest.mark.parametrize("cell", [matching.EXACT_CELL_DEG, 1.0, 10.0])
def test_goldens(spark, shapes, readings, cell):
    index = matching.build_shape_index(shapes, cell)
    got = {r["case"]: r for r in matching.match_nearest_vertex(readings, index, line="idlinha").collect()}
    assert len(got) == len(CASES)
    for c, _, _, _, idx, sentido, dist in CASES:
        r = got[c]
        assert (r["shape_idx"], r["sentido"]) == (idx, sentido), c
        if dist is None:
            assert r["shape_distance"] is None and r["linha"] is None
        else:
            assert r["shape_distance"] == pytest.approx(dist)


def test_drop_and_error_modes(spark, shapes, readings):
    index = matching.build_shape_index(shapes)
    kept = matching.match_nearest_vertex(readings, index, line="idlinha", on_unmatched="drop")
    assert sorted(r["case"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7, 12]
    with pytest.raises(Exception):
        matching.match_nearest_vertex(readings, index, line="idlinha", on_unmatched="error").collect()


def _random_world(seed, n_lines=4, n_vertices=60, n_readings=400):
    rnd = random.Random(seed)
    shapes, readings = [], []
    for line in range(n_lines):
        lat, lon = -23.5 + rnd.random() * 0.1, -46.6 + rnd.random() * 0.1
        for i in range(n_vertices):
            lat += rnd.uniform(-0.002, 0.002)
            lon += rnd.uniform(-0.002, 0.002)
            # Repeated vertices make exact ties.
            if i and rnd.random() < 0.05:
                lat, lon = shapes[-1][4], shapes[-1][5]
            shapes.append((line, f"R{line}", i // (n_vertices // 2), i + 1, round(lat, 6), round(lon, 6), None))
    pts = [(s[0], s[4], s[5]) for s in shapes]
    for k in range(n_readings):
        line, lat, lon = rnd.choice(pts)
        spread = rnd.choice([0.0, 0.0005, 0.003, 0.02, 1.0])
        readings.append((k, rnd.choice([line, line, n_lines + 1]), lat + rnd.uniform(-spread, spread), lon + rnd.uniform(-spread, spread)))
    return shapes, readings


def _brute(shapes, readings):
    out = {}
    for k, line, lat, lon in readings:
        best = None
        for s in sorted(x for x in shapes if x[0] == line):
            d = math.sqrt((s[4] - lat) * (s[4] - lat) + (s[5] - lon) * (s[5] - lon))
            if best is None or d < best[0]:
                best = (d, s[3])
        out[k] = best
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    shapes, readings = _random_world(seed)
    sdf = spark.createDataFrame(shapes, SHAPE_SCHEMA)
    rdf = spark.createDataFrame(readings, "k int, idlinha int, latitude double, longitude double")
    want = _brute(shapes, readings)
    for cell in (0.0005, matching.EXACT_CELL_DEG, 0.05):
        index = matching.build_shape_index(sdf, cell)
        got = {r["k"]: r for r in matching.match_nearest_vertex(rdf, index, line="idlinha", bound=None).collect()}
        for k, w in want.items():
            if w is None:
                assert got[k]["shape_idx"] is None
            else:
                assert got[k]["shape_idx"] == w[1] and got[k]["shape_distance"] == w[0], (cell, k)


def test_shuffled_join_equals_broadcast(spark):
    shapes, readings = _random_world(7)
    sdf = spark.createDataFrame(shapes, SHAPE_SCHEMA)
    rdf = spark.createDataFrame(readings, "k int, idlinha int, latitude double, longitude double")
    index = matching.build_shape_index(sdf)
    a = matching.match_nearest_vertex(rdf, index, line="idlinha")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        b = matching.match_nearest_vertex(rdf, index, line="idlinha", max_broadcast_bytes=0, salt_buckets=5)
        assert sorted(a.collect()) == sorted(b.collect())
        plan = b._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_grid_only_is_exact_within_reach(spark):
    shapes, readings = _random_world(11)
    sdf = spark.createDataFrame(shapes, SHAPE_SCHEMA)
    rdf = spark.createDataFrame(readings, "k int, idlinha int, latitude double, longitude double")
    want = _brute(shapes, readings)
    index = matching.build_shape_index(sdf, 0.0051)
    got = {r["k"]: r for r in matching.match_nearest_vertex(rdf, index, line="idlinha", bound=None, exact=False).collect()}
    for k, w in want.items():
        r = got[k]
        if w is None:
            assert r["shape_idx"] is None
        elif w[0] <= 0.005:
            assert r["shape_idx"] == w[1]
        elif r["shape_idx"] is not None:
            assert r["shape_distance"] <= w[0] + 0.0002


def test_no_python_worker_in_plan(spark, shapes, readings):
    index = matching.build_shape_index(shapes)
    plan = matching.match_nearest_vertex(readings, index, line="idlinha")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_line_filter_reaches_scan(spark, tmp_path):
    path = str(tmp_path / "shapes")
    spark.createDataFrame(SHAPES, SHAPE_SCHEMA).write.parquet(path)
    plan = matching.filter_route_shape(spark.read.parquet(path), 1002)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line_id), EqualTo(line_id,1002)]" in plan


def test_tie_across_grid_cells_goes_to_smaller_index(spark):
    # Two vertices at the same distance in different cells; the larger index sits in the cell probed first.
    shapes = spark.createDataFrame(
        [(1, "R", 0, 2, 0.5, 0.5, None), (1, "R", 0, 1, 0.5, 1.5, None)], SHAPE_SCHEMA
    )
    readings = spark.createDataFrame([(1, 0.5, 1.0)], "idlinha int, latitude double, longitude double")
    index = matching.build_shape_index(shapes, 1.0)
    r = matching.match_nearest_vertex(readings, index, line="idlinha").first()
    assert r["shape_idx"] == 1 and r["shape_distance"] == 0.5
