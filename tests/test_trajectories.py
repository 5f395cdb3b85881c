"""Sequence-aware track matching and bunching on made-up routes and tracks."""

import datetime as dt
import itertools

SHAPE_SCHEMA = "line_id int, route_id string, direction_id int, shape_idx long, shape_pt_lat double, shape_pt_lon double, shape_dist_traveled double"
CLEAN_SCHEMA = (
    "idavl int, idlinha int, unit_time timestamp_ntz, server_time timestamp_ntz, longitude double, "
    "latitude double, evento int, idponto int, copies long"
)


def _route(spark):
    # A made-up route whose two directions run over the very same points.
    out = [(1, "R1", 0, i + 1, -23.5, -46.6 + i * 0.001, None) for i in range(11)]
    out += [(1, "R1", 1, 12 + i, -23.5, -46.59 - i * 0.001, None) for i in range(11)]
    return spark.createDataFrame(out, SHAPE_SCHEMA)


def _least_cost_directions(rows):
    """Brute force: the cheapest of all direction sequences of one track on ``_route``."""
    def progress(d, i):
        return i * 101.97 if d == 0 else (10 - i) * 101.97

    def cost(path):
        total = 0.0
        for k, (i, d) in enumerate(zip(rows, path)):
            if k:
                a, b = progress(path[k - 1], rows[k - 1]), progress(d, i)
                if path[k - 1] == d:
                    total += max(0.0, a - b)
                else:
                    total += 1.0 if 1019.7 - a <= 300 or b <= 300 else 500.0
        return total

    return min(itertools.product((0, 1), repeat=len(rows)), key=cost)


def _tracks(spark, buses):
    """Made-up tracks of line 5 on a route of 5 km: bus -> [(seconds after 8:00, direction, metres)]."""
    t0 = dt.datetime(2026, 3, 2, 8)
    rows = [
        (bus, t0 + dt.timedelta(seconds=s), None, 5, 0.0, 0.0, 0, None, d, m, 5000.0)
        for bus, readings in buses.items() for s, d, m in readings
    ]
    return spark.createDataFrame(
        rows, "idavl int, unit_time timestamp_ntz, server_time timestamp_ntz, idlinha int, longitude double, latitude double, "
        "evento int, idponto int, sentido int, progress_m double, length_m double"
    )


def test_visits_span_midnight_and_days(spark):
    from avlflow.operators.vehicles import point_visits

    # A made-up vehicle: at point 5 across midnight, away, then at point 5 again across two days.
    stamps = [
        ("2026-03-02 23:50:00", 5), ("2026-03-02 23:59:00", 5), ("2026-03-03 00:05:00", 5),
        ("2026-03-03 00:10:00", None), ("2026-03-03 08:00:00", 5), ("2026-03-05 09:00:00", 5),
        ("2026-03-05 09:01:00", 6),
    ]
    rows = [(3, 9, dt.datetime.fromisoformat(t), None, -46.6, -23.5, 0, p, 1) for t, p in stamps]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = sorted((r["idponto"], r["arrival"].isoformat(), r["n_readings"], r["dwell_s"]) for r in point_visits(clean).collect())
    assert got == [
        (5, "2026-03-02T23:50:00", 3, 900),
        (5, "2026-03-03T08:00:00", 2, 176400),
        (6, "2026-03-05T09:01:00", 1, 0),
    ]


def test_trip_runs_past_midnight(spark):
    from avlflow.operators.vehicles import trips

    # A made-up night trip: open readings either side of midnight, closed after it.
    stamps = [("2026-03-02 23:40:00", 0), ("2026-03-02 23:55:00", 0), ("2026-03-03 00:10:00", 0), ("2026-03-03 00:20:00", 64)]
    rows = [(4, 9, dt.datetime.fromisoformat(t), None, -46.6, -23.5, e, None, 1) for t, e in stamps]
    got = [(r["trip_start"].isoformat(), r["trip_end"].isoformat(), r["n_readings"], r["closed"]) for r in trips(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()]
    assert got == [("2026-03-02T23:40:00", "2026-03-03T00:20:00", 4, True)]


def _readings(spark, rows):
    t0 = dt.datetime(2026, 3, 2, 23, 59)
    return spark.createDataFrame([(7, line, t0 + dt.timedelta(minutes=k), None, lon, lat, 0, None, 1) for k, (line, lat, lon) in enumerate(rows)], CLEAN_SCHEMA)
