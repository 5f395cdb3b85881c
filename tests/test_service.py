"""Daily service against a plain computation over the same readings."""

import math
from collections import defaultdict

import pytest

from avlflow.plans import service
from avlflow.plans.feed import clean_feed
from tests.sqlcheck import data_root


def metres(a, b):
    lat, lon = math.radians(b.latitude - a.latitude), math.radians(b.longitude - a.longitude)
    h = math.sin(lat / 2) ** 2 + math.cos(math.radians(a.latitude)) * math.cos(math.radians(b.latitude)) * math.sin(lon / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def too_fast(a, b):
    gap = (b.unit_time - a.unit_time).total_seconds()
    return metres(a, b) / gap * 3.6 > 120 if gap else (a.latitude, a.longitude) != (b.latitude, b.longitude)


def plain_service(readings):
    def order(r):
        return [(v is not None, v) for v in (r.unit_time, r.server_time, r.idlinha, r.longitude, r.latitude, r.evento, r.idponto)]

    vehicles = defaultdict(list)
    for r in sorted(readings, key=order):
        vehicles[r.idavl].append(r)
    days = defaultdict(lambda: [0, 0, set(), 0.0, 0.0])
    for vehicle, track in vehicles.items():
        left = track
        while True:
            kept = [r for i, r in enumerate(left) if not (0 < i < len(left) - 1 and too_fast(left[i - 1], r) and too_fast(r, left[i + 1]))]
            if len(kept) == len(left):
                break
            left = kept
        sound, trips, before = set(kept), [], None
        for r in (r for r in track if r.evento in (0, 64)):
            goes_on = before and before.evento == 0 and before.idlinha == r.idlinha and (r.unit_time - before.unit_time).total_seconds() <= 1800
            if goes_on:
                trips[-1].append(r)
            elif r.evento == 0:
                trips.append([r])
            before = r
        for trip in trips:
            day = days[trip[0].idlinha, trip[0].unit_time.date()]
            day[0] += 1
            day[1] += trip[-1].evento == 64
            day[2].add(vehicle)
            places = [r for r in trip if r in sound]
            day[3] += sum(metres(a, b) for a, b in zip(places, places[1:])) / 1000
            day[4] += (trip[-1].unit_time - trip[0].unit_time).total_seconds() / 3600
    return {k: (n, closed, len(v), km, hours, km / hours if hours else None) for k, (n, closed, v, km, hours) in days.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_service(spark, folder):
    root = data_root("0.001").replace("sf0.001", folder)
    want = plain_service(clean_feed(spark, root).drop("copies").collect())
    found = {(r.idlinha, r.service_date): tuple(r)[2:] for r in service.service_delivered_daily(spark, root).collect()}
    assert found.keys() == want.keys() and found
    for day, values in found.items():
        assert values == pytest.approx(want[day], rel=1e-9), day
