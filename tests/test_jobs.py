"""Sinks and merges: round trips, fail-if-exists, idempotent reruns; approximate answers within bounds."""

import tempfile

import pytest
from pyspark.sql import functions as F
from avlflow.operators.graph import connected_components
from avlflow.operators.matching import build_shape_index
from avlflow.plans import merges, quality
from avlflow.plans.feed import clean_feed
from avlflow.plans.vehicles import last_position_per_vehicle, read_archive, write_archive
from avlflow.sources import jdbc, tables
from tests.sqlcheck import data_root

@pytest.fixture(scope="module")
def root():
    return data_root("0.001")


def test_table_read_in_ranges_is_whole(spark):
    # Made-up rows, some without a value in the column that splits the table.
    url = jdbc.derby_url(tempfile.mkdtemp())
    rows = spark.range(100).select("id", F.when(F.col("id") % 9 != 0, F.col("id") % 40).alias("shape_idx"))
    jdbc.write_table(rows, url, jdbc.quoted("sparkstream 42"), "overwrite")
    back = jdbc.read_table(spark, url, jdbc.quoted("sparkstream 42"), split_by="shape_idx", parts=5)
    assert back.rdd.getNumPartitions() == 5
    assert sorted(back.collect(), key=repr) == sorted(rows.collect(), key=repr)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_positions_reapply_is_noop(spark, root):
    path = tempfile.mkdtemp()
    feed = tables.load(spark, root, tables.FEED)
    names = [r[0] for r in feed.select("file_name").distinct().orderBy("file_name").collect()]
    # The first file alone, then the rest, then nothing.
    assert merges.upsert_positions(feed.where(F.col("file_name") == names[-1]), path) == 1
    assert merges.upsert_positions(feed, path) == len(names) - 1
    assert merges.upsert_positions(feed, path) == 0
    table = merges.position_table(spark, path)
    before = _rows(table.current())
    assert before == _rows(last_position_per_vehicle(spark, root).select(*merges.POSITION_SCHEMA.fieldNames()))
    assert merges.apply_feed(feed.where(F.col("file_name") == names[0]), table) == 0
    assert _rows(table.current()) == before


def test_archive_rerun_leaves_the_rows(spark, root):
    path = tempfile.mkdtemp() + "/archive"
    rows = clean_feed(spark, root).withColumn("service_date", F.to_date("unit_time"))
    write_archive(rows, path)
    day = rows.agg(F.min("service_date")).first()[0]
    write_archive(rows.where(F.col("service_date") == day), path)
    back = read_archive(spark, path)
    assert _rows(back) == _rows(rows.select(*back.columns))


def test_approx_quantiles_within_rank_bound(spark, root):
    root = data_root("0.01")
    approx = {r["idlinha"]: r for r in quality.approx_delay_quantiles_by_line(spark, root).collect()}
    delays = {}
    for r in quality.distinct_delays(spark, root).collect():
        delays.setdefault(r["idlinha"], []).append(r["delay_s"])
    for line, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert approx[line]["n"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s")):
            v = approx[line][col]
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark):
    root = data_root("0.01")
    from avlflow.plans.feed import clean_feed

    exact = {r[0]: r[1] for r in clean_feed(spark, root).groupBy("idlinha").agg(F.countDistinct("idavl")).collect()}
    approx = {r[0]: r[1] for r in quality.approx_distinct_vehicles_per_line(spark, root).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_components_of_a_made_up_graph(spark):
    v = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7]], "id int")
    e = spark.createDataFrame([(2, 3), (3, 5), (7, 6)], "src int, dst int")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 5: 2, 4: 4, 6: 6, 7: 6}


def test_jump_cleaning_against_python(spark):
    import math

    from avlflow.operators.vehicles import jump_cleaning

    # A made-up track: steady movement with two isolated jumps and one double jump.
    base = [(-23.5 + i * 0.0005, -46.6) for i in range(20)]
    base[5] = (-23.3, -46.6)
    base[12] = (-23.2, -46.5)
    base[13] = (-23.2, -46.5001)
    rows = [(1, 100, f"2026-03-02 10:{i:02d}:00", lat, lon) for i, (lat, lon) in enumerate(base)]
    df = spark.createDataFrame(rows, "idavl int, idlinha int, t string, latitude double, longitude double").select(
        "idavl", "idlinha", F.to_timestamp_ntz("t").alias("unit_time"), F.lit(None).cast("timestamp_ntz").alias("server_time"),
        "longitude", "latitude", F.lit(0).alias("evento"), F.lit(None).cast("int").alias("idponto"), F.lit(1).cast("bigint").alias("copies"),
    )

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
        x = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(x))

    kept = list(range(20))
    removed = {}
    rnd = 0
    while True:
        rnd += 1
        out = [k for j, k in enumerate(kept) if 0 < j < len(kept) - 1
               and hav(base[kept[j - 1]], base[k]) / 60 * 3.6 > 120 and hav(base[k], base[kept[j + 1]]) / 60 * 3.6 > 120]
        if not out:
            break
        for k in out:
            removed[k] = rnd
        kept = [k for k in kept if k not in out]
    got = {(r["unit_time"].minute): r["round"] for r in jump_cleaning(df).collect()}
    assert got == removed and got


def test_trips_made_up(spark):
    from avlflow.operators.vehicles import trips

    # Made-up events: open run closed by 64, which is its last reading, then a run broken by a long gap, then a stray 64.
    ev = [(0, 0), (1, 0), (2, 64), (3, 0), (40, 0), (41, 0), (90, 64)]
    rows = [(9, 5, f"2026-03-02 {10 + m // 60:02d}:{m % 60:02d}:00", e) for m, e in ev]
    df = spark.createDataFrame(rows, "idavl int, idlinha int, t string, evento int").select(
        "idavl", "idlinha", F.to_timestamp_ntz("t").alias("unit_time"), F.lit(None).cast("timestamp_ntz").alias("server_time"),
        F.lit(1.0).alias("longitude"), F.lit(1.0).alias("latitude"), "evento", F.lit(None).cast("int").alias("idponto"),
    )
    got = sorted((r["trip_start"].hour * 60 + r["trip_start"].minute - 600, r["n_readings"], r["closed"]) for r in trips(df).collect())
    assert got == [(0, 3, True), (3, 1, False), (40, 2, False)]
