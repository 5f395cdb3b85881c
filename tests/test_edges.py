"""Edge cases: number and time notations, long chains, row order in files, first batches without messages."""

import glob

from pyspark.sql import functions as F
from avlflow.functions.text import finite_number, line_number
from avlflow.functions.timefmt import parse_wallclock
from avlflow.operators.graph import connected_components


def values(spark, texts, parse):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(parse("t")).collect()]


def test_numbers_have_no_type_suffix(spark):
    assert values(spark, ["1.5", " -2 ", ".5", "3.", "1e2"], finite_number) == [1.5, -2.0, 0.5, 3.0, 100.0]
    assert values(spark, ["1d", "2f", "0x1p3", "NaN", "Infinity", "", None], finite_number) == [None] * 7


def test_times_and_line_codes(spark):
    assert values(spark, ["2026-03-02 10:00:60", "02/03/2026 10:00:60"], parse_wallclock) == [None, None]
    assert values(spark, [" 1234", "01234", "12a", "2147483647", "2147483648"], line_number) == [1234, 1234, None, 2147483647, None]


def test_components_of_a_long_chain(spark):
    ids = spark.range(400).select("id")
    links = spark.range(399).where("id <> 250").select(((F.col("id") * 37) % 400).alias("src"), (((F.col("id") + 1) * 37) % 400).alias("dst"))
    sizes = {r["component"]: r["count"] for r in connected_components(ids, links).groupBy("component").count().collect()}
    assert sorted(sizes.values()) == [149, 251]
