"""Tables kept current by merging: matched readings and vehicle positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from avlflow.operators import cleaning, parsing
from avlflow.operators.cleaning import VEHICLE_ORDER_COLUMNS
from avlflow.operators.joins import dimension_join
from avlflow.operators.matching import build_shape_index
from avlflow.operators.merge import KeyedLog, diff_rows, fingerprints, merge_latest
from avlflow.operators.vehicles import last_positions
from avlflow.plans.feed import valid_feed
from avlflow.plans.matching import MATCH_FEED_READINGS_SQL, match_readings
from avlflow.plans.vehicles import LAST_POSITION_PER_VEHICLE_SQL
from avlflow.schemas import MATCHED_READING_FIELDS, MATCHED_TEXT_READING
from avlflow.session import run_folder
from avlflow.sources import tables

MATCHED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("dtservidor", T.StringType()),
        T.StructField("dtavl", T.StringType()),
        T.StructField("idlinha", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("idavl", T.IntegerType()),
        T.StructField("evento", T.IntegerType()),
        T.StructField("idponto", T.IntegerType()),
    ]
    + MATCHED_TEXT_READING.fields[8:]
)

SHAPE_STATE = T.StructType([T.StructField("line_id", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("h", T.DecimalType(38, 0))])


def matched_table(spark: SparkSession, path: str) -> KeyedLog:
    return KeyedLog(spark, f"{path}/rows", ["row_id"], MATCHED_SCHEMA)


def upsert_matched(readings: DataFrame, shapes: DataFrame, path: str) -> int:
    """Merge the match of all ``readings`` into the table under ``path``; returns the number of rows written.

    Only readings that are new or differ from the stored ones are matched, and
    those of lines whose shape has changed.  Fingerprints tell which lines
    changed at all, so the rows of the others are not joined.
    """
    spark = readings.sparkSession
    table = matched_table(spark, path)
    stored = table.current()
    used_shapes = KeyedLog(spark, f"{path}/shapes", ["line_id"], SHAPE_STATE)
    reshaped = diff_rows(fingerprints(shapes, "line_id"), used_shapes.current(), ["line_id"]).checkpoint()

    source = ["row_id", *MATCHED_READING_FIELDS]
    readings = readings.select(*source)
    moved = diff_rows(fingerprints(readings, "idlinha"), fingerprints(stored.select(*source), "idlinha"), ["idlinha"])
    marked = moved.select("idlinha", F.lit(False).alias("reshaped")).union(reshaped.select("line_id", F.lit(True)))
    lines = marked.groupBy("idlinha").agg(F.max("reshaped").alias("reshaped")).checkpoint()
    n_lines = lines.count()
    if n_lines == 0:
        return 0

    now = dimension_join(readings, lines, on="idlinha", how="inner", small_rows=n_lines)
    before = dimension_join(stored, lines, on="idlinha", how="left_semi", small_rows=n_lines).select(*stored.columns)
    settled = now.where("not reshaped").select(*source).intersect(before.select(*source)).select("row_id")
    stale = now.select(*source).join(settled, "row_id", "left_anti")
    matched = match_readings(stale, build_shape_index(shapes)).select(*stored.columns)
    changes = diff_rows(matched, before.join(settled, "row_id", "left_anti"), table.keys).checkpoint()
    written = changes.count()
    if written:
        table.append(changes)
    # Noted last: a run that stops before this matches the same lines again.
    if not reshaped.isEmpty():
        used_shapes.append(reshaped)
    return written


def upsert_matched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the matched feed into a table keyed by row_id and return the table."""
    path = run_folder(spark, "matched-table")
    upsert_matched(valid_feed(spark, root), tables.load(spark, root, tables.SHAPES), path)
    return matched_table(spark, path).current()


UPSERT_MATCHED_READINGS_SQL = MATCH_FEED_READINGS_SQL

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("idavl", T.IntegerType()),
        T.StructField("idlinha", T.IntegerType()),
        T.StructField("unit_time", T.TimestampNTZType()),
        T.StructField("server_time", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("evento", T.IntegerType()),
        T.StructField("idponto", T.IntegerType()),
    ]
)


def position_table(spark: SparkSession, path: str) -> KeyedLog:
    return KeyedLog(spark, f"{path}/rows", ["idavl"], POSITION_SCHEMA)


def apply_feed(feed: DataFrame, table: KeyedLog) -> int:
    """Merge the last positions of the vehicles in some feed rows into the position table; returns rows written."""
    clean = cleaning.clean_readings(parsing.conform_valid(feed.select("row_id", "value")).drop("row_id"))
    return merge_latest(table, last_positions(clean), list(VEHICLE_ORDER_COLUMNS))


def upsert_positions(feed: DataFrame, path: str) -> int:
    """Merge every feed file not yet applied into the position table under ``path``; returns files applied.

    All waiting files are merged in one pass over their rows: the latest reading of a
    vehicle wins, whatever file it comes in.  The files are noted under
    ``<path>/applied`` after the merge, so a run that stops before that applies
    them again, which changes nothing.
    """
    spark = feed.sparkSession
    names = feed.select("file_name").distinct()
    try:
        done = spark.read.schema("file_name string").parquet(f"{path}/applied")
        names = names.join(done, names["file_name"].eqNullSafe(done["file_name"]), "left_anti")
    except AnalysisException:
        pass  # no file was applied yet
    waiting = names.checkpoint()
    n = waiting.count()
    if n:
        # A file name may take a few hundred bytes.
        rows = dimension_join(feed, waiting, on=feed["file_name"].eqNullSafe(waiting["file_name"]), how="left_semi", small_rows=n, row_bytes=512)
        apply_feed(rows, position_table(spark, path))
        waiting.write.mode("append").parquet(f"{path}/applied")
    return n


def upsert_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    """Merge all feed files into a table of each vehicle's latest position and return the table."""
    path = run_folder(spark, "positions")
    upsert_positions(tables.load(spark, root, tables.FEED), path)
    return position_table(spark, path).current()


UPSERT_VEHICLE_POSITIONS_SQL = LAST_POSITION_PER_VEHICLE_SQL
