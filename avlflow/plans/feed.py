"""Plans over the raw feed: parsing, validation, cleaning and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from avlflow.operators import cleaning, parsing
from avlflow.plans.sqlparts import CLEAN_FEED, READING_COLS, WS, conform
from avlflow.schemas import READING_FIELDS
from avlflow.session import run_folder
from avlflow.sources import tables
from avlflow.sources.files import write_parquet

CONFORM_COLUMNS = ("row_id", "valid", "reason", *READING_FIELDS)


def conformed_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its validation outcome and typed fields."""
    return parsing.conform_readings(tables.load(spark, root, tables.FEED))


def valid_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid typed feed readings, one per feed row (resent copies kept), with ``row_id``."""
    feed = tables.load(spark, root, tables.FEED).select("row_id", "value")
    return parsing.conform_valid(feed)


def clean_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct usable reading of the feed."""
    return cleaning.clean_readings(valid_feed(spark, root).drop("row_id"))


def conform_and_store(spark: SparkSession, feed: DataFrame, path: str) -> tuple[str, str]:
    """Validate the feed in one pass into a table split by outcome.

    ``<path>/outcome=valid`` holds the typed readings and
    ``<path>/outcome=rejected`` the quarantine: reason and original text of
    each rejected line.  Returns the two folders.
    """
    conformed = parsing.conform_readings(feed, keep_value=True)
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected"))
    rows = conformed.select(
        "row_id", "file_name", "line_no", *READING_FIELDS, "reason",
        F.when(~F.col("valid"), F.col("value")).alias("value"),
        outcome.alias("outcome"),
    )
    write_parquet(rows, path, partition_by=["outcome"])
    return f"{path}/outcome=valid", f"{path}/outcome=rejected"


def conform_readings(spark: SparkSession, root: str) -> DataFrame:
    """Validate and type every feed line; store readings and quarantine, then return both."""
    feed = tables.load(spark, root, tables.FEED)
    readings, quarantine = conform_and_store(spark, feed, run_folder(spark, "conform"))
    schema = (
        "row_id bigint, file_name string, line_no int, dtservidor string, dtavl string, idlinha int, "
        "longitude double, latitude double, idavl int, evento int, idponto int, reason string, value string"
    )
    parts = []
    for path, valid in ((readings, True), (quarantine, False)):
        try:
            parts.append(spark.read.schema(schema).parquet(path).select("row_id", F.lit(valid).alias("valid"), "reason", *READING_FIELDS))
        except AnalysisException:
            continue
    if not parts:
        return spark.createDataFrame([], schema).select("row_id", F.lit(True).alias("valid"), "reason", *READING_FIELDS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONFORM_READINGS_SQL = f"SELECT row_id, valid, reason, {READING_COLS} FROM {conform()}"


def parse_strict_readings(spark: SparkSession, root: str) -> DataFrame:
    """Lines with exactly eight fields once stripped, fields named as split."""
    feed = tables.load(spark, root, tables.FEED).select("row_id", "value")
    return parsing.parse_strict(feed)


STRICT_SQL = f"""
(SELECT row_id, line AS value, f FROM (
   SELECT row_id, trim(value, {WS}) AS line, string_split(trim(value, {WS}), ',') AS f FROM gps_feed)
 WHERE len(f) = 8)"""

PARSE_STRICT_READINGS_SQL = f"""
SELECT row_id, f[1] AS dtservidor, f[2] AS dtavl, f[3] AS idlinha, f[4] AS longitude, f[5] AS latitude,
       f[6] AS idavl, f[7] AS evento, f[8] AS idponto, value
FROM {STRICT_SQL}"""


def parse_padded_readings(spark: SparkSession, root: str) -> DataFrame:
    """All eight fields of every line, trimmed, missing ones padded with '0'."""
    feed = tables.load(spark, root, tables.FEED).select("row_id", "value")
    return parsing.parse_padded(feed)


PARSE_PADDED_READINGS_SQL = "SELECT row_id, " + ", ".join(
    f"coalesce(trim(string_split(value, ',')[{i}], {WS}), '0') AS {n}" for i, n in enumerate(READING_FIELDS, start=1)
) + " FROM gps_feed"


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    return clean_feed(spark, root)


CLEAN_READINGS_SQL = f"SELECT * FROM {CLEAN_FEED}"


def dedupe_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_feed_lines(tables.load(spark, root, tables.FEED))


DEDUPE_FEED_LINES_SQL = """
SELECT min(row_id) AS row_id, arg_min(file_name, row_id) AS file_name, arg_min(line_no, row_id) AS line_no,
       value, count(*) AS copies
FROM gps_feed GROUP BY value"""


def dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_records(tables.load(spark, root, tables.RECORDS))


DEDUPE_RECORDS_SQL = f"SELECT {READING_COLS}, count(*) AS copies FROM gps_records GROUP BY ALL"


def dedupe_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_messages(tables.load(spark, root, tables.MESSAGES))


DEDUPE_TOPIC_MESSAGES_SQL = """
SELECT topic, topic_partition, msg_offset, min(msg_key) AS msg_key, min(msg_value) AS msg_value,
       min(msg_ts) AS msg_ts, count(*) AS copies
FROM topic_messages GROUP BY topic, topic_partition, msg_offset"""


def project_positions(spark: SparkSession, root: str) -> DataFrame:
    """Narrow position record of the typed readings; nothing filtered."""
    return tables.load(spark, root, tables.RECORDS).select("idlinha", "longitude", "latitude", "idponto")


PROJECT_POSITIONS_SQL = "SELECT idlinha, longitude, latitude, idponto FROM gps_records"
