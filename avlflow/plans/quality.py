"""Feed, topic and coverage audits, and upload-delay summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from avlflow.functions.geo import no_fix
from avlflow.functions.text import field, split_fields, strict_int, strip_ws
from avlflow.functions.timefmt import parse_wallclock, seconds_between
from avlflow.operators import cleaning, parsing
from avlflow.plans.feed import clean_feed, valid_feed
from avlflow.plans.sqlparts import READING_COLS, WS, conform, wallclock
from avlflow.schemas import READING_FIELDS, TOPIC_PREFIX
from avlflow.sources import tables

LATE_AFTER_S = 300


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: rows by validation outcome, no-fix positions and resent copies."""
    feed = tables.load(spark, root, tables.FEED)
    conformed = parsing.conform_readings(feed.select("file_name", "value"))
    counts = conformed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(f"n_{r}") for r in parsing.REASONS],
        F.count(F.when(F.col("valid") & no_fix("longitude", "latitude"), 1)).alias("n_no_fix"),
    )
    # Resent copies: every row of a text but its first landed copy.  Rows are
    # pre-aggregated per (text, file) before the shuffle on the text.
    per_file = feed.groupBy("value", "file_name").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_here"))
    first_anywhere = F.min("first_here").over(Window.partitionBy("value"))
    resent = (
        per_file.select("file_name", (F.col("n") - F.when(F.col("first_here") == first_anywhere, 1).otherwise(0)).alias("r"))
        .groupBy("file_name")
        .agg(F.sum("r").cast("bigint").alias("n_resent"))
    )
    return counts.join(resent, "file_name", "left").select(
        "file_name", "n_rows", "n_valid", *[f"n_{r}" for r in parsing.REASONS], "n_no_fix",
        F.coalesce("n_resent", F.lit(0)).cast("bigint").alias("n_resent"),
    )


FEED_QUALITY_REPORT_SQL = f"""
WITH c AS {conform()},
r AS (SELECT file_name, row_id > min(row_id) OVER (PARTITION BY value) AS resent FROM gps_feed)
SELECT file_name, count(*) AS n_rows,
  count(*) FILTER (WHERE valid) AS n_valid,
  count(*) FILTER (WHERE reason = 'blank') AS n_blank,
  count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
  count(*) FILTER (WHERE reason = 'idlinha') AS n_idlinha,
  count(*) FILTER (WHERE reason = 'coordinate') AS n_coordinate,
  count(*) FILTER (WHERE reason = 'optional_int') AS n_optional_int,
  count(*) FILTER (WHERE valid AND longitude = 0 AND latitude = 0) AS n_no_fix,
  (SELECT count(*) FILTER (WHERE resent) FROM r WHERE r.file_name = c.file_name) AS n_resent
FROM c GROUP BY file_name"""


def topic_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, gaps and redelivered copies."""
    m = tables.load(spark, root, tables.MESSAGES)
    a = m.groupBy("topic", "topic_partition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("msg_offset").alias("n_offsets"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )
    return a.select(
        "topic", "topic_partition", "n_rows", "n_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
        (F.col("n_rows") - F.col("n_offsets")).alias("n_redelivered"),
        "first_ts", "last_ts",
    )


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, topic_partition, count(*) AS n_rows, count(DISTINCT msg_offset) AS n_offsets,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS n_missing,
       count(*) - count(DISTINCT msg_offset) AS n_redelivered, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM topic_messages GROUP BY topic, topic_partition"""


def topic_message_audit(spark: SparkSession, root: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Per topic: messages whose key, topic name or payload breaks the publishing convention."""
    m = cleaning.dedupe_messages(tables.load(spark, root, tables.MESSAGES), with_copies=False)
    parts = split_fields("msg_value")
    return m.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when((F.size(parts) < 3) | (field(parts, 2) != F.col("msg_key")), 1)).alias("n_key_mismatch"),
        F.count(F.when(F.col("topic") != F.concat(F.lit(prefix), F.col("msg_key")), 1)).alias("n_topic_mismatch"),
        F.count(F.when(F.size(split_fields(strip_ws("msg_value"))) != 8, 1)).alias("n_not_strict"),
        F.count(F.when(F.col("msg_value").endswith("\r\n"), 1)).alias("n_crlf"),
    )


TOPIC_MESSAGE_AUDIT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, topic_partition, msg_offset, msg_key, msg_value FROM topic_messages)
SELECT topic, count(*) AS n_messages,
  count(*) FILTER (WHERE len(string_split(msg_value, ',')) < 3 OR string_split(msg_value, ',')[3] <> msg_key) AS n_key_mismatch,
  count(*) FILTER (WHERE topic <> 'sparkstream' || msg_key) AS n_topic_mismatch,
  count(*) FILTER (WHERE len(string_split(trim(msg_value, {WS}), ',')) <> 8) AS n_not_strict,
  count(*) FILTER (WHERE suffix(msg_value, chr(13) || chr(10))) AS n_crlf
FROM m GROUP BY topic"""


def lines_without_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Lines read but without a shape, and shaped lines never read."""
    read = valid_feed(spark, root).groupBy(F.col("idlinha").alias("line_id")).agg(F.count(F.lit(1)).alias("n_read"))
    shaped = tables.load(spark, root, tables.SHAPES).groupBy("line_id").agg(F.count(F.lit(1)).alias("n_shape"))
    both = read.join(shaped, "line_id", "full_outer")
    side = F.when(F.col("n_shape").isNull(), F.lit("no_shape")).when(F.col("n_read").isNull(), F.lit("no_readings"))
    return both.select("line_id", side.alias("side"), F.coalesce("n_read", "n_shape").alias("n")).where(F.col("side").isNotNull())


LINES_WITHOUT_SHAPES_SQL = f"""
WITH r AS (SELECT idlinha AS line_id, count(*) AS n FROM {conform()} WHERE valid GROUP BY 1),
s AS (SELECT line_id, count(*) AS n FROM route_shapes GROUP BY 1)
SELECT line_id, 'no_shape' AS side, n FROM r WHERE line_id NOT IN (SELECT line_id FROM s)
UNION ALL
SELECT line_id, 'no_readings' AS side, n FROM s WHERE line_id NOT IN (SELECT line_id FROM r)"""


def source_coverage_by_line(spark: SparkSession, root: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Readings per line code in the typed archive, the raw feed and the line topics."""
    rec = tables.load(spark, root, tables.RECORDS).groupBy("idlinha").agg(F.count(F.lit(1)).alias("n_records"))
    feed = valid_feed(spark, root).groupBy("idlinha").agg(F.count(F.lit(1)).alias("n_feed"))
    msgs = tables.load(spark, root, tables.MESSAGES).where(F.col("topic").startswith(prefix))
    line = strict_int(F.substring(F.col("topic"), len(prefix) + 1, 1 << 20))
    topic = (
        msgs.select(line.alias("idlinha"), "topic", "topic_partition", "msg_offset")
        .where(F.col("idlinha").isNotNull())
        .groupBy("idlinha")
        .agg(F.count_distinct("topic", "topic_partition", "msg_offset").alias("n_topic"))
    )
    joined = rec.join(feed, "idlinha", "full_outer").join(topic, "idlinha", "full_outer")
    return joined.select("idlinha", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_feed", "n_topic")])


SOURCE_COVERAGE_BY_LINE_SQL = f"""
WITH r AS (SELECT idlinha, count(*) AS n FROM gps_records GROUP BY 1),
f AS (SELECT idlinha, count(*) AS n FROM {conform()} WHERE valid GROUP BY 1),
t AS (SELECT CASE WHEN regexp_matches(substr(topic, 12), '^[+-]?[0-9]+$') THEN TRY_CAST(substr(topic, 12) AS INTEGER) END AS idlinha,
             count(DISTINCT (topic, topic_partition, msg_offset)) AS n
      FROM topic_messages WHERE starts_with(topic, 'sparkstream') GROUP BY 1),
k AS (SELECT idlinha FROM r UNION SELECT idlinha FROM f UNION SELECT idlinha FROM t WHERE idlinha IS NOT NULL)
SELECT k.idlinha, coalesce(r.n, 0) AS n_records, coalesce(f.n, 0) AS n_feed, coalesce(t.n, 0) AS n_topic
FROM k LEFT JOIN r USING (idlinha) LEFT JOIN f USING (idlinha) LEFT JOIN t USING (idlinha)"""


def timed_valid_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed rows with both times read and the upload delay in seconds."""
    v = valid_feed(spark, root)
    timed = v.select("*", parse_wallclock("dtavl").alias("unit_time"), parse_wallclock("dtservidor").alias("server_time"))
    return timed.where(F.col("unit_time").isNotNull() & F.col("server_time").isNotNull()).withColumn(
        "delay_s", seconds_between("unit_time", "server_time")
    )


def late_readings(spark: SparkSession, root: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    t = timed_valid_feed(spark, root).where(F.col("delay_s") > late_after_s)
    return t.select("row_id", "idlinha", "idavl", "unit_time", "server_time", "delay_s")


_TIMED_SQL = f"""
(SELECT *, {wallclock('dtavl')} AS unit_time, {wallclock('dtservidor')} AS server_time FROM {conform()} WHERE valid)"""

LATE_READINGS_SQL = f"""
SELECT row_id, idlinha, idavl, unit_time, server_time, date_diff('second', unit_time, server_time) AS delay_s
FROM {_TIMED_SQL} WHERE unit_time IS NOT NULL AND server_time IS NOT NULL
  AND date_diff('second', unit_time, server_time) > 300"""


def distinct_delays(spark: SparkSession, root: str) -> DataFrame:
    """Upload delay of each distinct valid reading with both times readable."""
    t = timed_valid_feed(spark, root)
    return cleaning.distinct_readings(t.select(*READING_FIELDS)).select(
        "idlinha",
        seconds_between(parse_wallclock("dtavl"), parse_wallclock("dtservidor")).alias("delay_s"),
    )


def upload_delay_by_line(spark: SparkSession, root: str, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    d = distinct_delays(spark, root)
    return d.groupBy("idlinha").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("delay_s") > late_after_s, 1)).alias("n_late"),
        F.count(F.when(F.col("delay_s") < 0, 1)).alias("n_ahead"),
        F.min("delay_s").alias("min_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
        F.avg("delay_s").cast("double").alias("mean_delay_s"),
    )


_DISTINCT_DELAYS_SQL = f"""
(SELECT idlinha, date_diff('second', unit_time, server_time) AS delay_s FROM (
   SELECT DISTINCT {READING_COLS}, unit_time, server_time FROM {_TIMED_SQL}
   WHERE unit_time IS NOT NULL AND server_time IS NOT NULL))"""

UPLOAD_DELAY_BY_LINE_SQL = f"""
SELECT idlinha, count(*) AS n, count(*) FILTER (WHERE delay_s > 300) AS n_late, count(*) FILTER (WHERE delay_s < 0) AS n_ahead,
       min(delay_s) AS min_delay_s, max(delay_s) AS max_delay_s, avg(delay_s) AS mean_delay_s
FROM {_DISTINCT_DELAYS_SQL} GROUP BY idlinha"""


def approx_delay_quantiles_by_line(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of the upload delay per line, from mergeable quantile sketches.

    Each sketch is built per partition and merged, so a hot line never needs
    its delays gathered in one place; the rank error is at most ``n / accuracy``.
    """
    d = distinct_delays(spark, root)
    q = F.percentile_approx("delay_s", [0.5, 0.95], accuracy)
    return d.groupBy("idlinha").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "idlinha", "n", F.col("q")[0].cast("double").alias("p50_s"), F.col("q")[1].cast("double").alias("p95_s")
    )


def approx_distinct_vehicles_per_line(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct vehicles per line from HyperLogLog++ sketches (relative standard deviation ``rsd``)."""
    c = clean_feed(spark, root)
    return c.groupBy("idlinha").agg(F.approx_count_distinct("idavl", rsd).cast("double").alias("n_vehicles_est"))

