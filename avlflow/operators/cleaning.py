"""Deduplication and the clean-reading base table.

Every operator here is one hash aggregation with map-side partial
aggregation, so a hot line or a hot value is pre-aggregated before the
shuffle and no group is ever held whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlflow.functions.geo import no_fix
from avlflow.functions.timefmt import parse_wallclock
from avlflow.schemas import READING_FIELDS

CLEAN_COLUMNS = (
    "idlinha",
    "idavl",
    "unit_time",
    "server_time",
    "longitude",
    "latitude",
    "evento",
    "idponto",
    "copies",
)

# A vehicle's readings in time order.  Later queries use this order for
# "previous reading", "last reading" and runs of readings.
def vehicle_order() -> tuple:
    return (
        F.col("unit_time").asc(),
        F.col("server_time").asc_nulls_first(),
        F.col("idlinha").asc(),
        F.col("longitude").asc(),
        F.col("latitude").asc(),
        F.col("evento").asc_nulls_first(),
        F.col("idponto").asc_nulls_first(),
    )


VEHICLE_ORDER_COLUMNS = ("unit_time", "server_time", "idlinha", "longitude", "latitude", "evento", "idponto")


def count_copies(df: DataFrame, keys, copies_col: str = "copies") -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal to NULLs) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies_col))


def distinct_readings(valid: DataFrame) -> DataFrame:
    """Collapse rows equal in all eight typed reading fields, counting copies."""
    return count_copies(valid, READING_FIELDS)


def clean_readings(valid: DataFrame) -> DataFrame:
    """One row per distinct usable reading, with parsed unit and server times.

    Usable: a vehicle is named, the position is not the 0.0/0.0 no-fix value
    and the unit time reads as wall-clock text.
    """
    usable = valid.where(
        F.col("idavl").isNotNull()
        & ~no_fix("longitude", "latitude")
        & parse_wallclock("dtavl").isNotNull()
    )
    return distinct_readings(usable.select(*READING_FIELDS)).select(
        "idlinha",
        "idavl",
        parse_wallclock("dtavl").alias("unit_time"),
        parse_wallclock("dtservidor").alias("server_time"),
        "longitude",
        "latitude",
        "evento",
        "idponto",
        "copies",
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """Exact duplicate typed readings collapsed to one row with ``copies``."""
    return distinct_readings(records.select(*READING_FIELDS))


def dedupe_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per distinct raw text: the first landed copy and the number of copies."""
    grouped = feed.groupBy("value").agg(
        F.min(F.struct("row_id", "file_name", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select("first.row_id", "first.file_name", "first.line_no", "value", "copies")


MESSAGE_ID = ("topic", "topic_partition", "msg_offset")


def dedupe_messages(messages: DataFrame, with_copies: bool = True) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    aggs = [
        F.min(F.struct("msg_key", "msg_value", "msg_ts")).alias("m"),
    ]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    grouped = messages.groupBy(*MESSAGE_ID).agg(*aggs)
    cols = [*MESSAGE_ID, "m.msg_key", "m.msg_value", "m.msg_ts"]
    if with_copies:
        cols.append("copies")
    return grouped.select(*cols)
