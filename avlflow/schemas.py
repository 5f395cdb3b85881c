"""Field names, record schemas and fixed values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of a raw reading line: server time, unit time, line code,
# longitude, latitude, vehicle prefix, trip event, notable point.
READING_FIELDS = (
    "dtservidor",
    "dtavl",
    "idlinha",
    "longitude",
    "latitude",
    "idavl",
    "evento",
    "idponto",
)

# Column order of a matched reading: the eight reading fields with latitude
# first, then the six fields the matcher adds.
MATCHED_READING_FIELDS = (
    "dtservidor",
    "dtavl",
    "idlinha",
    "latitude",
    "longitude",
    "idavl",
    "evento",
    "idponto",
)
MATCH_FIELDS = ("sentido", "shape_idx", "shape_lat", "shape_lon", "shape_distance", "linha")

# Topic (and stored table) name of a line is this prefix plus the line code text.
TOPIC_PREFIX = "sparkstream"

# A match is only accepted below this planar distance in degrees.
MATCH_BOUND_DEG = 360.0

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371000.0

# Trip events carried by the reading record.
EVENT_TRIP_OPEN = 0
EVENT_TRIP_CLOSED = 64

# Column descriptors of a line table document: (name, type) in order.
LINE_TABLE_COLUMNS = (
    ("dtservidor", "TEXT"),
    ("dtavl", "TEXT"),
    ("idlinha", "INT"),
    ("lat", "REAL"),
    ("lon", "REAL"),
    ("idavl", "TEXT"),
    ("evento", "INT"),
    ("idponto", "NUM"),
)

READING_RECORD = T.StructType(
    [
        T.StructField("dtservidor", T.StringType(), True),
        T.StructField("dtavl", T.StringType(), True),
        T.StructField("idlinha", T.IntegerType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("idavl", T.IntegerType(), True),
        T.StructField("evento", T.IntegerType(), True),
        T.StructField("idponto", T.IntegerType(), True),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

ROUTE_SHAPE = T.StructType(
    [
        T.StructField("line_id", T.IntegerType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction_id", T.IntegerType()),
        T.StructField("shape_idx", T.LongType()),
        T.StructField("shape_pt_lat", T.DoubleType()),
        T.StructField("shape_pt_lon", T.DoubleType()),
        T.StructField("shape_dist_traveled", T.DoubleType()),
    ]
)

LINE_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("line_code", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

MATCHED_TEXT_READING = T.StructType(
    [T.StructField(f, T.StringType()) for f in MATCHED_READING_FIELDS]
    + [
        T.StructField("sentido", T.IntegerType()),
        T.StructField("shape_idx", T.LongType()),
        T.StructField("shape_lat", T.DoubleType()),
        T.StructField("shape_lon", T.DoubleType()),
        T.StructField("shape_distance", T.DoubleType()),
        T.StructField("linha", T.StringType()),
    ]
)

CLEAN_READING = T.StructType(
    [
        T.StructField("idlinha", T.IntegerType()),
        T.StructField("idavl", T.IntegerType()),
        T.StructField("unit_time", T.TimestampNTZType()),
        T.StructField("server_time", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("evento", T.IntegerType()),
        T.StructField("idponto", T.IntegerType()),
        T.StructField("copies", T.LongType()),
    ]
)
