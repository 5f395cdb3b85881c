"""The input tables, stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "gps_feed"
RECORDS = "gps_records"
MESSAGES = "topic_messages"
SHAPES = "route_shapes"
POINTS = "notable_points"
REQUESTS = "line_requests"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Setting: tasks over which to spread the rows of each table read, for tables stored as
# fewer row groups than a machine has cores.  Unset, tables are read as they are stored.
SPREAD_SETTING = "spark.avlflow.spreadRows"


def load(spark: SparkSession, root: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` under ``root``; Catalyst prunes columns and pushes filters to the scan.

    The setting ``spark.avlflow.spreadRows`` adds a round-robin exchange right after the
    scan; column pruning still reaches the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    tasks = spark.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(tasks)) if spread and tasks else df


def stream_path(root: str, name: str) -> str:
    """A path a file stream source accepts for the table.

    A stream source lists a folder or a glob.  A single-file table is turned
    into a glob that matches exactly that file.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"
