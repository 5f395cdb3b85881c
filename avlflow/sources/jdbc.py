"""Database tables through Spark's JDBC source and sink.

The URL and driver are parameters; jobs without a URL of their own take it from the
setting ``spark.avlflow.databaseUrl``.  ``derby_url`` builds an embedded Derby
URL for single-machine use and tests; a cluster needs the URL of a database
server that every executor can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
URL_SETTING = "spark.avlflow.databaseUrl"


def derby_url(folder: str) -> str:
    """Embedded Derby database stored under ``folder`` (created on first use)."""
    path = folder[len("file:"):] if folder.startswith("file:") else folder
    return f"jdbc:derby:{path}/db;create=true"


def database_url(spark: SparkSession, folder: str) -> str:
    """The database named in the session's settings; a local session without one gets Derby under ``folder``."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {URL_SETTING} to a database that every executor can reach")
    return derby_url(folder)


def quoted(name: str) -> str:
    """A table name quoted for SQL, so names with any characters keep their exact text."""
    return '"' + name.replace('"', '""') + '"'


def _options(url: str, table: str, driver: str | None) -> dict:
    """Spark finds the driver of a database server by its URL, but not Derby's."""
    driver = driver or (DERBY_DRIVER if url.startswith("jdbc:derby:") else None)
    return {"url": url, "dbtable": table} | ({"driver": driver} if driver else {})


def read_table(spark: SparkSession, url: str, table: str, driver: str | None = None, split_by: str | None = None, parts: int = 16) -> DataFrame:
    """Read a whole table, in ``parts`` ranges of the whole-number column ``split_by`` where one is given.

    Each range is a query of its own; rows without a value come with the first.
    """
    reader = spark.read.format("jdbc").options(**_options(url, table, driver))
    if split_by:
        column = quoted(split_by)
        ends = f"(SELECT min({column}) AS {quoted('low')}, max({column}) AS {quoted('high')} FROM {table}) ends"
        low, high = spark.read.format("jdbc").options(**_options(url, ends, driver)).load().first()
        if low is not None and low < high:
            reader = reader.options(partitionColumn=split_by, lowerBound=low, upperBound=high + 1, numPartitions=parts)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str, driver: str | None = None, batchsize: int = 10000, types: str | None = None) -> None:
    """Write ``df`` to ``table``: ``overwrite`` replaces it, ``append`` adds rows (creating it if missing).

    ``types`` names the database's types for some columns of a new table, such as ``"topic VARCHAR(249)"``.
    """
    options = _options(url, table, driver) | ({"createTableColumnTypes": types} if types else {})
    df.write.format("jdbc").mode(mode).options(**options, batchsize=batchsize).save()


@contextmanager
def transaction(spark: SparkSession, url: str, driver: str | None = None) -> Iterator[JavaObject]:
    """A connection from the driver for a few statements that take effect together, or not at all."""
    jvm = spark._jvm
    driver = _options(url, "", driver).get("driver")
    if driver:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(driver)
    connection = jvm.java.sql.DriverManager.getConnection(url)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def execute(connection: JavaObject, sql: str, *values: str | int) -> int:
    """Run a statement with ``?`` for each value; returns the number of rows that it changed."""
    statement = connection.prepareStatement(sql)
    try:
        for place, value in enumerate(values, 1):
            statement.setObject(place, value)
        return statement.executeUpdate()
    finally:
        statement.close()
