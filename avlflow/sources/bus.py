"""The message bus: one topic per line, read and written through Spark.

``Bus("kafka", servers=...)`` uses Spark's Kafka source and sink (the
``spark-sql-kafka`` package must be on the classpath).  ``Bus("files",
path=...)`` is a folder of Parquet files with the same message columns; it
stands in for a broker where none is available and keeps the same plans.
Messages are normalised to ``topic, topic_partition, msg_offset, msg_key,
msg_value, msg_ts``.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avlflow.schemas import TOPIC_MESSAGE


@dataclass(frozen=True)
class Bus:
    kind: str  # "kafka" or "files"
    servers: str | None = None
    path: str | None = None

    def __post_init__(self):
        if self.kind not in ("kafka", "files"):
            raise ValueError("bus kind must be 'kafka' or 'files'")


def kafka_servers(host: str, ports: str) -> str:
    """``host`` joined with each of the comma-separated ``ports``."""
    return ",".join(f"{host}:{p}" for p in ports.split(","))


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def _kafka_reader(reader, bus: Bus, topics: list[str] | None, pattern: str | None, starting: str, group_prefix: str | None, min_partitions: int | None = None):
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bus.servers).option("startingOffsets", starting)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if topics:
        reader = reader.option("subscribe", ",".join(topics))
    elif pattern:
        reader = reader.option("subscribePattern", pattern)
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    return reader


def _select_topics(df: DataFrame, topics: list[str] | None, pattern: str | None) -> DataFrame:
    if topics is not None:
        return df.where(F.col("topic").isin(list(topics)))
    if pattern:
        return df.where(F.col("topic").rlike(pattern))
    return df


def read_messages(spark: SparkSession, bus: Bus, topics: list[str] | None = None, pattern: str | None = None) -> DataFrame:
    """All messages of the subscribed topics, as a batch."""
    if bus.kind == "kafka":
        return _from_kafka(_kafka_reader(spark.read, bus, topics, pattern, "earliest", None).load())
    return _select_topics(spark.read.schema(TOPIC_MESSAGE).parquet(bus.path), topics, pattern)


def stream_messages(
    spark: SparkSession,
    bus: Bus,
    topics: list[str] | None = None,
    pattern: str | None = None,
    starting: str = "earliest",
    group_prefix: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: bool = True,
) -> DataFrame:
    """The subscribed topics as a stream; the query's checkpoint keeps the position.

    A line topic usually has a single partition, and a hot line's topic
    then arrives as one task per micro-batch.  With ``spread`` each batch
    is divided over the session's default parallelism (Kafka's
    ``minPartitions`` splits offset ranges; a file bus is hash-partitioned
    on the message identity), so per-message work uses every core.
    """
    n = spark.sparkContext.defaultParallelism if spread else None
    if bus.kind == "kafka":
        return _from_kafka(_kafka_reader(spark.readStream, bus, topics, pattern, starting, group_prefix, n).load())
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = _select_topics(reader.parquet(bus.path), topics, pattern)
    return stream.repartition(n, "topic", "topic_partition", "msg_offset") if n else stream


def create_topics(spark: SparkSession, bus: Bus) -> None:
    """Make a file bus readable before anything is published; a broker makes topics by itself."""
    if bus.kind == "files":
        spark.createDataFrame([], TOPIC_MESSAGE).write.mode("append").partitionBy("topic", "topic_partition").parquet(bus.path)


def write_messages(df: DataFrame, bus: Bus, batch_id: int | None = None) -> None:
    """Publish each row (``topic, key, value``) to the topic it names.

    On a file bus each write is a partition of its topics, and a micro-batch written again under the same
    ``batch_id`` replaces its first copy.  Kafka can't take a batch back, so one that is
    repeated after a stop arrives twice there.
    """
    if bus.kind == "kafka":
        df.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", bus.servers).save()
        return
    # Writes outside a stream get numbers that no micro-batch reaches.
    part = batch_id if batch_id is not None else random.randrange(1 << 30, 1 << 31)
    messages = df.select(
        "topic",
        F.lit(part).cast("int").alias("topic_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.current_timestamp().alias("msg_ts"),
    )
    messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "topic_partition").parquet(bus.path)


def read_published(spark: SparkSession, bus: Bus) -> DataFrame:
    """Rows published to a file bus, as ``topic, key, value``."""
    return read_messages(spark, bus).select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
