"""Running a streaming query to completion or on a schedule, and versioned sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = "60 seconds", name: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint.

    ``trigger``: a processing-time interval such as ``"60 seconds"``, or
    ``None`` to process everything available now and stop.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a query that stops by itself; raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class VersionedTable:
    """A keyed table kept as an append-only log of per-batch updates.

    Each micro-batch writes its updated rows into its own ``batch_id``
    partition with dynamic overwrite, so replaying a batch after a failure
    rewrites the same partition: the sink is idempotent and the table is
    exactly-once.  The current table is the latest version of each key.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def create(self, spark: SparkSession, schema: str) -> None:
        """Make the table readable before its first batch; existing rows stay."""
        spark.createDataFrame([], f"{schema}, batch_id bigint").write.mode("append").partitionBy("batch_id").parquet(self.path)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """Latest version of every key."""
        full = f"{schema}, batch_id bigint"
        log = spark.read.schema(full).option("basePath", self.path).parquet(self.path)
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return log.withColumn("__v", F.row_number().over(w)).where("__v = 1").drop("__v", "batch_id")
