"""Running streaming queries and writing idempotent per-batch outputs."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quillspark.sources.files import cluster_sized_listing, path_exists


def start(writer, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint.

    ``trigger`` is a processing-time interval such as ``"2 seconds"``; with
    None the query processes everything available and stops.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a backfill or a test run)."""
    query = start(writer, checkpoint)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def write_epoch(df: DataFrame, root: str, epoch: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output to ``root/epoch=<id>``, replacing a replay's."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root}/epoch={epoch}")


def read_epochs(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """All per-epoch outputs under ``root`` (None when nothing was written)."""
    if not path_exists(spark, root):
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    with cluster_sized_listing(spark):
        return reader.load(root)


class StopAfter:
    """A flag a batch function raises so the calling thread can stop the query."""

    def __init__(self) -> None:
        self.event = threading.Event()

    def set(self) -> None:
        self.event.set()

    def run_until_set(self, query: StreamingQuery, poll_seconds: float = 0.2) -> None:
        while query.isActive and not self.event.is_set():
            query.awaitTermination(poll_seconds)
        if query.isActive:
            query.stop()
        if query.exception():
            raise query.exception()

