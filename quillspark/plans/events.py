"""Jobs over numeric ring events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.tables import RING_EVENTS, read_table


def is_odd(value: Column) -> Column:
    """Remainder 1 with truncation toward zero: negative odd values do not count."""
    return value % 2 == 1


def odd_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose value is odd, as the event handler printed them."""
    df = read_table(spark, data_dir, RING_EVENTS)
    return df.where(is_odd(F.col("value"))).select("seq", "value")


def odd_event_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact sum (38 digits), min and max of odd event values."""
    df = read_table(spark, data_dir, RING_EVENTS).where(is_odd(F.col("value")))
    return df.agg(F.count(F.lit(1)).alias("events"),
                  F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
                  F.min("value").alias("min_value"), F.max("value").alias("max_value"))


# Reference SQL (DuckDB dialect); DuckDB's % also truncates toward zero.
ODD_EVENT_FILTER_SQL = "SELECT seq, value FROM ring_events WHERE value % 2 = 1"

ODD_EVENT_SUM_SQL = """
SELECT count(*) AS events, CAST(sum(CAST(value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total,
       min(value) AS min_value, max(value) AS max_value
FROM ring_events WHERE value % 2 = 1
"""
