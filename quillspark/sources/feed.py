"""The live post feed as a stream with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quillspark.sources.files import files_per_trigger

USER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", USER_SCHEMA),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("in_reply_to_id", T.LongType()),
    T.StructField("retweet_of_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def read_feed_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files as a stream, oldest file first, schema declared (never inferred)."""
    return (spark.readStream.schema(FEED_SCHEMA).format(fmt)
            .option("maxFilesPerTrigger", max_files_per_trigger or files_per_trigger(spark)).load(path))
