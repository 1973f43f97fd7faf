"""Reading the corpus tables, and columns that every corpus job shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents``: doc_id, text, lang, source, n_chars."""
    return read_corpus_table(spark, data_dir, "documents")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text; a null text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def packed(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so helper columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def unpacked(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``packed``, with the columns of ``docs`` in their order."""
    return df.select([F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def partitions_for(docs: DataFrame, each: int = 64 << 20) -> int:
    """How many partitions hold about ``each`` bytes of text, and at least one for every core."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // each))
