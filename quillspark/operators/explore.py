"""Exploring the archive: language counts, samples, row counts, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.operators.ranking import prefix_sum, ranked_top
from quillspark.sources.archive import ARCHIVE_ORDER


def lang_per_line(parsed: DataFrame) -> DataFrame:
    """Non-blank lines with their author language (null when malformed/missing)."""
    return parsed.where(~F.col("blank")).select(F.col("user_lang").alias("lang"))


def count_by_language(parsed: DataFrame) -> DataFrame:
    """Lines per author profile language; null is its own group."""
    return lang_per_line(parsed).groupBy("lang").agg(F.count(F.lit(1)).alias("cnt"))


def language_order() -> list:
    """Most common first, then language by code point, null last."""
    return [F.col("cnt").desc(), F.col("lang").asc_nulls_last()]


def top_languages(parsed: DataFrame, k: int = 1000) -> DataFrame:
    """The k most common author languages, ranked."""
    return ranked_top(count_by_language(parsed), language_order(), k).select("rank", "lang", "cnt")


def head_sample(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first n archive lines in collector order, ranked 1..n."""
    order = [F.col(c).asc() for c in ARCHIVE_ORDER]
    return ranked_top(lines.select(*ARCHIVE_ORDER, "value"), order, n).select(
        "rank", "file_name", "line_no", "value")


def rows_per_batch(lines: DataFrame) -> DataFrame:
    """Lines per collector batch, plus a total row with a null batch id (0 without lines)."""
    return with_total(lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")))


def with_total(per_batch: DataFrame) -> DataFrame:
    """Counts per batch id and their sum under a null batch id."""
    return per_batch.unionByName(per_batch.agg(F.lit(None).cast("bigint").alias("batch_id"),
                                               F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")))


def running_total(lines: DataFrame) -> DataFrame:
    """Lines per batch and the running total over ascending batch ids."""
    per_batch = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return prefix_sum(per_batch, "batch_id", "rows", "total").select("batch_id", "rows", "total")
