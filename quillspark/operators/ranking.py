"""Ordering helpers: ranked top-k, per-group top-n, and prefix sums.

None of these moves a whole table into one task: top-k keeps k rows per
partition before merging, per-group top-n is limited map-side, and a prefix
sum runs per range of the order key with small per-range offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` (a total order), with rank 1..k."""
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first n rows of every group by ``order``, ranked 1..n.

    Spark plans this as a map-side group limit before the shuffle, so a hot
    group sends at most n rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def _prefix(df: DataFrame, order_col: str, value_col: str, aggregate, inclusive: bool, range_width: int) -> DataFrame:
    """Add ``_local``, the aggregate of earlier rows in a row's range, and ``_offset``, that of earlier ranges.

    A range spans ``range_width`` order values, so the second window, which
    has one task, sees one row per range.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(range_width)))
    before = lambda w, last: w.rowsBetween(Window.unboundedPreceding, last)
    within = before(Window.partitionBy("_range").orderBy(order_col), 0 if inclusive else -1)
    offsets = (ranged.groupBy("_range").agg(aggregate(value_col).alias("_whole"))
               .select("_range", aggregate("_whole").over(before(Window.orderBy("_range"), -1)).alias("_offset")))
    return ranged.withColumn("_local", aggregate(value_col).over(within)).join(offsets, "_range").drop("_range")


def prefix_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
               inclusive: bool = True, range_width: int = 1 << 16) -> DataFrame:
    """Running sum of ``value_col`` over ascending ``order_col`` (unique per row)."""
    total = F.coalesce("_local", F.lit(0)) + F.coalesce("_offset", F.lit(0))
    return (_prefix(df, order_col, value_col, F.sum, inclusive, range_width)
            .withColumn(out_col, total.cast("bigint")).drop("_local", "_offset"))


def prefix_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
               inclusive: bool = True, range_width: int = 1 << 16) -> DataFrame:
    """Running maximum of ``value_col`` over ascending ``order_col`` (unique per row); null before any value."""
    return (_prefix(df, order_col, value_col, F.max, inclusive, range_width)
            .withColumn(out_col, F.greatest("_local", "_offset")).drop("_local", "_offset"))
