"""Replay a table as a stream, in waves of ascending order.

Backfills and reprocessing read archived rows through the same streaming code
as live data.  A wave is one range of the ordering column.  It lands as files,
the caller's query works it off to the end, and only then does the next one
land.  Rows so arrive in order whatever times a store gives its files, and rows
with equal keys (a feed batch) always arrive together.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.session import fresh_dir

FEWEST_WAVES = 4
FILES_PER_CORE = 8   # that a wave holds at most, about; more input makes more waves


def land_in_waves(df: DataFrame, path: str, order_col: str, fewest: int = FEWEST_WAVES) -> Iterator[None]:
    """Add ``df`` to ``path`` range by range of ``order_col`` (null first), yielding after each."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = max(fewest, -(-df.rdd.getNumPartitions() // (cores * FILES_PER_CORE)))
    column, shares = F.col(order_col), [i / waves for i in range(1, waves)]
    cuts = sorted(set(df.agg(F.percentile_approx(column, shares)).first()[0] or [])) if shares else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        rows = df
        if low is not None:
            rows = rows.where(column > F.lit(low))
        if high is not None:
            rows = rows.where((column <= F.lit(high)) | (column.isNull() if low is None else F.lit(False)))
        rows.write.mode("append").parquet(path)
        yield


def replayed(df: DataFrame, order_col: str) -> Iterator[DataFrame]:
    """``df`` as a stream, once for each wave.

    Every query run on it must use the same checkpoint and end before the next
    stream is taken; it then sees the new wave only, as one micro-batch.
    """
    path = fresh_dir(df.sparkSession, "landing")
    for _ in land_in_waves(df, path, order_col):
        yield df.sparkSession.readStream.schema(df.schema).parquet(path)
