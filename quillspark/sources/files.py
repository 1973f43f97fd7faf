"""Reading and writing folder trees with many small partitions."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import ship_package

_LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def cluster_sized_listing(spark: SparkSession):
    """List partition folders with one task per two cores, not one per folder.

    Spark lists many folders with a distributed job whose default width is
    up to 10,000 tasks; for trees of small per-batch folders that costs more
    than the listing itself.  The setting is restored afterwards.
    """
    previous = spark.conf.get(_LISTING_KEY)
    spark.conf.set(_LISTING_KEY, str(max(8, 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_KEY, previous)


def files_per_trigger(spark: SparkSession) -> int:
    """How many landed files one micro-batch takes: as many as the cluster reads at once."""
    return max(1, spark.sparkContext.defaultParallelism)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whichever store ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """How much a file, or everything below a folder, takes in its store."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(target).getLength()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of all that is directly below ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it; None if it is in another store."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(target).toUri().getPath() if store.getUri().getScheme() == "file" else None


def folder_name(column: str, value: object) -> str:
    """The name that Spark gives the folder of one partition value."""
    if value is None or value == "":
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))
    return f"{column}={escaped}"


def write_text_folders(lines: DataFrame, path: str, column: str, mode: str = "errorifexists") -> None:
    """Write text lines, a folder ``<column>=<value>`` for each value, as ``partitionBy`` lays them out.

    ``lines`` has ``column`` and the text, and each of its partitions is sorted by
    ``column``.  Hadoop's local file system starts a process for every file and
    folder that it makes, so on local and mounted disks the tasks write the files
    themselves.  They stay hidden until all are complete.
    """
    spark = lines.sparkSession
    root = local_folder(spark, path)
    if root is None:
        lines.write.mode(mode).partitionBy(column).text(path)
        return
    ship_package(spark)
    # Without rows, this only applies the mode and makes the folder.
    spark.createDataFrame([], lines.schema).write.mode(mode).partitionBy(column).text(path)
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    os.mkdir(staged)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, out, written = f"part-{task.partitionId():05d}.txt", None, 0
        hidden, current = f"_{task.taskAttemptId()}-{name}", None

        def complete() -> None:
            if out:
                out.close()
                os.replace(f"{current}/{hidden}", f"{current}/{name}")

        for batch in batches:
            for value, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda row: row[0]):
                folder = f"{staged}/{folder_name(column, value)}"
                if folder != current:
                    complete()
                    os.makedirs(folder, exist_ok=True)
                    out, current = open(f"{folder}/{hidden}", "wb"), folder
                    written += 1
                out.writelines(line + b"\n" for _, line in rows)
        complete()
        yield pa.RecordBatch.from_pydict({"files": [written]})

    text = next(c for c in lines.columns if c != column)
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    lines.select(column, content).mapInArrow(write, "files long").agg(F.sum("files")).collect()
    for folder in os.listdir(staged):
        os.rename(f"{staged}/{folder}", f"{root}/{folder}")
    os.rmdir(staged)


def read_text_folders(spark: SparkSession, path: str) -> DataFrame:
    """All text lines (``value``) below ``path``, each with its place: ``_metadata`` and ``folder_value``.

    Spark's partition discovery compares every folder with a list of all of them,
    so its time grows with the square of their number; here only files are listed.
    """
    with cluster_sized_listing(spark):
        return (spark.read.schema("value string").option("recursiveFileLookup", "true").option("lineSep", "\n")
                .text(path))


def folder_value(column: str) -> Column:
    """What the folder ``<column>=<value>`` above a file that is read stands for, as a string."""
    decoded = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    # The path is escaped as a URI, and the value in it as a folder's name.
    return decoded(decoded(F.regexp_extract(F.col("_metadata.file_path"), f".*/{column}=([^/]*)/", 1)))


def written_once(spark: SparkSession, path: str, make) -> DataFrame:
    """The table at ``path``; the first caller writes what ``make()`` returns there.

    Jobs that resume use it for facts of their first start, which a restart must
    not compute anew.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
