"""The post archive: JSON lines written by the collector, one post per line.

``parse_archive`` turns archive rows (``file_name, line_no, value, batch_id,
landed_at``) into typed post columns.  Parsing is lazy: columns a query does
not select are pruned before any field is extracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions import compute_once
from quillspark.functions import json as J
from quillspark.session import stored
from quillspark.sources.files import folder_value, path_exists, read_text_folders, write_text_folders

# Order in which the collector wrote lines: batch, then file, then line.
ARCHIVE_ORDER = ["batch_id", "file_name", "line_no"]


def parse_archive(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``blank``, ``valid`` and typed post fields to archive lines.

    A line is valid when it is exactly one JSON object.  Fields are null when
    missing, JSON null or of the wrong JSON type.  The parse, the validity
    check and the field extraction each run once per line.
    """
    value = F.col(value_col)
    wrapped = compute_once(lines, {"_wrapped": J.wrapped_document(value)})
    w = F.col("_wrapped")
    checked = compute_once(wrapped, {"blank": J.is_blank(value),
                                     "valid": J.is_single_object(value, w)})
    doc = compute_once(checked, {"doc": F.when(F.col("valid"), J.document(w))}).drop("_wrapped")
    d = F.col("doc")
    return compute_once(doc, {
        "id": J.json_long(d, "$.id"),
        "created_at": J.json_string(d, "$.createdAt"),
        "text": J.json_string(d, "$.text"),
        "lang": J.json_string(d, "$.lang"),
        "has_user": J.json_is_object(d, "$.user"),
        "user_id": J.json_long(d, "$.user.id"),
        "user_name": J.json_string(d, "$.user.name"),
        "user_lang": J.json_string(d, "$.user.lang"),
    })


def valid_posts(lines: DataFrame) -> DataFrame:
    """Parsed archive rows that are exactly one JSON object."""
    return parse_archive(lines).where(F.col("valid"))


def posts_with_text(lines: DataFrame) -> DataFrame:
    """Valid archive posts whose ``text`` is a JSON string (empty allowed)."""
    return valid_posts(lines).where(F.col("text").isNotNull())


def earliest_copy_per_id(posts: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per JSON id: the given columns of its earliest line.

    Earliest is by batch, file and line; a post landing again later is a copy.
    The aggregate is partial (map-side) so a post's copies meet only once.
    """
    order = F.struct(*[F.col(c) for c in ARCHIVE_ORDER])
    picked = F.min_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_first")
    return (posts.where(F.col("id").isNotNull()).groupBy("id").agg(picked)
            .select("id", *[F.col("_first").getField(c).alias(c) for c in value_cols]))


def write_keyed_lines(rows: DataFrame, archive: str, keys: str, mode: str = "errorifexists") -> None:
    """Write ``line`` as text lines to ``archive`` and the other columns to ``keys``.

    The archive holds nothing but the lines.  A digest of its line goes with each key.
    """
    rows.select("line").write.mode(mode).text(archive)
    rows.withColumn("digest", F.sha2("line", 256)).drop("line").write.mode(mode).parquet(keys)


def with_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Every key with its line as it stands in the archive (``value``)."""
    distinct = lines.groupBy(F.sha2("value", 256).alias("digest")).agg(F.first("value").alias("line"))
    return keys.join(distinct, "digest").drop("digest")


def write_archive_text(lines: DataFrame, path: str) -> None:
    """Write archive rows as text, a folder ``file_name=<escaped name>`` for each ``file_name``.

    Lines are dealt out by name and number, so a large file is written by
    several tasks, each a part of it; the parts' names ascend.
    """
    # Many small files: keep at least one writer per core even when adaptive
    # execution would merge the (small) shuffle output into a single task.
    writers = max(lines.sparkSession.sparkContext.defaultParallelism,
                  lines.rdd.getNumPartitions())
    ordered = (lines.select("file_name", "line_no", "value")
               .repartitionByRange(writers, "file_name", "line_no")
               .sortWithinPartitions("file_name", "line_no"))
    write_text_folders(ordered.select("file_name", "value"), path, "file_name")


def read_archive_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by ``write_archive_text`` back as lines.

    Files are read line by line in blocks, so a large one is never held whole.
    Lines are counted per block; a line's number is its place in the block plus
    the lines of all earlier blocks and parts, so no task sees all lines of a
    file.  Carriage returns and blank lines stay part of the data.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_name string, line_no bigint, value string")
    lines = read_text_folders(spark, path)
    # A block's lines are read in order by one task, so their ids are consecutive.
    block = ["file_name", "part", "block"]
    # Opening a small file costs more than its lines, so each is opened once.
    placed = stored(lines.select(folder_value("file_name").alias("file_name"), F.col("_metadata.file_name").alias("part"),
                                 F.col("_metadata.file_block_start").alias("block"),
                                 F.monotonically_increasing_id().alias("place"), "value"), "archive-text-lines")
    upto = Window.partitionBy("file_name").orderBy("part", "block")
    blocks = (placed.groupBy(*block).agg(F.min("place").alias("first"), F.count("*").alias("lines"))
              .select(*block, (F.sum("lines").over(upto) - F.col("lines") - F.col("first")).alias("shift")))
    return placed.join(blocks, block).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value")
