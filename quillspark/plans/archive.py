"""Jobs over the collected post archive."""

from __future__ import annotations

import json
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions import json as J
from quillspark.functions.text import bracketed
from quillspark.operators import explore
from quillspark.session import fresh_dir
from quillspark.sources.archive import (
    ARCHIVE_ORDER, earliest_copy_per_id, parse_archive, read_archive_text, write_archive_text)
from quillspark.tables import ARCHIVE_LINES, read_table

log = logging.getLogger(__name__)

# The view name the explore report registers the parsed archive under.
POSTS_VIEW = "posts"


def utc_date(ts):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_LINES)


def parsed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_archive(archive(spark, data_dir))


def posts_per_author_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines per author profile language (null for malformed/missing)."""
    return explore.count_by_language(parsed_archive(spark, data_dir))


def top_author_languages(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Author languages by descending line count, at most k, ties by language."""
    return explore.top_languages(parsed_archive(spark, data_dir), k)


def archive_head_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n archive lines by batch, file and line number."""
    return explore.head_sample(archive(spark, data_dir), n)


def archive_row_count(spark: SparkSession, data_dir: str, source: str = "table") -> DataFrame:
    """Lines per collector batch, with a null-batch row holding the total; ``stream`` reads wave by wave."""
    if source == "stream":
        from quillspark.streaming.feed_jobs import archive_row_count_stream
        return archive_row_count_stream(spark, data_dir)
    if source != "table":
        raise ValueError("source must be 'table' or 'stream'")
    return explore.rows_per_batch(archive(spark, data_dir))


def running_post_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch line counts and their running total."""
    return explore.running_total(archive(spark, data_dir))


def author_lang_name_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author language, author name and text of every non-blank line."""
    p = parsed_archive(spark, data_dir)
    return p.where(~F.col("blank")).select(
        "file_name", "line_no", F.col("user_lang").alias("lang"),
        F.col("user_name").alias("name"), "text")


def bracketed_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[text]`` for every valid post, ``[null]`` when it has no text."""
    p = parsed_archive(spark, data_dir).where(F.col("valid"))
    return p.select("file_name", "line_no", bracketed(F.col("text")).alias("bracketed"))


def post_text_projection(spark: SparkSession, data_dir: str, source: str = "archive") -> DataFrame:
    """Post id and text of every valid archive line, or of every row of the ``feed`` stream."""
    if source == "feed":
        from quillspark.streaming.feed_jobs import post_text_stream
        return post_text_stream(spark, data_dir)
    if source != "archive":
        raise ValueError("source must be 'archive' or 'feed'")
    return parsed_archive(spark, data_dir).where(F.col("valid")).select("id", "text")


def json_scan(lines: DataFrame) -> DataFrame:
    """Typed post rows; malformed lines keep only their raw text in ``corrupt``."""
    p = parse_archive(lines).where(~F.col("blank"))
    return p.select(
        "file_name", "line_no", "id", "created_at", "text", "lang", "user_id", "user_name",
        "user_lang", F.when(~F.col("valid"), F.col("value")).alias("corrupt"))


def archive_json_scan(spark: SparkSession, data_dir: str,
                      quarantine_path: str | None = None) -> DataFrame:
    """Parse archive lines into typed rows and set malformed lines aside.

    Malformed lines are written with their raw text to ``quarantine_path``
    (a fresh folder under the shared root by default), and the schema
    inferred from all lines is logged.
    """
    rows = json_scan(archive(spark, data_dir))
    target = quarantine_path or fresh_dir(spark, "archive-quarantine")
    (rows.where(F.col("corrupt").isNotNull()).select("file_name", "line_no", "corrupt")
     .write.mode("errorifexists").parquet(target))
    log.info("archive schema: %s", inferred_schema(archive(spark, data_dir)))
    return rows


def inferred_schema(lines: DataFrame) -> str:
    """The nested schema merged over every valid line (a distributed aggregate)."""
    p = parse_archive(lines).where(F.col("valid"))
    row = p.agg(F.schema_of_variant_agg(F.col("doc")).alias("s")).first()
    return row["s"] if row else None


def _split_fields(body: str) -> list[str]:
    parts, depth, start = [], 0, 0
    in_quote = False
    for i, ch in enumerate(body):
        if ch == "`":
            in_quote = not in_quote
        elif not in_quote and ch in "<(":
            depth += 1
        elif not in_quote and ch in ">)":
            depth -= 1
        elif not in_quote and ch == "," and depth == 0:
            parts.append(body[start:i].strip())
            start = i + 1
    tail = body[start:].strip()
    if tail:
        parts.append(tail)
    return parts


def flatten_type(type_text: str, prefix: str = "") -> list[tuple[str, str]]:
    """Field paths and types of a variant schema such as ``OBJECT<a: BIGINT>``.

    Arrays add ``[]`` to the path; every object and array also gets a row.
    """
    rows: list[tuple[str, str]] = []
    if type_text.startswith("OBJECT<") and type_text.endswith(">"):
        if prefix:
            rows.append((prefix, "OBJECT"))
        for fld in _split_fields(type_text[len("OBJECT<"):-1]):
            name, sub = re.fullmatch(r"(`(?:[^`]|``)*`|.*?): (.*)", fld, re.S).groups()
            if name.startswith("`"):
                name = name[1:-1].replace("``", "`")
            rows.extend(flatten_type(sub, f"{prefix}.{name}" if prefix else name))
    elif type_text.startswith("ARRAY<") and type_text.endswith(">"):
        rows.append((prefix, "ARRAY"))
        rows.extend(flatten_type(type_text[len("ARRAY<"):-1], prefix + "[]"))
    else:
        rows.append((prefix or "$", type_text))
    return rows


def archive_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field path of the schema inferred from all archive lines."""
    text = inferred_schema(archive(spark, data_dir)) or "OBJECT<>"
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("type", T.StringType())])
    return spark.createDataFrame(flatten_type(text), schema)


def cached_view_sql(spark: SparkSession, data_dir: str, sql: str | None = None,
                    view: str = POSTS_VIEW) -> DataFrame:
    """Cache the parsed archive, register it as ``view`` and answer ``sql`` from it.

    The view has the post fields the jobs read: ``id``, ``createdAt``,
    ``text``, ``lang`` and ``user`` (``id``, ``name``, ``lang``), plus the
    line's location and landing time.  Without ``sql`` the answer is the number
    of posts per author language.  ``spark.catalog.uncacheTable(view)`` frees it.
    """
    p = parsed_archive(spark, data_dir).where(F.col("valid"))
    table = p.select(
        "file_name", "line_no", "batch_id", "landed_at", "id",
        F.col("created_at").alias("createdAt"), "text", "lang",
        F.when(F.col("has_user"), F.struct(
            F.col("user_id").alias("id"), F.col("user_name").alias("name"),
            F.col("user_lang").alias("lang"))).alias("user"))
    table.cache().createOrReplaceTempView(view)
    if sql:
        return spark.sql(sql)
    return spark.table(view).groupBy(F.col("user.lang").alias("lang")).agg(F.count("*").alias("cnt"))


def explore_archive_report(spark: SparkSession, data_dir: str, k: int = 1000,
                           sample: int = 5, preview: int = 1000) -> DataFrame:
    """The exploration report; returns the language counts, most common first.

    Also prints the first ``sample`` lines as indented JSON, the inferred schema
    and up to ``preview`` rows of language, name and text, and registers the
    parsed archive as a cached view.
    """
    lines = archive(spark, data_dir)
    for row in explore.head_sample(lines, sample).collect():
        try:
            print(json.dumps(json.loads(row["value"]), indent=2, ensure_ascii=False))
        except ValueError:
            print(f"unparsable line {row['file_name']}:{row['line_no']}")
    print("schema:", inferred_schema(lines))
    cached_view_sql(spark, data_dir)
    authors = author_lang_name_text(spark, data_dir).drop("file_name", "line_no")
    print(f"Language, author and text of up to {preview} posts:")
    for row in authors.limit(preview).collect():
        print(row["lang"], row["name"], row["text"], sep="\t")
    return explore.top_languages(parse_archive(lines), k).select("lang", "cnt")


def archive_text_scan(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the archive as text files, then read them back line by line."""
    target = path or fresh_dir(spark, "archive-text")
    write_archive_text(archive(spark, data_dir), target)
    return read_archive_text(spark, target)


def dedupe_archive_posts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per post id: its earliest line and how many lines carry it.

    The result is written as a table (Parquet) and read back.
    """
    p = parsed_archive(spark, data_dir).where(F.col("valid") & F.col("id").isNotNull())
    order = F.struct(*[F.col(c) for c in ARCHIVE_ORDER])
    out = p.groupBy("id").agg(
        F.min_by(F.struct("file_name", "line_no", "value"), order).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    out = out.select("id", "first.file_name", "first.line_no", "first.value", "copies")
    target = path or fresh_dir(spark, "archive-dedup")
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def line_status(parsed: DataFrame) -> DataFrame:
    """The first problem of each line, or ``ok``."""
    status = (F.when(F.col("blank"), "blank")
              .when(~F.col("valid"), "malformed")
              .when(~J.json_is_integer(F.col("doc"), "$.id"), "no_id")
              .when(~F.col("has_user"), "no_user")
              .when(F.col("text").isNull(), "no_text")
              .otherwise("ok"))
    return parsed.withColumn("status", status)


def validate_archive_lines(spark: SparkSession, data_dir: str,
                           clean_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Classify every line; ok lines go to a clean table, others to quarantine."""
    checked = line_status(parsed_archive(spark, data_dir)).select(
        "file_name", "line_no", "batch_id", "value", "status")
    clean = clean_path or fresh_dir(spark, "archive-clean")
    bad = quarantine_path or fresh_dir(spark, "archive-rejects")
    checked.where(F.col("status") == "ok").drop("status").write.mode("errorifexists").parquet(clean)
    checked.where(F.col("status") != "ok").write.mode("errorifexists").parquet(bad)
    return checked.select("file_name", "line_no", "status")


# Collector time stamps such as "Nov 3, 2026 4:05:11 PM", read as UTC: an
# explicit "+0000" is appended so the session time zone plays no part.
CREATED_AT_FORMAT = "MMM d, yyyy h:mm:ss a Z"


def late_posts_report(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per landing day: lines, late lines, the largest delay, early landings."""
    p = parsed_archive(spark, data_dir).where(F.col("valid"))
    created = F.try_to_timestamp(F.concat(F.col("created_at"), F.lit(" +0000")),
                                 F.lit(CREATED_AT_FORMAT))
    rows = p.select("landed_at", created.alias("created")).where(F.col("created").isNotNull())
    micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("created"))
    delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    rows = rows.select(utc_date(F.col("landed_at")).alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative"))


def approx_distinct_authors_per_language(spark: SparkSession, data_dir: str,
                                         rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per author language (HyperLogLog++, ~1% error)."""
    p = parsed_archive(spark, data_dir).where(F.col("valid") & F.col("user_id").isNotNull())
    return p.groupBy(F.col("user_lang").alias("lang")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("authors"))


def top_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Authors ranked by distinct posts, with their share of all authors' posts."""
    from quillspark.operators.ranking import ranked_top
    p = parsed_archive(spark, data_dir).where(
        F.col("valid") & F.col("user_id").isNotNull() & F.col("id").isNotNull())
    # Distinct (author, post) pairs first: the hot account's rows spread over
    # all post ids, then each author's count is summed map-side.
    pairs = p.select("user_id", "id").distinct()
    per_author = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"))
    total = per_author.agg(F.sum("posts")).scalar()
    top = ranked_top(per_author, [F.col("posts").desc(), F.col("user_id").asc()], k)
    return top.select("rank", "user_id", "posts",
                      (F.col("posts") / total).cast("double").alias("share"))


def distinct_posts_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per post id, from its earliest line."""
    p = parsed_archive(spark, data_dir).where(F.col("valid") & F.col("text").isNotNull())
    return earliest_copy_per_id(p, ["text"])


# Reference SQL (DuckDB dialect) over the same tables, used by the tests.
# A line is valid when DuckDB's strict parser sees exactly one JSON object;
# a field counts only when it has the JSON type the job expects.
ARCHIVE_PARSED_SQL = """
WITH parsed AS (
  SELECT file_name, line_no, batch_id, landed_at, value,
         regexp_matches(value, '^\\s*$') AS blank,
         coalesce(json_valid(value) AND try(json_type(value)) = 'OBJECT', false) AS valid
  FROM archive_lines
), posts AS (
  SELECT *,
    CASE WHEN valid AND try(json_type(value, '$.id')) IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(value, '$.id') AS BIGINT) END AS id,
    CASE WHEN valid AND try(json_type(value, '$.text')) = 'VARCHAR'
         THEN json_extract_string(value, '$.text') END AS text,
    CASE WHEN valid AND try(json_type(value, '$.user.id')) IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract_string(value, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN valid AND try(json_type(value, '$.user.name')) = 'VARCHAR'
         THEN json_extract_string(value, '$.user.name') END AS user_name,
    CASE WHEN valid AND try(json_type(value, '$.user.lang')) = 'VARCHAR'
         THEN json_extract_string(value, '$.user.lang') END AS user_lang,
    coalesce(valid AND try(json_type(value, '$.user')) = 'OBJECT', false) AS has_user
  FROM parsed
)
"""

POSTS_PER_AUTHOR_LANGUAGE_SQL = ARCHIVE_PARSED_SQL + """
SELECT user_lang AS lang, count(*) AS cnt FROM posts WHERE NOT blank GROUP BY 1
"""

TOP_AUTHOR_LANGUAGES_SQL = ARCHIVE_PARSED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, lang ASC NULLS LAST) AS INTEGER) AS rank, lang, cnt
FROM (SELECT user_lang AS lang, count(*) AS cnt FROM posts WHERE NOT blank GROUP BY 1)
ORDER BY rank LIMIT 1000
"""

EXPLORE_ARCHIVE_REPORT_SQL = ARCHIVE_PARSED_SQL + """
SELECT lang, cnt FROM (SELECT user_lang AS lang, count(*) AS cnt FROM posts WHERE NOT blank GROUP BY 1)
ORDER BY cnt DESC, lang ASC NULLS LAST LIMIT 1000
"""

ARCHIVE_HEAD_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY batch_id, file_name, line_no) AS INTEGER) AS rank,
       file_name, line_no, value
FROM archive_lines ORDER BY batch_id, file_name, line_no LIMIT 5
"""

ARCHIVE_ROW_COUNT_SQL = """
SELECT batch_id, count(*) AS rows FROM archive_lines GROUP BY ROLLUP (batch_id)
"""

RUNNING_POST_TOTAL_SQL = """
SELECT batch_id, rows, CAST(sum(rows) OVER (ORDER BY batch_id) AS BIGINT) AS total
FROM (SELECT batch_id, count(*) AS rows FROM archive_lines GROUP BY 1)
"""

AUTHOR_LANG_NAME_TEXT_SQL = ARCHIVE_PARSED_SQL + """
SELECT file_name, line_no, user_lang AS lang, user_name AS name, text FROM posts WHERE NOT blank
"""

BRACKETED_POST_TEXT_SQL = ARCHIVE_PARSED_SQL + """
SELECT file_name, line_no, '[' || coalesce(text, 'null') || ']' AS bracketed FROM posts WHERE valid
"""

ARCHIVE_JSON_SCAN_SQL = ARCHIVE_PARSED_SQL + """
SELECT file_name, line_no, id,
  CASE WHEN valid AND try(json_type(value, '$.createdAt')) = 'VARCHAR'
       THEN json_extract_string(value, '$.createdAt') END AS created_at,
  text,
  CASE WHEN valid AND try(json_type(value, '$.lang')) = 'VARCHAR'
       THEN json_extract_string(value, '$.lang') END AS lang,
  user_id, user_name, user_lang,
  CASE WHEN NOT valid THEN value END AS corrupt
FROM posts WHERE NOT blank
"""

ARCHIVE_TEXT_SCAN_SQL = "SELECT file_name, line_no, value FROM archive_lines"

DEDUPE_ARCHIVE_POSTS_SQL = ARCHIVE_PARSED_SQL + """
SELECT id, arg_min(file_name, (batch_id, file_name, line_no)) AS file_name,
       arg_min(line_no, (batch_id, file_name, line_no)) AS line_no,
       arg_min(value, (batch_id, file_name, line_no)) AS value, count(*) AS copies
FROM posts WHERE valid AND id IS NOT NULL GROUP BY id
"""

VALIDATE_ARCHIVE_LINES_SQL = ARCHIVE_PARSED_SQL + """
SELECT file_name, line_no,
  CASE WHEN blank THEN 'blank' WHEN NOT valid THEN 'malformed' WHEN id IS NULL THEN 'no_id'
       WHEN NOT has_user THEN 'no_user' WHEN text IS NULL THEN 'no_text' ELSE 'ok' END AS status
FROM posts
"""

LATE_POSTS_REPORT_SQL = ARCHIVE_PARSED_SQL + """
, timed AS (
  SELECT landed_at,
         try_strptime(json_extract_string(value, '$.createdAt'), '%b %-d, %Y %-I:%M:%S %p') AS created
  FROM posts WHERE valid AND try(json_type(value, '$.createdAt')) = 'VARCHAR'
), delays AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day,
         CAST(floor((epoch_us(landed_at) - epoch_us(created)) / 1000000.0) AS BIGINT) AS delay
  FROM timed WHERE created IS NOT NULL
)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE delay > 3600) AS late,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay < 0) AS negative
FROM delays GROUP BY day
"""

TOP_AUTHORS_SQL = ARCHIVE_PARSED_SQL + """
, per_author AS (
  SELECT user_id, count(DISTINCT id) AS posts FROM posts
  WHERE valid AND user_id IS NOT NULL AND id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, posts,
       posts / (SELECT sum(posts) FROM per_author) AS share
FROM per_author ORDER BY posts DESC, user_id LIMIT 20
"""

POST_TEXT_FROM_ARCHIVE_SQL = ARCHIVE_PARSED_SQL + """
SELECT id, text FROM posts WHERE valid
"""
