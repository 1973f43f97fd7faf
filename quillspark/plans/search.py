"""Full-text search over the collected posts, from a saved word index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators.ranking import ranked_top
from quillspark.plans.archive import distinct_posts_with_text
from quillspark.session import fresh_dir, stored
from quillspark.sources.files import path_exists

# A letter or digit, and all letters, digits and combining marks that follow it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
SATURATION, LENGTH_WEIGHT = 1.2, 0.75   # the usual BM25 settings


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def write_index(posts: DataFrame, path: str) -> None:
    """Index ``posts`` (id, text; one row for each id) below ``path``, a new folder.

    ``entries`` has a row for each word of each post, with its occurrences and the
    post's length, ordered by word: a search reads only the parts with its words.  A
    frequent word fills several files.  ``posts`` holds the texts by id, ``totals``
    the number of posts and their mean length, written last.
    """
    spark = posts.sparkSession
    split = stored(posts.select("id", "text", words(F.col("text")).alias("words")), "post-words")
    (split.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
     .groupBy("word", "id", "length").agg(F.count("*").alias("times"))
     .repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/entries"))
    split.select("id", "text").repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{path}/posts")
    split.agg(F.count("*").alias("posts"), F.avg(F.size("words")).alias("mean")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, query: str, k: int) -> DataFrame:
    """The ``k`` posts that match ``query`` best: rank, id, score, text.

    Posts without any of its words are left out, so a query without words finds none.
    """
    wanted = spark.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
    posts, mean = spark.read.parquet(f"{path}/totals").first()
    hits = spark.read.parquet(f"{path}/entries").where(F.col("word").isin(wanted))
    held = hits.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(posts) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    size = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    part = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + size)
    # ``held`` has one row for each word of the query.
    scores = hits.join(F.broadcast(held), "word").groupBy("id").agg(F.round(F.sum(part), 6).alias("score"))
    best = ranked_top(scores, [F.col("score").desc(), F.col("id").asc()], k)
    return spark.read.parquet(f"{path}/posts").join(F.broadcast(best), "id").select("rank", "id", "score", "text").orderBy("rank")


def search_archive(spark: SparkSession, data_dir: str, query: str = "ta ro", k: int = 20,
                   index: str | None = None) -> DataFrame:
    """The archive posts that match a search best (BM25).

    ``index`` names a saved index; it is written at the first search, and later
    ones do not read the archive.
    """
    index = index or fresh_dir(spark, "word-index")
    if not path_exists(spark, f"{index}/totals/_SUCCESS"):
        write_index(distinct_posts_with_text(spark, data_dir), index)
    return search(spark, index, query, k)
