"""Rule-based quality filter whose limits follow each language and source.

Every document is measured (symbols, capitals, word length, repeated lines and
word windows).  KLL sketches summarise the measures per language and source;
sketches of small groups are merged into their language's, and then the whole
corpus'.  A document fails if a measure lies far above the middle half of its
group.  All steps are DataFrame operations; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.documents import read_documents, text_or_empty
from quillspark.session import fresh_dir

WINDOW = 5           # words in a repeated window
MIN_WORDS = 10       # shorter documents fail
MAX_REPEATED = 20    # per cent of words in repeated windows
MIN_GROUP = 200      # documents a group needs for limits of its own
SPREADS = 6.0        # how many interquartile ranges above the median still pass
# Each measure with the least distance above the median that is still ordinary.
TOLERANCES = {"symbols": 0.05, "capitals": 0.25, "word_length": 6.0, "same_lines": 0.5}


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0)).cast("double")


def _without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every document; a null text has none."""
    text = F.col("text")
    rows = docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
    rows = rows.select(
        "doc_id", "lang", "source",
        _without(text, " \t\n\x0b\f\r").cast("long").alias("word_chars"),
        (F.char_length(text) - _without(text, "#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.char_length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    at = lambda i, k: F.get("words", i + k)
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    rows = rows.select(
        "*", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.transform(starts, lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)])).alias("windows"),
    ).drop("lines", "words")
    # Only texts that repeat a window need the positions of the repeated ones.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    same = lambda s, i: F.get("sorted", i)["h"].eqNullSafe(s["h"])
    rows = rows.withColumn("at", F.sort_array(F.transform(
        F.filter("sorted", lambda s, i: same(s, i - 1) | same(s, i + 1)), lambda s: s["i"]))).drop("sorted")
    covered = F.transform("at", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(
        F.get("at", i + 1) - x, F.lit(WINDOW))))
    return rows.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")).drop("at")


def _ratios() -> list[Column]:
    chars = F.col("word_chars")
    return [_share(F.col("n_symbols"), chars).alias("symbols"),
            _share(F.col("n_capitals"), chars).alias("capitals"),
            _share(chars, F.col("n_words")).alias("word_length"),
            _share(F.col("n_dup_lines"), F.col("n_lines")).alias("same_lines")]


def group_limits(measured: DataFrame) -> DataFrame:
    """lang, source and the highest ordinary value of each measure in that group."""
    names = list(TOLERANCES)
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names])

    def merged(keys: list[str], suffix: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias(f"n{suffix}"), *[
            F.kll_merge_agg_double(m).alias(f"{m}{suffix}") for m in names])

    by_lang = merged(["lang"], "_lang").withColumnRenamed("lang", "of_lang")
    # One row, whatever the corpus' size.
    everything = merged([], "_all").withColumn("one", F.lit(1))
    joined = (groups.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
              .withColumn("one", F.lit(1)).join(F.broadcast(everything), "one"))

    def limit(m: str) -> Column:
        sketch = (F.when(F.col("n") >= MIN_GROUP, F.col(m))
                  .when(F.col("n_lang") >= MIN_GROUP, F.col(f"{m}_lang")).otherwise(F.col(f"{m}_all")))
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        return (mid + F.greatest(SPREADS * (high - low), F.lit(TOLERANCES[m]))).alias(f"max_{m}")

    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                         *[limit(m) for m in names])


def filter_documents(docs: DataFrame) -> DataFrame:
    """The counts of every document, ``base_failed`` by the fixed rules, and ``kept``.

    Empty and null texts fail the fixed rules; a null language or source is a
    group like any other; repeated rows are measured each.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    # Written once, so that texts are measured once for the limits and the verdicts.
    table = fresh_dir(docs.sparkSession, "document-measures")
    measure(docs).select("*", *_ratios(), failed.alias("base_failed")).write.parquet(table)
    rows = docs.sparkSession.read.parquet(table)
    rows = rows.join(group_limits(rows), F.col("lang").eqNullSafe(F.col("of_lang"))
                     & F.col("source").eqNullSafe(F.col("of_source")), "left")
    ordinary = F.lit(True)
    for m in TOLERANCES:
        ordinary = ordinary & (F.col(m) <= F.col(f"max_{m}"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", (~F.col("base_failed") & ordinary).alias("kept"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return filter_documents(read_documents(spark, data_dir))
