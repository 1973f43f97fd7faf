"""Find credentials in every version of every document, scanning each text once.

Texts are addressed by their SHA-256.  A ledger in shared storage records which
(text, rule version) pairs have been scanned and what was found, so a later run
scans only new texts, or old texts for new rules, and copies of a text are
scanned once.  Findings are then joined back to every document that holds the
text.  All steps are DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.llm.documents import packed, read_documents, text_or_empty, unpacked
from quillspark.session import fresh_dir
from quillspark.sources.files import path_exists


class Rule(NamedTuple):
    """A pattern; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
BASE_RULES = (
    Rule("assign", 1, ASSIGNMENT, 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
# Formats of widely used credentials that the base rules do not name.
MORE_RULES = (
    Rule("key_block", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
    Rule("host_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"

LEDGER_SCHEMA = ("blob string, kind string, version int, gaps array<int>, "
                 "lengths array<int>, valued array<int>")


def blob_id(text: Column) -> Column:
    return F.sha2(text, 256)


def _scan(rule: Rule) -> Column:
    """The ledger entry of one rule for ``text``: lengths between and of its matches."""
    pattern = F.lit(rule.pattern)
    matches = F.when(F.col("text").rlike(rule.pattern),
                     F.struct(F.split("text", rule.pattern, -1).alias("gaps"),
                              F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
                              F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value")))
    return F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
        F.transform(matches["gaps"], F.char_length).alias("gaps"),
        F.transform(matches["all"], F.char_length).alias("lengths"),
        F.transform(matches["value"], F.char_length).alias("valued"))


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what ``ledger`` lacks for the texts of ``docs``; return the ledger.

    ``ledger`` is a folder in shared storage that this job alone writes; a new
    or empty one is fine.  An interrupted run adds nothing, so it can be repeated.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text")).withColumn("blob", blob_id(F.col("text")))
    names = F.array(*[F.lit(f"{r.kind}@{r.version}") for r in rules])
    if path_exists(spark, ledger):
        done = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).groupBy("blob")
                .agg(F.collect_set(F.concat_ws("@", "kind", "version")).alias("done")))
        texts = (texts.join(done, "blob", "left")
                 .withColumn("todo", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))))
                 .where(F.size("todo") > 0))
    else:
        texts = texts.withColumn("todo", names)
    unseen = texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
    entries = F.array(*[F.when(F.array_contains("todo", f"{r.kind}@{r.version}"), _scan(r)) for r in rules])
    (unseen.select("blob", F.explode(entries).alias("e")).where("e is not null")
     .select("blob", "e.*").write.mode("append").parquet(ledger))
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per secret: blob, kind, its order among the rules, start, end (code points)."""
    wanted = ledger.sparkSession.createDataFrame(
        [(r.kind, r.version, i, r.least) for i, r in enumerate(rules)],
        T.StructType.fromDDL("kind string, version int, nth int, least int"))
    upto = Window.partitionBy("blob", "kind").orderBy("at")
    return (ledger.where(F.size("lengths") > 0)
            .join(F.broadcast(wanted), ["kind", "version"])
            .select("blob", "kind", "nth", "least",
                    F.posexplode(F.arrays_zip("gaps", "lengths", "valued")).alias("at", "m"))
            .where("m.lengths is not null")
            .withColumn("end", F.sum(F.expr("cast(m.gaps + m.lengths as bigint)")).over(upto))
            .where("m.valued >= least")
            .select("blob", "kind", "nth", F.expr("end - m.lengths").alias("start"), "end"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: doc_id, n_<kind> of the base kinds, spans, base_sha256.

    A null text is empty; a row without secrets has zero counts and an empty
    ``spans``; repeated rows each get their own result row.
    """
    base = len(BASE_RULES)
    per_blob = (findings(update_ledger(docs, ledger, rules), rules).groupBy("blob")
                .agg(F.sort_array(F.collect_list(F.struct("start", "nth", "kind", "end"))).alias("found")))
    rows = (docs.select("doc_id", blob_id(text_or_empty()).alias("blob"))
            .join(per_blob, "blob", "left")
            .withColumn("found", F.coalesce("found", F.expr("cast(array() as array<struct<start:bigint,"
                                                            "nth:int,kind:string,`end`:bigint>>)"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(r.kind) for r in BASE_RULES]
    return rows.select("doc_id", *counts,
                       F.sha2(_joined(F.filter("found", lambda s: s["nth"] < base)), 256).alias("base_sha256"),
                       _joined(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; other rows as they were."""
    before = Window.partitionBy("blob").orderBy("start", "end")
    cuts = (findings(update_ledger(docs, ledger, rules), rules)
            .withColumn("from", F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0)))
            .groupBy("blob")
            .agg(F.max("end").alias("rest"),
                 F.sort_array(F.collect_list(F.when(F.expr("start > `from` or `from` = 0"),
                                                    F.struct("from", "start")))).alias("clean")))
    clean = F.transform("clean", lambda c: F.substring(F.col("doc.text"), (c["from"] + 1).cast("int"),
                                                       (c["start"] - c["from"]).cast("int")))
    masked = F.concat(F.array_join(clean, MASK), F.lit(MASK),
                      F.expr("substring(doc.text, cast(rest + 1 as int))"))
    rows = (docs.select(packed(docs), blob_id(text_or_empty()).alias("blob")).join(cuts, "blob", "left")
            .withColumn("doc", F.col("doc").withField("text", F.when(F.col("rest").isNull(), F.col("doc.text"))
                                                      .otherwise(masked))))
    return unpacked(rows, docs)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    return scan_documents(read_documents(spark, data_dir), fresh_dir(spark, "secret-ledger"))
