"""Turn raw documents into packed training sequences, stage by stage.

Documents of poor quality and toxic ones go, one document of each group of
near duplicates stays, secrets are masked, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillspark.llm import near_duplicates, packing, quality_model, secret_scan, toxicity
from quillspark.llm.documents import read_corpus_table, read_documents, text_or_empty
from quillspark.session import fresh_dir


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score reaches the threshold."""
    model = quality_model.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(quality_model.score(text_or_empty(), model) >= quality_model.ACCEPT)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the threshold."""
    model = toxicity.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(text_or_empty(), model) < toxicity.REJECT)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.mask_secrets(docs, fresh_dir(spark, "secret-ledger"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in token sequences of fixed length; ``ids`` holds the tokens of each piece."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, "stage-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
