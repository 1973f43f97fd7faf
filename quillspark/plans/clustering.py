"""Jobs that featurize posts, score them against saved models, and train."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions.features import HASH_SEED, NUM_FEATURES, bucket_array
from quillspark.functions.text import CODE_POINT
from quillspark.operators import clustering as KM
from quillspark.operators.model import (
    MODEL_SCHEMA, SAVE_MODES, CentreModel, ModelError, assign, load_model)
from quillspark.operators.ranking import ranked_top, top_per_group
from quillspark.session import fresh_dir, stored
from quillspark.sources.archive import ARCHIVE_ORDER, earliest_copy_per_id, posts_with_text
from quillspark.sources.files import folder_names, path_exists
from quillspark.tables import ARCHIVE_LINES, FEED_POSTS, MODEL_CENTRES, read_table

log = logging.getLogger(__name__)

DEFAULT_MODEL = "bigram-k10-a"
# Default training settings: ten clusters, at most 100 rounds.
TRAIN_K = 10
TRAIN_MAX_ITER = 100


def saved_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> CentreModel:
    """Load and validate one model from the data folder's centre table."""
    return load_model(read_table(spark, data_dir, MODEL_CENTRES), model_id)


def with_buckets(df: DataFrame, text_col: str, model: CentreModel | None = None,
                 out_col: str = "buckets") -> DataFrame:
    width = model.num_features if model else NUM_FEATURES
    unit = model.bigram_unit if model else CODE_POINT
    return df.withColumn(out_col, bucket_array(F.col(text_col), width, unit))


def archive_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid archive lines with string text; copies each count."""
    return posts_with_text(read_table(spark, data_dir, ARCHIVE_LINES))


def archive_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id with string text, from its earliest line."""
    return earliest_copy_per_id(archive_text_rows(spark, data_dir), ["text"])


def feed_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_POSTS).where(F.col("text").isNotNull())


def _cluster_ids(spark: SparkSession, model: CentreModel) -> DataFrame:
    return spark.range(model.k).select(F.col("id").cast("int").alias("cluster"))


# ---------------------------------------------------------------- models


def load_cluster_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """A saved model's centres by cluster id, with squared norms; fails if unusable."""
    table = read_table(spark, data_dir, MODEL_CENTRES).where(F.col("model_id") == model_id)
    saved_model(spark, data_dir, model_id)  # raises when ids, widths or values are wrong
    norm2 = F.aggregate("center", F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)
    return table.select("cluster", "center", norm2.alias("norm2")).orderBy("cluster")


def save_model(spark: SparkSession, model: CentreModel, path: str, mode: str = "error") -> bool:
    """Write a model folder; returns False when ``ignore`` kept an existing one.

    ``error`` refuses to touch an existing model, ``ignore`` leaves it as it
    is, ``overwrite`` replaces it.  Centres are stored with their cluster ids
    and the featurizer settings they need.  Every save adds a version of its
    own, which counts once it is complete, so readers find the old model until
    then, and also if the write fails.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    newest = latest_version(spark, path)
    exists = newest > 0
    if exists and mode == "error":
        raise ModelError(f"a model is already saved at {path}")
    if exists and mode == "ignore":
        log.warning("kept the model already saved at %s", path)
        return False
    # An attempt that failed may have left its folder; it was never read, so it is written over.
    model.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/version={newest + 1}")
    return True


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest complete version of the model saved at ``path``; 0 without one."""
    return max([int(name.removeprefix("version=")) for name in folder_names(spark, path)
                if name.startswith("version=") and path_exists(spark, f"{path}/{name}/_SUCCESS")], default=0)


def read_saved_model(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a saved model."""
    newest = latest_version(spark, path)
    if not newest:
        raise ModelError(f"no model is saved at {path}")
    return spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/version={newest}").orderBy("model_id", "cluster")


def save_cluster_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                       path: str | None = None, mode: str = "error") -> DataFrame:
    """Save a model with its settings (refusing to overwrite by default), read it back."""
    target = path or fresh_dir(spark, "model")
    save_model(spark, saved_model(spark, data_dir, model_id), target, mode)
    return read_saved_model(spark, target)


# ---------------------------------------------------------------- scoring


def assigned_archive(spark: SparkSession, data_dir: str, model: CentreModel,
                     distinct: bool = False) -> DataFrame:
    rows = archive_distinct_posts(spark, data_dir) if distinct else archive_text_rows(spark, data_dir)
    return assign(with_buckets(rows, "text", model), "buckets", model)


def assign_nearest_centre(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Nearest centre and squared distance for every archive post with text."""
    model = saved_model(spark, data_dir, model_id)
    return assigned_archive(spark, data_dir, model).select(
        "file_name", "line_no", "cluster", "distance")


def cluster_filter(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                   cluster: int = 0) -> DataFrame:
    """Archive posts whose nearest centre is ``cluster`` (which must exist)."""
    model = saved_model(spark, data_dir, model_id)
    model.check_cluster(cluster)
    return (assigned_archive(spark, data_dir, model).where(F.col("cluster") == cluster)
            .select("file_name", "line_no", "id", "text"))


def cluster_sizes(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Posts nearest to each centre (empty clusters included) and their share."""
    model = saved_model(spark, data_dir, model_id)
    counts = assigned_archive(spark, data_dir, model).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("posts"))
    sizes = _cluster_ids(spark, model).join(counts, "cluster", "left").fillna(0, ["posts"])
    # One row per cluster: the total is a window over k rows.
    total = F.sum("posts").over(Window.partitionBy())
    return sizes.select("cluster", "posts",
                        F.coalesce(F.try_divide("posts", total), F.lit(0.0)).alias("share"))


def cluster_cost(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per-cluster posts and summed squared distance, plus a null-cluster total."""
    model = saved_model(spark, data_dir, model_id)
    rows = assigned_archive(spark, data_dir, model).select(
        "cluster", F.lit(1).alias("n"), "distance")
    # One zero-weight row per cluster keeps empty clusters in the rollup.
    zeros = _cluster_ids(spark, model).select("cluster", F.lit(0).alias("n"),
                                              F.lit(0.0).alias("distance"))
    return rows.unionByName(zeros).rollup("cluster").agg(
        F.sum("n").cast("bigint").alias("posts"), F.sum("distance").alias("cost"))


def cluster_language_mix(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Posts per (cluster, author language) and their share of the cluster."""
    model = saved_model(spark, data_dir, model_id)
    mix = assigned_archive(spark, data_dir, model).groupBy(
        "cluster", F.col("user_lang").alias("lang")).agg(F.count(F.lit(1)).alias("posts"))
    # The window runs over the aggregated (cluster, language) rows only.
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("cluster"))
    return mix.select("cluster", "lang", "posts", share.alias("share_of_cluster"))


def cluster_outliers(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                     n: int = 20) -> DataFrame:
    """Per cluster, the n distinct posts farthest from their centre."""
    model = saved_model(spark, data_dir, model_id)
    scored = assigned_archive(spark, data_dir, model, distinct=True)
    top = top_per_group(scored, ["cluster"], [F.col("distance").desc(), F.col("id").asc()], n)
    return top.select("cluster", "rank", "id", "distance")


def cluster_example_texts(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                          n: int = 100) -> DataFrame:
    """Per cluster, the n distinct posts with the smallest ids."""
    model = saved_model(spark, data_dir, model_id)
    scored = assigned_archive(spark, data_dir, model, distinct=True)
    top = top_per_group(scored, ["cluster"], [F.col("id").asc()], n)
    return top.select("cluster", "rank", "id", "text")


def first_texts_by_cluster(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                           n: int = 100) -> DataFrame:
    """The first n archive texts overall, each with its nearest cluster."""
    model = saved_model(spark, data_dir, model_id)
    rows = archive_text_rows(spark, data_dir).select(*ARCHIVE_ORDER, "text")
    first = ranked_top(rows, [F.col(c).asc() for c in ARCHIVE_ORDER], n, "seq")
    return assign(with_buckets(first, "text", model), "buckets", model).select(
        "cluster", "seq", "text")


def cluster_drift_feed_vs_archive(spark: SparkSession, data_dir: str,
                                  model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Each cluster's share of feed posts minus its share of archive posts."""
    model = saved_model(spark, data_dir, model_id)
    archive_side = assigned_archive(spark, data_dir, model).select(
        "cluster", F.lit(1).alias("a"), F.lit(0).alias("f"))
    feed = assign(with_buckets(feed_text_rows(spark, data_dir), "text", model), "buckets", model)
    feed_side = feed.select("cluster", F.lit(0).alias("a"), F.lit(1).alias("f"))
    zeros = _cluster_ids(spark, model).select("cluster", F.lit(0).alias("a"), F.lit(0).alias("f"))
    counts = archive_side.unionByName(feed_side).unionByName(zeros).groupBy("cluster").agg(
        F.sum("a").alias("a"), F.sum("f").alias("f"))
    # One row per cluster: side totals are windows over k rows.
    everything = Window.partitionBy()
    a_share = F.coalesce(F.try_divide("a", F.sum("a").over(everything)), F.lit(0.0))
    f_share = F.coalesce(F.try_divide("f", F.sum("f").over(everything)), F.lit(0.0))
    return counts.select("cluster", a_share.alias("archive_share"), f_share.alias("feed_share"),
                         (f_share - a_share).alias("drift"))


# ---------------------------------------------------------------- k-means


def _persisted_archive_vectors(spark: SparkSession, data_dir: str, model: CentreModel | None):
    vectors = with_buckets(archive_text_rows(spark, data_dir), "text", model).select("buckets")
    return vectors.persist(StorageLevel.MEMORY_AND_DISK)


CENTRES_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("posts", T.LongType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])


def kmeans_one_step(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """One assignment-and-update round from a saved model's centres."""
    model = saved_model(spark, data_dir, model_id)
    vectors = with_buckets(archive_text_rows(spark, data_dir), "text", model)
    result = KM.lloyd_round(vectors, "buckets", model)
    rows = [(j, result.posts[j], result.model.centres[j]) for j in range(model.k)]
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


def kmeans_from_given_centres(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                              max_rounds: int = 100) -> DataFrame:
    """Lloyd rounds from a saved model until assignments settle or max_rounds."""
    model = saved_model(spark, data_dir, model_id)
    vectors = with_buckets(archive_text_rows(spark, data_dir), "text", model).select("buckets")
    last, rounds = KM.iterate_from(stored(vectors, "vectors"), "buckets", model, max_rounds)
    schema = T.StructType(CENTRES_SCHEMA.fields + [
        T.StructField("cost", T.DoubleType()), T.StructField("rounds", T.IntegerType())])
    rows = [(j, last.posts[j], last.model.centres[j], last.cost[j], rounds) for j in range(model.k)]
    return spark.createDataFrame(rows, schema)


def train_model(spark: SparkSession, vectors: DataFrame, k: int = TRAIN_K,
                max_iter: int = TRAIN_MAX_ITER, seed: int = 42, model_id: str = "trained",
                num_features: int = NUM_FEATURES, unit: str = CODE_POINT) -> tuple[CentreModel | None, list[int]]:
    """Fit k-means until no centre moves (or ``max_iter``); also return each cluster's size.

    There is no model without vectors.
    """
    if vectors.isEmpty():
        return None, []
    centres, _ = KM.train_kmeans(vectors, "buckets", k, max_iter, seed, num_features)
    model = CentreModel(centres, model_id, num_features, unit, HASH_SEED)
    sizes = {r["cluster"]: r["count"] for r in
             assign(vectors, "buckets", model).groupBy("cluster").count().collect()}
    return model, [sizes.get(j, 0) for j in range(model.k)]


def train_text_clusters(spark: SparkSession, data_dir: str, k: int = TRAIN_K,
                        max_iter: int = TRAIN_MAX_ITER, seed: int = 42,
                        path: str | None = None, mode: str = "error",
                        examples: int = 100) -> DataFrame:
    """Train k-means on archive texts, save the model, list example texts.

    Returns one row per centre with the number of training rows nearest it; none,
    and no saved model, without a text to train on.
    """
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("center", T.ArrayType(T.DoubleType())),
                           T.StructField("size", T.LongType())])
    vectors = _persisted_archive_vectors(spark, data_dir, None)
    try:
        model, posts = train_model(spark, vectors, k, max_iter, seed)
    finally:
        vectors.unpersist()
    if model is None:
        return spark.createDataFrame([], schema)
    target = path or fresh_dir(spark, "trained-model")
    save_model(spark, model, target, mode)
    # Example texts per cluster: the posts with the smallest ids, at most
    # ``examples`` per cluster (k x examples rows reach the driver).
    scored = assigned_archive(spark, data_dir, model, distinct=True)
    for row in top_per_group(scored, ["cluster"], [F.col("id").asc()], examples).select(
            "cluster", "rank", "text").orderBy("cluster", "rank").collect():
        log.info("cluster %s example %s: %s", row["cluster"], row["rank"], row["text"])
    return spark.createDataFrame(
        [(j, model.centres[j], posts[j]) for j in range(model.k)], schema)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, k_from: int = 2, k_to: int = 10,
                     max_iter: int = TRAIN_MAX_ITER, seed: int = 42) -> DataFrame:
    """Training cost (sum of squared distances) of k-means for each k; no rows without texts."""
    vectors = _persisted_archive_vectors(spark, data_dir, None)
    rows = []
    try:
        for k in [] if vectors.isEmpty() else range(k_from, k_to + 1):
            centres, cost = KM.train_kmeans(vectors, "buckets", k, max_iter, seed, NUM_FEATURES)
            rows.append((k, len(centres), cost))
    finally:
        vectors.unpersist()
    schema = T.StructType([T.StructField("k", T.IntegerType()),
                           T.StructField("centres", T.IntegerType()),
                           T.StructField("cost", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def refresh_cluster_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, k: int = TRAIN_K,
                          max_iter: int = TRAIN_MAX_ITER, seed: int = 42, path: str | None = None) -> DataFrame:
    """Retrain on all but the archive's newest day, and compare with the saved model on that day.

    A new model is saved, under an id of its own, only if it costs less: the mean
    squared distance of the newest day's posts to their nearest centre.
    """
    from quillspark.plans.archive import utc_date
    saved = saved_model(spark, data_dir, model_id)
    rows = archive_text_rows(spark, data_dir).select(utc_date(F.col("landed_at")).alias("day"), "text")
    rows = stored(with_buckets(rows, "text", saved).select("day", "buckets"), "refresh-vectors")
    newest = rows.agg(F.max("day")).first()[0]
    test, older = rows.where(F.col("day") == newest), rows.where(F.col("day") < newest)
    models = {"saved": saved}
    if not older.isEmpty():
        models["new"], _ = train_model(spark, older, k, max_iter, seed, f"{model_id}-{newest}",
                                       saved.num_features, saved.bigram_unit)
    costs = {name: assign(test, "buckets", model).agg(F.count("*"), F.avg("distance")).first()
             for name, model in models.items()}
    # "saved" comes first and so wins a tie.
    best = min(models, key=lambda name: costs[name][1] or 0.0)
    if best == "new":
        save_model(spark, models["new"], path or fresh_dir(spark, "refreshed-model"))
    return spark.createDataFrame([(name, n, cost, name == best) for name, (n, cost) in costs.items()],
                                 "model string, test_rows bigint, cost double, chosen boolean")
