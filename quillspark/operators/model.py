"""Saved k-means models: validation, storage and nearest-centre scoring.

A model is a small table ``(cluster, center)`` plus featurizer settings.  Its
size is k x num_features, whatever the data, so every task gets all centres,
and the scoring pass needs no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions import compute_once
from quillspark.functions.features import HASH_SEED, NUM_FEATURES
from quillspark.functions.text import CODE_POINT
from quillspark.session import ship_package

SAVE_MODES = ("error", "ignore", "overwrite")
BLOCK = 1024   # texts scored in one matrix product

MODEL_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("num_features", T.IntegerType()),
    T.StructField("bigram_unit", T.StringType()),
    T.StructField("hash_seed", T.IntegerType()),
])


class ModelError(ValueError):
    """A model is missing, malformed, or a cluster id is not in it."""


@dataclass
class CentreModel:
    """Centres ordered by cluster id, with the featurizer they expect."""

    centres: list[list[float]]
    model_id: str = "model"
    num_features: int = NUM_FEATURES
    bigram_unit: str = CODE_POINT
    hash_seed: int = HASH_SEED
    norms: list[float] = field(default_factory=list)

    def __post_init__(self) -> None:
        validate_centres(self.centres, self.num_features)
        self.norms = [math.fsum(x * x for x in c) for c in self.centres]

    @property
    def k(self) -> int:
        return len(self.centres)

    def check_cluster(self, cluster: int) -> None:
        if not 0 <= cluster < self.k:
            raise ModelError(f"cluster {cluster} is not in model {self.model_id!r} (0..{self.k - 1})")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(self.model_id, i, [float(x) for x in c], self.num_features,
                 self.bigram_unit, self.hash_seed) for i, c in enumerate(self.centres)]
        return spark.createDataFrame(rows, MODEL_SCHEMA)


def validate_centres(centres: list[list[float]], num_features: int) -> None:
    """Raise unless there is at least one centre, all of the right width and finite."""
    if not centres:
        raise ModelError("a model needs at least one centre")
    for i, c in enumerate(centres):
        if c is None or len(c) != num_features:
            raise ModelError(f"centre {i} does not have {num_features} entries")
        if any(x is None or not math.isfinite(x) for x in c):
            raise ModelError(f"centre {i} holds a missing, NaN or infinite entry")


def model_from_rows(rows: list, model_id: str, num_features: int | None = None,
                    bigram_unit: str = CODE_POINT, hash_seed: int = HASH_SEED) -> CentreModel:
    """Build a model from collected ``(cluster, center[, num_features])`` rows."""
    if not rows:
        raise ModelError(f"no saved model {model_id!r}")
    ids = sorted(r["cluster"] for r in rows)
    if ids != list(range(len(rows))):
        raise ModelError(f"model {model_id!r} has cluster ids {ids}, not 0..{len(rows) - 1}")
    width = num_features
    if width is None:
        stated = {r.get("num_features", len(r["center"] or [])) for r in rows}
        if len(stated) != 1:
            raise ModelError(f"the centres of model {model_id!r} state different widths: {sorted(stated, key=str)}")
        width = stated.pop()
    ordered = sorted(rows, key=lambda r: r["cluster"])
    return CentreModel([list(r["center"]) if r["center"] is not None else None for r in ordered],
                       model_id=model_id, num_features=width,
                       bigram_unit=bigram_unit, hash_seed=hash_seed)


def load_model(centres: DataFrame, model_id: str) -> CentreModel:
    """Read one model's centres.  The centre table is bounded (k rows)."""
    rows_df = centres.where(F.col("model_id") == model_id)
    cols = [c for c in ("cluster", "center", "num_features", "bigram_unit", "hash_seed")
            if c in centres.columns]
    rows = rows_df.select(*cols).collect()
    unit = rows[0]["bigram_unit"] if rows and "bigram_unit" in cols else CODE_POINT
    seed = rows[0]["hash_seed"] if rows and "hash_seed" in cols else HASH_SEED
    if seed != HASH_SEED:
        raise ModelError(f"model {model_id!r} was featurized with hash seed {seed}")
    return model_from_rows([r.asDict() for r in rows], model_id, bigram_unit=unit)


def scored_blocks(buckets: pa.Array, centres: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Count vectors block by block: first row, counts, squared norms, nearest centres and squared distances.

    ||x - c||^2 = ||x||^2 - 2 x.c + ||c||^2, where one matrix product gives x.c
    for all texts of a block and all centres.  The lowest of equal centres is nearest.
    """
    width, norms = centres.shape[1], (centres ** 2).sum(1)
    # Equal centres must score equally, to the last bit: all but the first are left out.
    first = np.sort(np.unique(centres, axis=0, return_index=True)[1])
    ends, terms = buckets.offsets.to_numpy(), buckets.values.to_numpy(zero_copy_only=False)
    for at in range(0, len(buckets), BLOCK):
        bounds = ends[at:at + BLOCK + 1]
        rows = len(bounds) - 1
        row = np.repeat(np.arange(rows), np.diff(bounds))
        counts = np.bincount(row * width + terms[bounds[0]:bounds[-1]], minlength=rows * width).reshape(rows, width).astype(float)
        squares = (counts ** 2).sum(1)
        away = squares[:, None] - 2 * counts @ centres[first].T + norms[first]
        best = away.argmin(1)
        yield at, counts, squares, first[best], away[np.arange(rows), best]


def nearest_centres(buckets: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (the lowest of equal ones) and squared distance of each count vector."""
    cluster, distance = np.zeros(len(buckets), np.int32), np.zeros(len(buckets))
    for at, _, _, nearest, away in scored_blocks(buckets, centres):
        cluster[at:at + len(nearest)], distance[at:at + len(nearest)] = nearest, away
    return cluster, distance


def assign(df: DataFrame, buckets_col: str, model: CentreModel,
           cluster_col: str = "cluster", distance_col: str = "distance") -> DataFrame:
    """Add the nearest cluster and its squared distance to each row.

    Texts are scored in blocks (see ``nearest_centres``), so each is passed over
    once however many centres there are.  The centres travel with the function,
    not in the plan.
    """
    ship_package(df.sparkSession)
    centres = np.array(model.centres)

    @F.arrow_udf("struct<cluster: int, distance: double>")
    def score(buckets: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in nearest_centres(buckets, centres)], ["cluster", "distance"])

    scored = compute_once(df, {"_nearest": score(F.coalesce(F.col(buckets_col), F.array().cast("array<int>")))})
    return scored.select(*[F.col(f"`{c}`") for c in df.columns], F.col("_nearest.cluster").alias(cluster_col),
                         F.col("_nearest.distance").alias(distance_col))
