"""Scoring and k-means jobs against a numpy brute force."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from quillspark.operators.model import CentreModel, ModelError
from quillspark.plans import clustering as C
from tests import brute


def _archive_texts(data_dir):
    rows = duckdb.sql(
        f"SELECT file_name, line_no, batch_id, value FROM read_parquet('{data_dir}/archive_lines.parquet')"
    ).fetchall()
    out = []
    for file_name, line_no, batch_id, value in rows:
        doc = brute.strict_object(value)
        if doc is not None and isinstance(doc.get("text"), str):
            out.append((file_name, line_no, batch_id, doc.get("id"), doc["text"]))
    return out


def _centres(data_dir, model_id="bigram-k10-a"):
    rows = duckdb.sql(
        f"SELECT cluster, center FROM read_parquet('{data_dir}/model_centres.parquet') "
        f"WHERE model_id = '{model_id}' ORDER BY cluster").fetchall()
    return np.array([c for _, c in rows])


@pytest.fixture(scope="module")
def brute_assignment(sf_small):
    centres = _centres(sf_small)
    texts = _archive_texts(sf_small)
    return centres, texts, {(f, n): brute.nearest(brute.vector(t), centres) for f, n, _, _, t in texts}


def test_assign_nearest_centre(spark, sf_small, brute_assignment):
    _, _, want = brute_assignment
    got = {(r["file_name"], r["line_no"]): (r["cluster"], r["distance"])
           for r in C.assign_nearest_centre(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    for k, (cluster, dist) in want.items():
        assert got[k][0] == cluster
        assert got[k][1] == pytest.approx(dist, rel=1e-9, abs=1e-6)


def test_cluster_sizes_and_cost(spark, sf_small, brute_assignment):
    centres, _, want = brute_assignment
    sizes = {r["cluster"]: r["posts"] for r in C.cluster_sizes(spark, sf_small).collect()}
    counts = np.bincount([c for c, _ in want.values()], minlength=len(centres))
    assert sizes == {j: int(counts[j]) for j in range(len(centres))}
    cost = {r["cluster"]: (r["posts"], r["cost"]) for r in C.cluster_cost(spark, sf_small).collect()}
    assert cost[None][0] == len(want)
    assert cost[None][1] == pytest.approx(sum(d for _, d in want.values()), rel=1e-9)


def test_kmeans_one_step(spark, sf_small, brute_assignment):
    centres, texts, want = brute_assignment
    sums = np.zeros_like(centres)
    n = np.zeros(len(centres))
    for f, line, _, _, t in texts:
        j, _ = want[(f, line)]
        sums[j] += brute.vector(t)
        n[j] += 1
    got = {r["cluster"]: r for r in C.kmeans_one_step(spark, sf_small).collect()}
    for j in range(len(centres)):
        assert got[j]["posts"] == n[j]
        expected = sums[j] / n[j] if n[j] else centres[j]
        assert np.allclose(got[j]["center"], expected, rtol=1e-9, atol=1e-9)


def test_first_texts_by_cluster(spark, sf_small, brute_assignment):
    centres, texts, _ = brute_assignment
    first = sorted(texts, key=lambda r: (r[2], r[0], r[1]))[:100]
    got = C.first_texts_by_cluster(spark, sf_small).orderBy("seq").collect()
    assert [r["text"] for r in got] == [t for *_, t in first]
    assert [r["cluster"] for r in got] == [brute.nearest(brute.vector(t), centres)[0] for *_, t in first]


def test_model_validation(spark, sf_small):
    with pytest.raises(ModelError):
        C.saved_model(spark, sf_small, "no-such-model")
    with pytest.raises(ModelError):
        CentreModel([[0.0, float("nan")]], num_features=2)
    with pytest.raises(ModelError):
        CentreModel([[0.0, 1.0], [1.0]], num_features=2)
    model = C.saved_model(spark, sf_small, "bigram-k10-b")
    assert model.k == 4
    with pytest.raises(ModelError):
        C.cluster_filter(spark, sf_small, "bigram-k10-b", cluster=4)
    rows = C.load_cluster_model(spark, sf_small, "bigram-k10-b").collect()
    assert [r["cluster"] for r in rows] == [0, 1, 2, 3]
    assert rows[0]["norm2"] == pytest.approx(sum(x * x for x in rows[0]["center"]))


def test_save_modes(spark, sf_small, scratch):
    path = f"{scratch}/model"
    first = C.save_cluster_model(spark, sf_small, path=path).collect()
    assert {r["bigram_unit"] for r in first} == {"code_point"} and {r["hash_seed"] for r in first} == {42}
    with pytest.raises(ModelError):
        C.save_cluster_model(spark, sf_small, "bigram-k10-b", path=path)
    kept = C.save_cluster_model(spark, sf_small, "bigram-k10-b", path=path, mode="ignore").collect()
    assert len(kept) == 10
    replaced = C.save_cluster_model(spark, sf_small, "bigram-k10-b", path=path, mode="overwrite").collect()
    assert len(replaced) == 4


def test_training_invariants(spark, sf_tiny):
    out = C.train_text_clusters(spark, sf_tiny, max_iter=20).collect()
    texts = _archive_texts(sf_tiny)
    assert 1 <= len(out) <= 10
    assert sum(r["size"] for r in out) == len(texts)
    centres = np.array([r["center"] for r in out])
    members = {j: [] for j in range(len(out))}
    for *_, t in texts:
        v = brute.vector(t)
        members[brute.nearest(v, centres)[0]].append(v)
    for r in out:
        assert len(members[r["cluster"]]) == r["size"]
        if r["size"]:
            assert np.allclose(np.mean(members[r["cluster"]], axis=0), r["center"], atol=1e-6)
