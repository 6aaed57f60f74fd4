"""Encoders, models and vector jobs: properties, closed forms and round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from bidlens.plans import vectors as V


def test_naive_bayes_matches_closed_form(spark):
    # Label-0 rows (2,0), (0,1), (0,3) and label-1 rows (1,0), (3,2), weighted 0.015 / 0.985.
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors

    rows = [(0.0, 0.015, Vectors.dense(2, 0)), (0.0, 0.015, Vectors.dense(0, 1)), (0.0, 0.015, Vectors.dense(0, 3)),
            (1.0, 0.985, Vectors.dense(1, 0)), (1.0, 0.985, Vectors.dense(3, 2))]
    df = spark.createDataFrame(rows, ["label_d", "weights", "features"])
    nb = NaiveBayes(labelCol="label_d", weightCol="weights", smoothing=1.0, modelType="multinomial").fit(df)
    assert list(nb.pi) == pytest.approx([-1.346, -0.3015], abs=1e-3)
    assert nb.theta.toArray()[0] == pytest.approx([-0.7076, -0.6789], abs=1e-3)
    assert nb.theta.toArray()[1] == pytest.approx([-0.4708, -0.9796], abs=1e-3)


def test_pca_matches_numpy(spark, sf001):
    rows = V.pca(spark, sf001).collect()
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").where(F.col("embedding").isNotNull()).collect()
    lengths = {}
    for r in emb:
        lengths[len(r["embedding"])] = lengths.get(len(r["embedding"]), 0) + 1
    d = max(lengths, key=lambda n: (lengths[n], n))
    by_id = {r["vec_id"]: np.array(r["embedding"], dtype=np.float64) for r in emb if len(r["embedding"]) == d}
    x = np.stack(list(by_id.values()))
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:10]]
    got = {r["vec_id"]: np.array(r["projection"]) for r in rows}
    proj = {k: v @ top for k, v in by_id.items()}
    signs = None
    for k in got:
        if signs is None:
            signs = np.sign(got[k]) * np.sign(proj[k])
        assert np.allclose(got[k], proj[k] * signs, rtol=1e-6, atol=1e-8)


def test_standard_scale_matches_numpy(spark, sf001):
    rows = {r["vec_id"]: np.array(r["scaled"]) for r in V.standard_scale(spark, sf001).collect()}
    emb = {r["vec_id"]: np.array(r["embedding"], dtype=np.float64)
           for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r["embedding"] is not None}
    ids = list(rows)
    x = np.stack([emb[i] for i in ids])
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    expected = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    assert np.allclose(np.stack([rows[i] for i in ids]), expected, rtol=1e-9, atol=1e-9)


def test_slice_and_binarize(spark, sf001):
    sliced = {r["vec_id"]: r["sliced"] for r in V.slice_vector(spark, sf001).collect()}
    binary = {r["vec_id"]: r["binary"] for r in V.binarize(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect():
        e = r["embedding"]
        if e is None or len(e) <= 63:
            assert sliced[r["vec_id"]] is None
        else:
            assert sliced[r["vec_id"]] == pytest.approx([e[0], e[7], e[31], e[63]])
        if e is not None:
            assert binary[r["vec_id"]] == [1.0 if (x is not None and x == x and x > 0) else 0.0 for x in e]
