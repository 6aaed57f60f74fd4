"""Metrics on worked examples, running totals and sketches against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from bidlens.operators import metrics as M
from bidlens.operators import sketches as S
from bidlens.operators.ordered import running_totals


def _hard(spark):
    # TN 4, FP 2, FN 1, TP 3 for model 'm'.
    rows = [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)] + [(1.0, 1.0)] * 3
    return spark.createDataFrame([("m", a, b) for a, b in rows], "model string, label double, prediction double")


def test_hard_prediction_metrics(spark):
    counts = M.confusion_counts(_hard(spark))
    cm = {(r["label"], r["prediction"]): r["n"] for r in M.confusion_matrix(counts).collect()}
    assert cm == {(0.0, 0.0): 4, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 3}
    assert M.accuracy(counts).first()["accuracy"] == pytest.approx(0.7)
    w = M.weighted_metrics(counts).first()
    assert w["weighted_precision"] == pytest.approx(0.72)
    assert w["weighted_recall"] == pytest.approx(0.7)
    rec = {r["label"]: r["recall"] for r in M.recall_by_label(counts).collect()}
    assert rec == pytest.approx({1.0: 0.75, 0.0: 4 / 6})
    f = {r["beta"]: r["f_measure"] for r in M.weighted_f_measure(counts).collect()}
    assert f[0.5] == pytest.approx(0.711538, abs=1e-6) and f[1.0] == pytest.approx(0.703030, abs=1e-6)


def test_threshold_curves_on_scores(spark):
    pairs = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0)]
    df = spark.createDataFrame([("m", s, y) for s, y in pairs], "model string, score double, label double")
    curve = M.threshold_counts(df)
    assert M.area_under_roc(curve).first()["area_under_roc"] == pytest.approx(0.833333, abs=1e-6)
    assert M.area_under_pr(curve).first()["area_under_pr"] == pytest.approx(0.847222, abs=1e-6)
    prf = {r["score"]: r for r in M.precision_recall_f(curve).collect()}
    assert [prf[t]["precision"] for t in (0.9, 0.8, 0.4, 0.3, 0.1)] == pytest.approx([1, 2 / 3, 3 / 4, 3 / 5, 1 / 2])
    assert [prf[t]["recall"] for t in (0.9, 0.8, 0.4, 0.3, 0.1)] == pytest.approx([1 / 3, 2 / 3, 1, 1, 1])
    assert [prf[t]["f1"] for t in (0.9, 0.8, 0.4, 0.3, 0.1)] == pytest.approx([1 / 2, 2 / 3, 6 / 7, 3 / 4, 2 / 3])
    best = M.best_f1(curve).first()
    assert best["threshold"] == 0.4 and best["f1"] == pytest.approx(6 / 7)


def test_area_without_negatives_is_null(spark):
    df = spark.createDataFrame([("m", 0.5, 1.0), ("m", 0.2, 1.0)], "model string, score double, label double")
    assert M.area_under_roc(M.threshold_counts(df)).first()["area_under_roc"] is None


def test_running_totals_match_cumulative_sums(spark):
    rng = random.Random(7)
    rows = [(g, float(i), rng.randint(0, 5)) for g in ("a", "b", "c") for i in rng.sample(range(5000), 700)]
    df = spark.createDataFrame(rows, "g string, o double, v long")
    got = {(r["g"], r["o"]): r["cum_v"] for r in running_totals(df, ["g"], [F.col("o").desc()], ["v"]).collect()}
    for g in ("a", "b", "c"):
        total = 0
        for _, o, v in sorted((r for r in rows if r[0] == g), key=lambda r: -r[1]):
            total += v
            assert got[(g, o)] == total


def test_approximate_roc_close_to_exact(spark):
    rng = random.Random(3)
    rows = []
    for i in range(20000):
        y = 1.0 if rng.random() < 0.1 else 0.0
        rows.append(("m", round(min(1.0, max(0.0, rng.gauss(0.5 + 0.2 * y, 0.2))), 4), y))
    df = spark.createDataFrame(rows, "model string, score double, label double")
    exact = M.area_under_roc(M.threshold_counts(df)).first()["area_under_roc"]
    approx = M.approx_area_under_roc(df).first()["area_under_roc"]
    assert abs(exact - approx) < 0.01


def test_frequent_items_bounds(spark):
    rng = random.Random(5)
    values = ["hot"] * 3000 + [f"v{rng.randint(0, 2000)}" for _ in range(7000)] + ["warm"] * 500
    df = spark.createDataFrame([(v,) for v in values], "p string").repartition(6)
    n, e = len(values), 0.001
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    est = {r["p"]: r["n_estimate"] for r in S.frequent_items(df, "p", e).collect()}
    for v, c in exact.items():
        if c > e * n:
            assert v in est
        if v in est:
            assert abs(est[v] - c) <= e * n
    freq = {r["p"] for r in S.frequent_values(df, "p", 400, e).collect()}
    assert {"hot", "warm"} <= freq


def test_distinct_and_quantiles(spark):
    df = spark.createDataFrame([(str(i % 997), float(i)) for i in range(20000)] + [(None, None), (None, float("nan"))],
                               "a string, x double")
    est = S.approximate_distinct(df, ["a"]).first()["n_distinct_estimate"]
    assert abs(est - 997) <= 0.05 * 997
    qs = {r["p"]: r["q"] for r in S.approximate_quantiles(df, "x", [0.5, 0.99]).collect()}
    assert abs(qs[0.5] - 10000) <= 0.001 * 20000 + 1
    assert abs(qs[0.99] - 19800) <= 0.001 * 20000 + 1
    assert math.isfinite(qs[0.99])
