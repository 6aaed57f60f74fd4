"""The training log, earlier behaviour and score calibration against plain Python, on made-up rows."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bidlens.operators.calibration import calibrate_scores
from bidlens.operators.training_log import click_history, training_log
from bidlens.plans import training_jobs
from bidlens.plans.evaluation import calibrate_scores as calibrate_scores_job

LOG = "impid string, os string, timestamp bigint, label boolean, user string, publisher string"


def test_times_and_dates(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = {1776548836999: (1776548836, "2026-04-18"), 99999999999: (99999999999, "5138-11-16"), 100000000000: (100000000, "1973-03-03"),
                 0: (0, "1970-01-01"), -1: (-1, "1969-12-31"), -62135596800: (-62135596800, "0001-01-01"), -62135596801: (-62135596801, None),
                 2**63 - 1: ((2**63 - 1) // 1000, None), -(2**63): (-(2**63), None), 253402300799999: (253402300799, "9999-12-31"),
                 253402300800000: (253402300800, None), None: (None, None)}
        df = spark.createDataFrame([(str(i), None, t, None, " U", "") for i, t in enumerate(times)], LOG)
        got = {int(r.impid): (r.timestamp, r.date, r.user, r.publisher) for r in
               training_log(df.union(df)).withColumn("date", F.col("event_date").cast("string")).collect()}
        assert got == {i: (*v, " U", "") for i, v in enumerate(times.values())}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_training_log_has_each_impression_once_and_prunes_dates(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    log = training_jobs.prepare_training_log(spark, sf0001)
    assert log.columns == [*raw.columns, "event_date"]
    assert log.count() == log.select("impid").distinct().count() == raw.select("impid").distinct().count()
    kept = log.drop("event_date", "timestamp")
    assert kept.exceptAll(raw.drop("timestamp").distinct()).isEmpty()
    day = log.where(F.col("event_date") == datetime.date(2026, 4, 10))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert {f.split("event_date=")[1][:10] for f in day.inputFiles()} >= {"2026-04-10"} and day.count() > 0


def _history(rows):
    out = {}
    for i, _, t, _, *own in rows:
        counts = []
        for place, value in zip((4, 5), own):
            if value is None or t is None:
                counts += [None, None]
            else:
                earlier = [r for r in rows if r[place] == value and r[2] is not None and r[2] < t]
                counts += [len(earlier), sum(r[3] is True for r in earlier)]
        out[i] = tuple(counts)
    return out


def test_click_history(spark):
    rng = random.Random(2)
    rows = [(f"i{n}", "x", rng.choice([None, *range(40)]), rng.choice([True, False, None]), rng.choice([None, "", "a", "A", "a ", "b"]),
             rng.choice([None, *["hot"] * 6, "p", "q"])) for n in range(500)]
    got = click_history(spark.createDataFrame(rows, LOG).repartition(5))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _history(rows)
    assert click_history(spark.createDataFrame([], LOG)).collect() == []


def _pooled(points):
    """Rising function closest to the labels: neighbouring scores are pooled while they fall."""
    sums = defaultdict(lambda: [0, 0])
    for score, label in points:
        sums[score][0] += label
        sums[score][1] += 1
    pools = []
    for score in sorted(sums):
        pools.append([*sums[score], [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            clicks, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + clicks, pools[-1][1] + n, pools[-1][2] + scores]
    return {s: (sums[s][1], c / n) for c, n, scores in pools for s in scores}


def test_calibration(spark, sf0001):
    rng = random.Random(3)
    points = {"known": [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)], "fine": [(x := rng.random(), int(rng.random() < x / 3)) for _ in range(3000)],
              "ties": [(x := rng.randrange(20) / 20, int(rng.random() < x)) for _ in range(900)], "one": [(0.5, 1)] * 3}
    df = spark.createDataFrame([(m, float(s), float(y)) for m, p in points.items() for s, y in p], "model string, score double, label double")
    got = defaultdict(dict)
    for r in calibrate_scores(df.repartition(7)).collect():
        got[r.model][r.score] = (r.n_rows, pytest.approx(r.probability, abs=1e-12))
    assert got == {m: _pooled(p) for m, p in points.items()}
    assert calibrate_scores(df.limit(0)).collect() == []
    scores = spark.read.parquet(f"{sf0001}/holdout_scores.parquet")
    mean = {r[0]: r[1] for r in scores.groupBy("model").agg(F.avg("label")).collect()}
    for r in calibrate_scores_job(spark, sf0001).groupBy("model").agg((F.sum(F.expr("probability * n_rows")) / F.sum("n_rows")).alias("p")).collect():
        assert r.p == pytest.approx(mean[r.model])
