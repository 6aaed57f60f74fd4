"""Comparing, tuning and watching click models: what must hold whatever the models learn."""

import datetime

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from bidlens.functions import split_hash
from bidlens.lookups import DEFAULT_MIN_COUNT, SPLIT_SEED
from bidlens.operators import models as MO
from bidlens.operators.splits import keyed_split
from bidlens.plans import model_selection as MS
from bidlens.plans import workflows
from bidlens.plans.scoring import load_click_model, score_with_both_statistics
from bidlens.plans.training_jobs import prepare_training_log
from bidlens.operators.cleaning import CleaningStatistics
from bidlens.schema import FEATURES, IMPRESSION_JSON_SCHEMA


def _log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/ad_impressions.parquet").where("os is not null")


def test_compared_models_keep_bounded_partitions(spark, sf0001, monkeypatch):
    kept, persist = [], type(spark.range(0)).persist

    def counted(self, *args):
        out = persist(self, *args)
        kept.append([r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()])
        return out

    monkeypatch.setattr(type(spark.range(0)), "persist", counted)
    monkeypatch.setattr(MO, "DENSE_BYTES", 400 * 164 * 8)
    MS.compare_models(spark, sf0001)
    assert len(kept) > 2 and sum(kept[0]) > 1000
    assert max(n for sizes in kept for n in sizes) <= 400 + 8  # rows are dealt out in turn from each of a few partitions


def test_every_feature_is_left_out_once(spark, sf0001):
    rows = {r.left_out: r for r in MS.feature_ablation(spark, sf0001).collect()}
    assert set(rows) == {"none", "interests", *FEATURES} and len({r.test_rows for r in rows.values()}) == 1
    assert rows["none"].loss == 0 and len({r.area_under_roc for r in rows.values()}) > 3
    assert all(r.loss == pytest.approx(rows["none"].area_under_roc - r.area_under_roc) for r in rows.values())


def test_left_out_feature_has_no_part_in_the_model(spark, sf0001, monkeypatch):
    kept, cached = [], MO.cached
    monkeypatch.setattr(MO, "cached", lambda *frames: kept.append(len(frames)) or cached(*frames))
    areas = {r.left_out: r.area_under_roc for r in MS.feature_ablation(spark, sf0001).collect()}
    assert kept == [2]  # the nine trainings share one copy of the training rows and one of the test rows
    train, test = MS._split_log(spark, sf0001, DEFAULT_MIN_COUNT)
    indexer, encoder, interests, assembler, solver = MO.logistic_onehot().getStages()
    for left_out in ("bidfloor", "interests"):
        blocks = [c for c in assembler.getInputCols() if not c.startswith(left_out)]
        without = Pipeline(stages=[indexer, encoder, interests, assembler.copy({assembler.inputCols: blocks}), solver])
        scored = MS._scored(MO.fit(without, train), test, left_out=F.lit(left_out))
        assert areas[left_out] == pytest.approx(MS._areas(scored, "left_out").first()["area_under_roc"], abs=1e-6)


def test_tuned_model_is_saved(spark, sf0001, scratch):
    rows = MS.tune_click_model(spark, sf0001, model_dir=f"{scratch}/model").collect()
    assert sorted((r.regularisation, r.fold) for r in rows) == [(s, f) for s in (0.00275, 0.0275, 0.275) for f in range(3)]
    train = keyed_split(_log(spark, sf0001), "impid").where("split = 'train'")
    sizes = {r[0]: r[1] for r in train.groupBy(split_hash("impid", SPLIT_SEED) % 3).count().collect()}
    assert all(r.n_rows == sizes[r.fold] for r in rows)
    mean = {s: sum(r.area_under_roc for r in rows if r.regularisation == s) for s in {r.regularisation for r in rows}}
    best = max(mean, key=lambda s: (mean[s], s))
    assert [r.regularisation for r in rows if r.chosen] == [best] * 3
    model, stats = load_click_model(spark, f"{scratch}/model")
    assert model.stages[-1].getOrDefault("regParam") == best and stats.bidfloor_count > 0
    assert workflows.score_impressions(spark, sf0001, f"{scratch}/model").count() > 0


def test_ageing_uses_nothing_from_the_cutoff_on(spark, sf0001, scratch):
    days = {r.event_date: r for r in MS.model_ageing(spark, sf0001).collect()}
    log = prepare_training_log(spark, sf0001).where("os is not null and event_date >= '2026-04-13'")
    counts = {r[0]: (r[1], r[2]) for r in log.groupBy("event_date").agg(F.count("*"), F.count_if("label")).collect()}
    assert {d: (r.n_rows, r.n_clicks) for d, r in days.items()} == counts and min(days) >= datetime.date(2026, 4, 13)
    assert all((r.area_under_roc is None) == (r.n_clicks in (0, r.n_rows)) and 0 <= r.mean_probability <= 1 for r in days.values())
    # without the later half of the later days, the others' figures stay the same
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    raw.where("timestamp is null or timestamp < 1776384000 or timestamp > 100000000000").write.parquet(f"{scratch}/ad_impressions.parquet")
    for r in MS.model_ageing(spark, scratch).where("event_date < '2026-04-16'").collect():
        assert r.mean_probability == pytest.approx(days[r.event_date].mean_probability, abs=1e-9)


def test_labels_under_both_statistics(spark, sf0001):
    model_dir = workflows.saved_click_model(spark, sf0001, train=True)
    rows = workflows.score_with_batch_statistics(spark, sf0001, model_dir).collect()
    saved = {r.msg_offset: r.label for r in workflows.score_impressions(spark, sf0001, model_dir).collect()}
    assert {r.msg_offset: r.label_saved for r in rows} == saved
    assert all(r.changed or r.label == r.label_saved for r in rows) and any(r.changed for r in rows)


def test_names_of_changed_features(spark, sf0001):
    model, _ = load_click_model(spark, workflows.saved_click_model(spark, sf0001, train=True))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in IMPRESSION_JSON_SCHEMA.fields]
    new = lambda **v: tuple(v.get(f.name) for f in IMPRESSION_JSON_SCHEMA.fields)
    rows = [new(os="a", network="208-20", bidfloor=1.0, type="1"), new(os="a", network="208-20", bidfloor=3.0, type="1"), new(os="b"), new(network="x")]
    parsed = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "msg_offset long, " + ", ".join(fields))
    saved = CleaningStatistics(min_count=2, os_kept={"b": 9}, network_mode="208-01", type_mode="2", bidfloor_mean=2.5)
    got = {r.msg_offset: r.changed for r in score_with_both_statistics(parsed, model, saved).collect()}
    assert got == {0: ["os"], 1: ["os"], 2: ["bidfloor", "network", "os", "type"]}


def test_true_probabilities_keep_the_order(spark, sf0001):
    model_dir = workflows.saved_click_model(spark, sf0001, train=True)
    rows = sorted((r.score, r.probability) for r in workflows.predict_click_probability(spark, sf0001, model_dir).collect())
    assert all(0 <= s <= 1 and 0 <= p <= 1 for s, p in rows) and all(a[1] <= b[1] + 1e-12 for a, b in zip(rows, rows[1:]))
    assert sum(p for _, p in rows) / len(rows) < 0.2 < sum(s for s, _ in rows) / len(rows)
