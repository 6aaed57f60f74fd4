"""Jobs that compare, tune and watch click models.

Models that are compared read the same encoded rows: the log is cleaned and indexed once and kept while all of
them are trained and predict the same test rows. Measures are then computed for all models together.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, StringIndexer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import split_hash
from bidlens.lookups import DEFAULT_MIN_COUNT, INTEREST_VOCABULARY, LR_REG_PARAM, SPLIT_SEED
from bidlens.operators import features as FE
from bidlens.operators import metrics as M
from bidlens.operators import models as MO
from bidlens.operators.cleaning import apply_cleaning, fit_cleaning_statistics, save_statistics
from bidlens.operators.splits import keyed_split
from bidlens.plans.scoring import MODEL, STATISTICS, click_probability
from bidlens.plans.training_jobs import prepare_training_log
from bidlens.schema import FEATURES
from bidlens.session import data_key, fresh_dir
from bidlens.sources.tables import read_table

CUTOFF = "2026-04-13"
# Models of one job trained side by side: one's tasks fill the cores while another's solver waits for its last ones.
FITS_AT_ONCE = 2
STRENGTHS = (LR_REG_PARAM / 10, LR_REG_PARAM, LR_REG_PARAM * 10)


def _scored(fitted: PipelineModel, rows: DataFrame, **groups: Column) -> DataFrame:
    """Label, click probability as ``score`` and predicted class of each row, with further columns."""
    return fitted.transform(rows).select(*[c.alias(name) for name, c in groups.items()], F.col("label").cast("double").alias("label"),
                                        click_probability().alias("score"), F.col("prediction").cast("double").alias("prediction"))


def _areas(scored: DataFrame, group: str) -> DataFrame:
    return M.area_under_roc(M.threshold_counts(scored.select(group, "score", "label"), group), group)


def _split_log(spark: SparkSession, data_dir: str, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Cleaned training and test rows, ready for the encoders."""
    log = read_table(spark, data_dir, "ad_impressions")
    cleaned = apply_cleaning(log, fit_cleaning_statistics(log, min_count), keep=("impid",), with_flags=False)
    rows = MO.training_frame(keyed_split(cleaned, "impid"))
    return rows.where("split = 'train'").drop("split"), rows.where("split = 'test'").drop("split")


def compare_models(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """The four click models trained on the same rows and measured on the same test rows, one row for each.

    Rows are dealt out before they are kept, by the width of the vector of indices with every slot filled: what any solver
    keeps of a partition is bounded then, however the log was stored.
    """
    train, test = _split_log(spark, data_dir, min_count)
    encoder = Pipeline(stages=[FE.fit_string_indexer(train), FE.interest_vectorizer()]).fit(train)
    columns = ["label", MO.LABEL, MO.WEIGHT, FE.INTERESTS_VECTOR, *[c + FE.INDEX_SUFFIX for c in FEATURES]]
    pipelines = {"logistic_onehot": MO.logistic_onehot(), "logistic_scaled": MO.logistic_scaled(),
                 "naive_bayes": MO.naive_bayes(), "decision_tree": MO.decision_tree()}
    width = len(FEATURES) + len(INTEREST_VOCABULARY)
    with MO.cached(*[MO.spread(encoder.transform(rows).select(columns), width) for rows in (train, test)]) as (train, test):
        scored = []
        for name, pipeline in pipelines.items():
            further = [s for s in pipeline.getStages() if not isinstance(s, (StringIndexer, CountVectorizerModel))]
            scored.append(_scored(MO.fit(Pipeline(stages=further), train), test, model=F.lit(name)))
        scored = reduce(DataFrame.unionByName, scored).checkpoint()

    counts = M.confusion_counts(scored)
    curve = M.threshold_counts(scored.select("model", "score", "label"))
    tables = [counts.select("model", F.expr("tn + fp + fn + tp").alias("test_rows"), F.expr("fn + tp").alias("test_clicks")),
              M.accuracy(counts), M.weighted_metrics(counts),
              M.recall_by_label(counts).where("label = 1.0").select("model", F.col("recall").alias("click_recall")),
              M.area_under_roc(curve), M.area_under_pr(curve)]
    names = spark.createDataFrame([(name,) for name in pipelines], "model string")
    return (reduce(lambda a, b: a.join(b, "model", "left"), tables, names).na.fill(0, ["test_rows", "test_clicks"])
            .select("model", "test_rows", "test_clicks", "accuracy", "weighted_precision", "click_recall", "weighted_f1",
                    "area_under_roc", "area_under_pr"))


def feature_ablation(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """The main model's ROC area on the test rows with all features, and without each of them in turn.

    Rows are kept once, with the whole feature vector. A feature is left out by setting its slots to zero: the model gives
    them no weight, and its other coefficients are those of a vector without them.
    """
    train, test = _split_log(spark, data_dir, min_count)
    *encoders, solver = MO.logistic_onehot().getStages()
    encoder = Pipeline(stages=[FE.fit_string_indexer(train), *encoders[1:]]).fit(train)
    widths = dict(zip(FEATURES, encoder.stages[1].categorySizes)) | {"interests": len(INTEREST_VOCABULARY)}
    columns = ["label", MO.LABEL, MO.WEIGHT, F.col("features").alias("whole")]
    with MO.cached(*[encoder.transform(rows).select(columns) for rows in (train, test)]) as (train, test), ThreadPool(FITS_AT_ONCE) as pool:

        def scored(left_out: str) -> DataFrame:
            kept = [float(c != left_out) for c, width in widths.items() for _ in range(width)]
            mask = ElementwiseProduct(scalingVec=Vectors.dense(kept), inputCol="whole", outputCol="features")
            model = MO.fit(Pipeline(stages=[solver]), mask.transform(train))
            return _scored(model, mask.transform(test), left_out=F.lit(left_out))

        every = pool.map(inheritable_thread_target(spark)(scored), ["none", *widths])
        n = test.count()
        areas = {r["left_out"]: r["area_under_roc"] for r in _areas(reduce(DataFrame.unionByName, every), "left_out").collect()}
    whole = areas.get("none")
    rows = [(c, n, areas.get(c), None if whole is None else whole - areas[c]) for c in ("none", *widths)]
    return spark.createDataFrame(rows, "left_out string, test_rows long, area_under_roc double, loss double")


def tune_click_model(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT,
                     strengths: Sequence[float] = STRENGTHS, folds: int = 3, model_dir: str | None = None) -> DataFrame:
    """Choose the main model's regularisation by cross-validation on the training rows, and save that model.

    One row per strength and fold with the ROC area on the fold; ``chosen`` marks the strength with the largest mean area,
    the larger strength in a tie. Folds go by impression id, so copies of a row share one. Each fold's other
    rows are encoded once for all strengths. The chosen model, trained on all training rows, and the cleaning
    statistics go to ``model_dir`` or a new folder, from which ``load_click_model`` reads them.
    """
    log = read_table(spark, data_dir, "ad_impressions")
    stats = fit_cleaning_statistics(log, min_count)
    cleaned = keyed_split(apply_cleaning(log, stats, keep=("impid",), with_flags=False), "impid")
    train = MO.training_frame(cleaned.where("split = 'train'").drop("split"))
    train = train.withColumn("fold", F.pmod(split_hash("impid", SPLIT_SEED), F.lit(folds)).cast("int"))
    scored = []
    with MO.cached(train) as (train,):
        for fold in range(folds):
            models = MO.fit_each(MO.logistic_onehot(), train.where(F.col("fold") != fold), [{"regParam": s} for s in strengths])
            scored += [_scored(m, train.where(F.col("fold") == fold), run=F.lit(f"{i} {fold}")) for i, m in enumerate(models)]
        areas = {r["run"]: r["area_under_roc"] for r in _areas(reduce(DataFrame.unionByName, scored), "run").collect()}
        sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}

        def mean(i: int) -> float:
            found = [a for f in range(folds) if (a := areas.get(f"{i} {f}")) is not None]
            return sum(found) / len(found) if found else -1.0

        best = max(range(len(strengths)), key=lambda i: (mean(i), strengths[i]))
        final = MO.fit(MO.logistic_onehot(reg=strengths[best]), train)
    model_dir = model_dir or fresh_dir(spark, "tuned_click_model", data_key(data_dir))
    final.write().save(os.path.join(model_dir, MODEL))
    save_statistics(stats, spark, os.path.join(model_dir, STATISTICS))
    rows = [(float(s), f, sizes.get(f, 0), areas.get(f"{i} {f}"), i == best) for i, s in enumerate(strengths) for f in range(folds)]
    return spark.createDataFrame(rows, "regularisation double, fold int, n_rows long, area_under_roc double, chosen boolean")


def model_ageing(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """The main model, trained on the days before ``cutoff``, measured on each day from then on.

    Statistics, indices and model see no row of a later day. A day's area is null when it has no clicks or
    nothing else.
    """
    log = prepare_training_log(spark, data_dir).where("os is not null and event_date is not null")
    day = F.lit(datetime.date.fromisoformat(cutoff))
    before, later = log.where(F.col("event_date") < day), log.where(F.col("event_date") >= day)
    stats = fit_cleaning_statistics(before, min_count)
    model = MO.fit(MO.logistic_onehot(), MO.training_frame(apply_cleaning(before, stats, keep=("impid",), with_flags=False)))
    cleaned = MO.scoring_frame(apply_cleaning(later, stats, keep=("event_date",), with_flags=False))
    scored = _scored(model, cleaned, event_date=F.col("event_date")).checkpoint()
    days = scored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).alias("n_clicks"),
        F.avg("score").alias("mean_probability"))
    return days.join(_areas(scored, "event_date"), "event_date", "left")
