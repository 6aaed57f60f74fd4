"""Property tests: metrics agree with Spark's MLlib evaluators; cleaning ignores partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.mllib.evaluation import BinaryClassificationMetrics, MulticlassMetrics

from bidlens.operators import metrics as M
from bidlens.operators.cleaning import apply_cleaning, fit_cleaning_statistics

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

scored = st.lists(st.tuples(st.sampled_from([0.05, 0.1, 0.3, 0.5, 0.55, 0.8, 0.9, 0.95]), st.sampled_from([0.0, 1.0])),
                  min_size=4, max_size=60).filter(lambda rows: len({y for _, y in rows}) == 2)


@SETTINGS
@given(rows=scored)
def test_areas_match_mllib(spark, rows):
    df = spark.createDataFrame([("m", s, y) for s, y in rows], "model string, score double, label double")
    curve = M.threshold_counts(df)
    ours_roc = M.area_under_roc(curve).first()["area_under_roc"]
    ours_pr = M.area_under_pr(curve).first()["area_under_pr"]
    mllib = BinaryClassificationMetrics(spark.sparkContext.parallelize(rows, 3))
    assert abs(ours_roc - mllib.areaUnderROC) < 1e-9
    assert abs(ours_pr - mllib.areaUnderPR) < 1e-9


hard = st.lists(st.tuples(st.sampled_from([0.0, 1.0]), st.sampled_from([0.0, 1.0])), min_size=2, max_size=60).filter(
    lambda rows: len({y for y, _ in rows}) == 2)


@SETTINGS
@given(rows=hard)
def test_weighted_metrics_match_mllib(spark, rows):
    df = spark.createDataFrame([("m", y, p) for y, p in rows], "model string, label double, prediction double")
    counts = M.confusion_counts(df)
    ours = M.weighted_metrics(counts).first()
    mllib = MulticlassMetrics(spark.sparkContext.parallelize([(p, y) for y, p in rows], 2))
    assert abs(ours["weighted_precision"] - mllib.weightedPrecision) < 1e-9
    assert abs(ours["weighted_recall"] - mllib.weightedRecall) < 1e-9
    assert abs(ours["weighted_f1"] - mllib.weightedFMeasure()) < 1e-9
    assert abs(ours["weighted_f05"] - mllib.weightedFMeasure(0.5)) < 1e-9
    assert abs(M.accuracy(counts).first()["accuracy"] - mllib.accuracy) < 1e-9


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=st.integers(min_value=1, max_value=9))
def test_cleaning_ignores_partitioning(spark, sf0001, parts):
    raw = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    base = apply_cleaning(raw, fit_cleaning_statistics(raw, 100))
    moved = raw.repartition(parts)
    again = apply_cleaning(moved, fit_cleaning_statistics(moved, 100))
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0
