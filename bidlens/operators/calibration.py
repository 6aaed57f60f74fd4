"""True click probabilities from model scores, by isotonic regression.

Class weights push a model's scores far from real click rates but keep their order. The calibration is the
rising function of the score that is closest to the labels in squares. Rows are first counted per distinct
score; Spark ML then pools neighbouring scores in parallel, and only the pooled steps reach the driver.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_scores(rows: DataFrame) -> DataFrame:
    """Per distinct score: its rows and their share with label 1."""
    return rows.groupBy("score").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("share"))


def fit_calibration(rows: DataFrame) -> IsotonicRegressionModel | None:
    """The rising function of ``score`` closest to ``label`` (1.0 for a click), or None without rows."""
    counts = distinct_scores(rows).withColumn("weight", F.col("n_rows").cast("double")).checkpoint()
    if counts.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="probability").fit(counts)


def calibrated(rows: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """Add ``probability``. Between two calibrated scores it lies between theirs; beyond the ends it stays the same."""
    return calibration.transform(rows)


def calibrate_scores(rows: DataFrame) -> DataFrame:
    """Per model and distinct score: n_rows and the calibrated probability. Each model is fitted on its own rows."""
    models = [r[0] for r in rows.select("model").distinct().orderBy("model").collect()]
    out = None
    for name in models:
        own = rows.where(F.col("model") == name)
        found = calibrated(distinct_scores(own), fit_calibration(own)).select(
            F.lit(name).alias("model"), "score", "n_rows", "probability")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else rows.sparkSession.createDataFrame(
        [], "model string, score double, n_rows long, probability double")
