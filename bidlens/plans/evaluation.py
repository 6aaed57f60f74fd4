"""Evaluation jobs over model scores on a holdout of the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import calibration
from bidlens.operators import metrics as M
from bidlens.sources.tables import read_table

SCORES = "holdout_scores"


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(_scores(spark, data_dir).select("model", "label", "prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model and (label, prediction) cell, zero cells included."""
    return M.confusion_matrix(_counts(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose prediction equals the label, per model."""
    return M.accuracy(_counts(spark, data_dir))


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted precision per model."""
    return M.weighted_metrics(_counts(spark, data_dir)).select("model", "weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted recall per model (equal to accuracy)."""
    return M.weighted_metrics(_counts(spark, data_dir)).select("model", "weighted_recall")


def recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of each present class per model."""
    return M.recall_by_label(_counts(spark, data_dir))


def weighted_f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted F-measure per model for beta 0.5 and 1."""
    return M.weighted_f_measure(_counts(spark, data_dir))


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_counts(_scores(spark, data_dir).select("model", "score", "label"))


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of 'score >= t' for every distinct score t, per model."""
    return M.precision_recall_f(_curve(spark, data_dir)).select(
        "model", F.col("score").alias("threshold"), "precision")


def recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of 'score >= t' for every distinct score t, per model."""
    return M.precision_recall_f(_curve(spark, data_dir)).select(
        "model", F.col("score").alias("threshold"), "recall")


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and F0.5 of 'score >= t' for every distinct score t, per model."""
    return M.precision_recall_f(_curve(spark, data_dir)).select(
        "model", F.col("score").alias("threshold"), "f1", "f05")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising threshold per model, with its precision and recall."""
    return M.best_f1(_curve(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per model, tied scores as one step."""
    return M.area_under_roc(_curve(spark, data_dir))


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area per model."""
    return M.area_under_pr(_curve(spark, data_dir))


def approx_area_under_roc(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area per model from at most ``bins`` quantile bins of the scores."""
    return M.approx_area_under_roc(_scores(spark, data_dir).select("model", "score", "label"), bins=bins)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true click probability that each distinct score of a model stands for."""
    return calibration.calibrate_scores(_scores(spark, data_dir).select("model", "score", "label"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each job returns, over a view named holdout_scores.

_COUNTS_SQL = """
c AS (SELECT model,
        sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END)::BIGINT AS tn,
        sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END)::BIGINT AS fp,
        sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END)::BIGINT AS fn,
        sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)::BIGINT AS tp
      FROM holdout_scores GROUP BY model),
k AS (SELECT model, 0.0::DOUBLE AS label, tn + fp AS n_c, tn AS tp_c, tn + fn AS pred_c, tn + fp + fn + tp AS n FROM c
      UNION ALL SELECT model, 1.0::DOUBLE, tp + fn, tp, tp + fp, tn + fp + fn + tp FROM c),
p AS (SELECT *, CASE WHEN pred_c > 0 THEN tp_c / pred_c ELSE 0.0::DOUBLE END AS pc,
             CASE WHEN n_c > 0 THEN tp_c / n_c ELSE 0.0::DOUBLE END AS rc FROM k WHERE n_c > 0)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_COUNTS_SQL.strip()}
SELECT model, 0.0::DOUBLE AS label, 0.0::DOUBLE AS prediction, tn AS n FROM c
UNION ALL SELECT model, 0.0::DOUBLE, 1.0::DOUBLE, fp FROM c
UNION ALL SELECT model, 1.0::DOUBLE, 0.0::DOUBLE, fn FROM c
UNION ALL SELECT model, 1.0::DOUBLE, 1.0::DOUBLE, tp FROM c"""

ACCURACY_SQL = f"WITH {_COUNTS_SQL.strip()} SELECT model, (tn + tp) / (tn + fp + fn + tp) AS accuracy FROM c"

WEIGHTED_PRECISION_SQL = (f"WITH {_COUNTS_SQL.strip()} "
                          "SELECT model, sum(n_c / n * pc) AS weighted_precision FROM p GROUP BY model")

WEIGHTED_RECALL_SQL = (f"WITH {_COUNTS_SQL.strip()} "
                       "SELECT model, sum(n_c / n * rc) AS weighted_recall FROM p GROUP BY model")

RECALL_BY_LABEL_SQL = f"WITH {_COUNTS_SQL.strip()} SELECT model, label, rc AS recall FROM p"

WEIGHTED_F_MEASURE_SQL = f"""
WITH {_COUNTS_SQL.strip()},
b AS (SELECT unnest([0.5::DOUBLE, 1.0::DOUBLE]) AS beta)
SELECT model, beta, sum(n_c / n * CASE WHEN beta * beta * pc + rc > 0
                                  THEN (1 + beta * beta) * pc * rc / (beta * beta * pc + rc) ELSE 0.0 END)
       AS f_measure
FROM p, b GROUP BY model, beta"""

_CURVE_SQL = """
g AS (SELECT model, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS tp,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS fp FROM holdout_scores GROUP BY model, score),
cu AS (SELECT *, sum(tp) OVER w AS cum_tp, sum(fp) OVER w AS cum_fp,
              sum(tp) OVER (PARTITION BY model) AS P, sum(fp) OVER (PARTITION BY model) AS N
       FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
pr AS (SELECT *, cum_tp / (cum_tp + cum_fp) AS precision, CASE WHEN P > 0 THEN cum_tp / P ELSE 0.0 END AS recall
       FROM cu)"""

PRECISION_BY_THRESHOLD_SQL = f"WITH {_CURVE_SQL.strip()} SELECT model, score AS threshold, precision FROM pr"

RECALL_BY_THRESHOLD_SQL = f"WITH {_CURVE_SQL.strip()} SELECT model, score AS threshold, recall FROM pr"

F_MEASURE_BY_THRESHOLD_SQL = f"""
WITH {_CURVE_SQL.strip()}
SELECT model, score AS threshold,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       CASE WHEN 0.25 * precision + recall > 0 THEN 1.25 * precision * recall / (0.25 * precision + recall)
            ELSE 0.0 END AS f05
FROM pr"""

BEST_F1_THRESHOLD_SQL = f"""
WITH {_CURVE_SQL.strip()},
f AS (SELECT model, score AS threshold, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM pr),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) AS rk FROM f)
SELECT model, threshold, f1, precision, recall FROM r WHERE rk = 1"""

AREA_UNDER_ROC_SQL = f"""
WITH {_CURVE_SQL.strip()}
SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(fp * (2 * cum_tp - tp) / (2.0 * N * P)) END
       AS area_under_roc
FROM cu GROUP BY model"""

AREA_UNDER_PR_SQL = f"""
WITH {_CURVE_SQL.strip()},
q AS (SELECT *, CASE WHEN cum_tp - tp + cum_fp - fp > 0 THEN (cum_tp - tp) / (cum_tp - tp + cum_fp - fp)
                     ELSE precision END AS prev_precision FROM pr)
SELECT model, CASE WHEN max(P) > 0 THEN sum(tp / P * (precision + prev_precision) / 2) END AS area_under_pr
FROM q GROUP BY model"""
