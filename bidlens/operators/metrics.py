"""Evaluation of binary click predictions, per model, as DataFrames.

Hard-prediction metrics (confusion matrix, accuracy, weighted precision, recall and
F-measure) all derive from four counts per model, computed in one partially
aggregated pass.

Threshold metrics (precision, recall and F-measure by threshold, ROC and PR areas)
need, for every distinct score t, the positives and negatives scoring at least t.
Scores are first grouped (ties move together), then cumulated in descending order
with ``running_totals``, which range-partitions the distinct scores instead of
funnelling a model's scores through one window task. Each curve segment depends only
on its own row's counts and cumulative counts, so both areas are plain sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.ordered import running_totals


def _is(c: str, v: float) -> Column:
    return F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0))


def confusion_counts(df: DataFrame, group: str = "model", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per group: tn, fp, fn, tp (labels and predictions are 0.0 or 1.0)."""
    pos, neg = _is(label, 1.0), _is(label, 0.0)
    yes, no = _is(prediction, 1.0), _is(prediction, 0.0)
    return df.groupBy(group).agg(
        F.sum(neg * no).cast("bigint").alias("tn"), F.sum(neg * yes).cast("bigint").alias("fp"),
        F.sum(pos * no).cast("bigint").alias("fn"), F.sum(pos * yes).cast("bigint").alias("tp"))


def confusion_matrix(counts: DataFrame, group: str = "model") -> DataFrame:
    """Four rows per group, (label, prediction) over {0,1}x{0,1}, zero cells included."""
    def cell(lab: float, pred: float, n: str) -> Column:
        return F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(n).alias("n"))

    return counts.select(group, F.inline(F.array(
        cell(0.0, 0.0, "tn"), cell(0.0, 1.0, "fp"), cell(1.0, 0.0, "fn"), cell(1.0, 1.0, "tp"))))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _class_terms(counts: DataFrame) -> DataFrame:
    """Per group and present class c: N, N_c, TP_c, Pred_c."""
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    per_class = F.array(
        F.struct(F.lit(0.0).alias("label"), (F.col("tn") + F.col("fp")).alias("n_c"),
                 F.col("tn").alias("tp_c"), (F.col("tn") + F.col("fn")).alias("pred_c")),
        F.struct(F.lit(1.0).alias("label"), (F.col("tp") + F.col("fn")).alias("n_c"),
                 F.col("tp").alias("tp_c"), (F.col("tp") + F.col("fp")).alias("pred_c")))
    out = counts.select("*", total.alias("n_all"), F.inline(per_class)).where(F.col("n_c") > 0)
    return out.select("*", _safe_div(F.col("tp_c"), F.col("pred_c")).alias("p_c"),
                      _safe_div(F.col("tp_c"), F.col("n_c")).alias("r_c"))


def accuracy(counts: DataFrame, group: str = "model") -> DataFrame:
    """Per group: (tn + tp) / rows."""
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.select(group, _safe_div(F.col("tn") + F.col("tp"), total).alias("accuracy"))


def recall_by_label(counts: DataFrame, group: str = "model") -> DataFrame:
    """Per group and present class: the share of that class's rows predicted as it."""
    return _class_terms(counts).select(group, "label", F.col("r_c").alias("recall"))


def _f_beta(p: Column, r: Column, beta: float) -> Column:
    b2 = beta * beta
    return _safe_div((1 + b2) * p * r, b2 * p + r)


def weighted_metrics(counts: DataFrame, group: str = "model") -> DataFrame:
    """Per group: class-weighted precision, recall, F0.5 and F1 (weights N_c / N)."""
    t = _class_terms(counts)
    w = F.col("n_c") / F.col("n_all")
    return t.groupBy(group).agg(
        F.sum(w * F.col("p_c")).alias("weighted_precision"),
        F.sum(w * F.col("r_c")).alias("weighted_recall"),
        F.sum(w * _f_beta(F.col("p_c"), F.col("r_c"), 0.5)).alias("weighted_f05"),
        F.sum(w * _f_beta(F.col("p_c"), F.col("r_c"), 1.0)).alias("weighted_f1"))


def weighted_f_measure(counts: DataFrame, group: str = "model", betas: Sequence[float] = (0.5, 1.0)) -> DataFrame:
    """Per group and beta: the class-weighted F-measure."""
    t = _class_terms(counts)
    w = F.col("n_c") / F.col("n_all")
    per_beta = F.array(*[F.struct(F.lit(float(b)).alias("beta"),
                                  (w * _f_beta(F.col("p_c"), F.col("r_c"), b)).alias("f"))
                         for b in betas])
    return (t.select(group, F.inline(per_beta)).groupBy(group, "beta")
            .agg(F.sum("f").alias("f_measure")))


# ------------------------------------------------------------------ threshold curves


def threshold_counts(df: DataFrame, group: str = "model", score: str = "score",
                     label: str = "label") -> DataFrame:
    """One row per group and distinct score, descending: tp, fp at that score, their
    cumulative sums over scores >= it, and the group's totals P and N."""
    grouped = df.groupBy(group, score).agg(
        F.sum(_is(label, 1.0)).cast("bigint").alias("tp"), F.sum(_is(label, 0.0)).cast("bigint").alias("fp"))
    cum = running_totals(grouped, [group], [F.col(score).desc()], ["tp", "fp"], totals="total_")
    return cum.withColumnRenamed("total_tp", "P").withColumnRenamed("total_fp", "N")


def precision_recall_f(curve: DataFrame, score: str = "score") -> DataFrame:
    """Add precision, recall, f1 and f05 at each threshold of ``threshold_counts``."""
    p = F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))
    r = _safe_div(F.col("cum_tp"), F.col("P"))
    return curve.select("*", p.alias("precision"), r.alias("recall"),
                        _f_beta(p, r, 1.0).alias("f1"), _f_beta(p, r, 0.5).alias("f05"))


def _roc_piece() -> Column:
    # (x - x_prev) * (y + y_prev) / 2 with x = cum_fp / N and y = cum_tp / P.
    # In double: products of counts leave the range of a bigint at some billions of scores.
    return F.try_divide(F.col("fp") * (2.0 * F.col("cum_tp") - F.col("tp")), 2.0 * F.col("N") * F.col("P"))


def _pr_piece() -> Column:
    # (r - r_prev) * (p + p_prev) / 2; before the first threshold p_prev = p.
    p = F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))
    prev_tp, prev_fp = F.col("cum_tp") - F.col("tp"), F.col("cum_fp") - F.col("fp")
    p_prev = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(p)
    return F.try_divide(F.col("tp"), F.col("P")) * (p + p_prev) / 2


def area_under_roc(curve: DataFrame, group: str = "model") -> DataFrame:
    """Trapezoid area under (FPR, TPR) from (0, 0) to (1, 1); null when P or N is 0."""
    defined = (F.first("P") > 0) & (F.first("N") > 0)
    return curve.groupBy(group).agg(F.when(defined, F.sum(_roc_piece())).alias("area_under_roc"))


def area_under_pr(curve: DataFrame, group: str = "model") -> DataFrame:
    """Trapezoid area under (recall, precision), starting at recall 0; null when P is 0."""
    return curve.groupBy(group).agg(F.when(F.first("P") > 0, F.sum(_pr_piece())).alias("area_under_pr"))


def best_f1(curve: DataFrame, group: str = "model", score: str = "score") -> DataFrame:
    """Per group, the threshold with the largest F1 (ties: the largest threshold)."""
    scored = precision_recall_f(curve, score)
    best = F.max(F.struct("f1", F.col(score).alias("threshold"), "precision", "recall"))
    return (scored.groupBy(group).agg(best.alias("b"))
            .select(group, "b.threshold", "b.f1", "b.precision", "b.recall"))


def approx_area_under_roc(df: DataFrame, group: str = "model", score: str = "score",
                          label: str = "label", bins: int = 1000, accuracy: int = 20000) -> DataFrame:
    """ROC area from at most ``bins`` equal-count score bins per group, without sorting rows.

    Bin edges are approximate quantiles of each group's scores (one aggregate pass);
    rows are bucketed by binary search on their group's edges and counted per bin, so
    the curve has at most ``bins`` points. Ties never straddle a bin edge. The edges of
    all groups reach the driver: ``bins`` numbers per group.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = (df.groupBy(group).agg(F.percentile_approx(score, probs, accuracy).alias("edges"))
             .collect())
    if not edges:
        return df.sparkSession.createDataFrame([], f"{group} string, area_under_roc double")
    names, splits = [], []
    for i, row in enumerate(edges):
        cuts = sorted({float(x) for x in row["edges"] if x is not None})
        splits.append([float("-inf")] + cuts + [float("inf")])
        names.append((row[group], f"_s{i}"))
    # One score column per group (null elsewhere), bucketed with that group's own edges.
    spread = df.select(group, label, *[F.when(F.col(group) == F.lit(g), F.col(score).cast("double")).alias(c)
                                       for g, c in names])
    bucketizer = Bucketizer(splitsArray=splits, inputCols=[c for _, c in names],
                            outputCols=[f"{c}_b" for _, c in names], handleInvalid="keep")
    binned = bucketizer.transform(spread.na.fill(float("nan"), [c for _, c in names]))
    bin_of = F.coalesce(*[F.when(F.col(group) == F.lit(g), F.col(f"{c}_b")) for g, c in names])
    by_bin = binned.select(group, label, bin_of.alias("bin")).groupBy(group, "bin").agg(
        F.sum(_is(label, 1.0)).cast("bigint").alias("tp"), F.sum(_is(label, 0.0)).cast("bigint").alias("fp"))
    curve = running_totals(by_bin, [group], [F.col("bin").desc()], ["tp", "fp"], num_ranges=1, totals="total_")
    return area_under_roc(curve.withColumnRenamed("total_tp", "P").withColumnRenamed("total_fp", "N"), group)
