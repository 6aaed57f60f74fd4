"""Training versus scoring: category shares and unseen values per feature.

Both sides are cleaned with the statistics of the training log (the scoring side
reuses them, as scoring does), stacked to (feature, value) and aggregated before any
join, so the joins only meet distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.lookups import DEFAULT_MIN_COUNT
from bidlens.operators.cleaning import apply_cleaning, fit_cleaning_statistics
from bidlens.operators.profiling import stack_columns
from bidlens.schema import FEATURES
from bidlens.sources.json_lines import parse_payloads
from bidlens.sources.tables import read_table


def _sides(spark: SparkSession, data_dir: str, min_count: int) -> tuple[DataFrame, DataFrame]:
    log = read_table(spark, data_dir, "ad_impressions")
    stats = fit_cleaning_statistics(log, min_count)
    train = apply_cleaning(log, stats, keep=(), with_flags=False)
    parsed = parse_payloads(read_table(spark, data_dir, "score_requests").select("msg_offset", "payload"))
    score = apply_cleaning(parsed, stats, keep=(), with_flags=False, label=None)
    return train, score


def _side_counts(spark: SparkSession, data_dir: str, min_count: int) -> DataFrame:
    """Rows per (feature, value) on each side, from one aggregation over both sides."""
    train, score = _sides(spark, data_dir, min_count)
    tagged = stack_columns(train, FEATURES, extra=[F.lit(0).alias("side")]).unionByName(
        stack_columns(score, FEATURES, extra=[F.lit(1).alias("side")]))
    return tagged.groupBy("feature", "value").agg(
        F.sum(F.when(F.col("side") == 0, 1).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("side") == 1, 1).otherwise(0)).alias("n_score"))


def category_drift(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Share of each cleaned feature value among training rows and among scoring rows.

    Both sides are stacked with a side tag and counted in one aggregation, so every
    (feature, value) present on either side comes out of a single shuffle of partial
    counts; the per-feature totals (seven rows) are then joined back.
    """
    both = _side_counts(spark, data_dir, min_count)
    totals = both.groupBy("feature").agg(F.sum("n_train").alias("rows_train"), F.sum("n_score").alias("rows_score"))
    out = both.join(F.broadcast(totals), "feature").select(
        "feature", "value",
        F.when(F.col("rows_train") > 0, F.col("n_train") / F.col("rows_train")).otherwise(0.0).alias("share_train"),
        F.when(F.col("rows_score") > 0, F.col("n_score") / F.col("rows_score")).otherwise(0.0).alias("share_score"))
    return out.withColumn("difference", F.col("share_score") - F.col("share_train"))


def unseen_category_rate(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Per feature: scoring rows, and those whose value is null or absent from training.

    A (feature, value) group with scoring rows but no training rows is unseen, so the
    same single aggregation as ``category_drift`` answers it.
    """
    both = _side_counts(spark, data_dir, min_count)
    unseen = F.col("value").isNull() | (F.col("n_train") == 0)
    per = both.groupBy("feature").agg(
        F.sum("n_score").cast("bigint").alias("n_rows"),
        F.sum(F.when(unseen, F.col("n_score")).otherwise(0)).cast("bigint").alias("n_unseen"))
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    out = names.join(per, "feature", "left").select(
        "feature", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_unseen", F.lit(0)).cast("bigint").alias("n_unseen"))
    return out.withColumn("unseen_share",
                          F.when(F.col("n_rows") > 0, F.col("n_unseen") / F.col("n_rows")))
