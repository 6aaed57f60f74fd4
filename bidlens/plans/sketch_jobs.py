"""Approximate profiles of the impression log, in one bounded-memory pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.lookups import DEFAULT_MIN_COUNT
from bidlens.operators import sketches as S
from bidlens.sources.tables import read_table

IMPRESSIONS = "ad_impressions"


def approx_frequent_values(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT,
                           error: float = 0.001) -> DataFrame:
    """Publishers with about ``min_count`` impressions or more, with estimated counts."""
    raw = read_table(spark, data_dir, IMPRESSIONS).select("publisher")
    return S.frequent_values(raw, "publisher", min_count, error).select("publisher", "n_estimate")


def approx_column_mode(spark: SparkSession, data_dir: str, error: float = 0.001) -> DataFrame:
    """Estimated most frequent raw value of os, network, appOrSite and type."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    return S.approximate_modes(raw, ["os", "network", "appOrSite", "type"], error)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values per column, to size encoders before fitting."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    return S.approximate_distinct(raw, ["os", "network", "type", "interests", "publisher", "user", "city", "impid"])


def approx_bidfloor_quantiles(spark: SparkSession, data_dir: str,
                              probabilities=(0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Estimated bid-floor quantiles, for choosing price bucket splits."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    return S.approximate_quantiles(raw, "bidfloor", probabilities).select(
        F.col("p").cast("double").alias("p"), F.col("q").cast("double").alias("q"))
