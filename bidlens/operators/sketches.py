"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

Heavy hitters come from Spark's frequent-items sketch: each task keeps a fixed number of
counters, and the sketches are merged. The memory of a task doesn't depend on the number of
distinct values, and a value held by a third of the rows costs one counter per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.profiling import stack_columns


def _top_k(column: str, error: float) -> Column:
    """A sketch of the column's non-null values as text: an array of (item, count), most frequent first.

    A sketch that tracks m items errs by at most 3.5 / m of the rows, so 4 / error items are enough.
    """
    k = min(1_000_000, math.ceil(4 / error))
    return F.expr(f"approx_top_k(cast(`{column}` as string), {k}, {k}) filter (where `{column}` is not null)")


def frequent_items(df: DataFrame, column: str, error: float) -> DataFrame:
    """Estimated row counts of frequent values: column and n_estimate.

    Every value in more than ``error`` of the rows is listed, and estimates are within that share.
    """
    found = df.agg(_top_k(column, error).alias("top")).select(F.inline("top"))
    return found.toDF(column, "n_estimate")


def hot_keys_sketch(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Keys that may hold more than ``share`` of the rows, found in one pass without shuffling every
    key; at most ``2 / share`` keys pass the cut."""
    error = share / 2
    one = df.agg(_top_k(key, error).alias("top"), F.count(key).alias("rows")).select(F.inline("top"), "rows")
    # The list is small and used twice by a salted join; checkpointing it saves the second pass.
    return one.where(F.col("count") > error * F.col("rows")).select(F.col("item").alias(key)).checkpoint(eager=True)


def frequent_values(df: DataFrame, column: str, min_count: int, error: float = 0.001) -> DataFrame:
    """Values with an estimated count of at least ``min_count`` (one pass, bounded memory)."""
    return frequent_items(df, column, error).where(F.col("n_estimate") >= F.lit(min_count))


def approximate_modes(df: DataFrame, columns: Sequence[str], error: float = 0.001) -> DataFrame:
    """Per column: the value with the largest estimated count (ties: smallest text).

    The returned value's true count is within ``error * rows`` of the true maximum.
    Columns without non-null values give a null mode and 0.
    """
    tops = df.agg(*[_top_k(c, error).alias(f"top{i}") for i, c in enumerate(columns)])
    best = [F.array_min(F.transform(f"top{i}", lambda x: F.struct((-x["count"]).alias("neg"), x["item"].alias("value"))))
            for i in range(len(columns))]
    return tops.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("feature"), b["value"].alias("mode"), F.coalesce(-b["neg"], F.lit(0)).cast("bigint").alias("n_estimate"))
        for c, b in zip(columns, best)])))


def approximate_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of the non-null values of each column.

    The columns are stacked to (column, value) so that one sketch aggregate, grouped by
    column, serves them all: its buffer is large (thousands of registers), and one
    grouped aggregate keeps the generated code small however many columns are profiled.
    """
    spark = df.sparkSession
    long = stack_columns(df, columns, name="column")
    est = long.groupBy("column").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_estimate"))
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    return names.join(est, "column", "left").select(
        "column", F.coalesce("n_distinct_estimate", F.lit(0)).cast("bigint").alias("n_distinct_estimate"))


def approximate_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                          accuracy: int = 10000) -> DataFrame:
    """Quantiles of the non-null, non-NaN values with rank error at most rows / accuracy."""
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    qs = vals.agg(F.percentile_approx("x", list(probabilities), accuracy).alias("q"))
    return qs.select(F.posexplode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("i", "p"), "q").select(
        "p", F.col("q")[F.col("i")].alias("q"))
