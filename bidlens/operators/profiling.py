"""Profiles of the raw log: value counts, modes, missing data, vocabularies, top-k.

Every profile is a grouped aggregate: Spark combines counts inside each task before
the shuffle, so even a value held by a third of the rows moves as one partial count
per task, and the shuffled data grows with the number of distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions import interest_tokens
from bidlens.lookups import INTEREST_VOCABULARY


def stack_columns(df: DataFrame, columns: Sequence[str], name: str = "feature",
                  value: str = "value", extra: Sequence[Column] = ()) -> DataFrame:
    """Long form of ``columns``: one (name, value-as-text) row per input row and column."""
    entries = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value), *extra)
               for c in columns]
    return df.select(F.inline(F.array(*entries)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (feature, value) of each column; null is a value of its own."""
    return stack_columns(df, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def column_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column, ties to the smallest value by code point.

    One row per column: feature, mode, n. A column without non-null values gives a null
    mode and n 0. The top-1 is an aggregate (minimum of (-n, value)), not a sort.
    """
    spark = df.sparkSession
    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    best = (counts.groupBy("feature")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("b"))
            .select("feature", F.col("b.value").alias("mode"), (-F.col("b.neg_n")).alias("n")))
    names = spark.createDataFrame([(c,) for c in columns], "feature string")
    return (names.join(best, "feature", "left")
            .select("feature", "mode", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def top_by_count(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values: rank (1..k), value, n; ties by value text.

    Counting is a partially aggregated ``groupBy``; the ranking is a distributed top-k
    (each task keeps its own k best, then one task merges them).
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(column)))
    return top.select(rank.cast("int").alias("rank"), column, "n")


def missing_values(df: DataFrame) -> DataFrame:
    """Per column: rows, null rows, and empty rows (empty text, or an empty array)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            empty = F.sum(F.when(c == "", 1).otherwise(0))
        elif isinstance(f.dataType, T.ArrayType):
            empty = F.sum(F.when(F.size(c) == 0, 1).otherwise(0))
        else:
            empty = F.lit(0)
        aggs += [F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"{f.name}__null"),
                 F.coalesce(empty, F.lit(0)).alias(f"{f.name}__empty")]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    rows = [F.struct(F.lit(f.name).alias("column"), F.col("__rows").alias("n_rows"),
                     F.coalesce(F.col(f"`{f.name}__null`"), F.lit(0)).cast("bigint").alias("n_null"),
                     F.col(f"`{f.name}__empty`").cast("bigint").alias("n_empty"))
            for f in df.schema.fields]
    return wide.select(F.inline(F.array(*rows)))


def distinct_values_with_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column (arrays compare element-wise, null array included) with row counts."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def token_vocabulary(df: DataFrame, interests: str = "interests",
                     vocabulary: list[str] | None = None) -> DataFrame:
    """Every distinct interest token with the number of rows carrying it.

    Tokens are unique within a row, so exploding and counting gives rows per token;
    the vocabulary test is an ``isin`` against the fixed code list.
    """
    vocabulary = INTEREST_VOCABULARY if vocabulary is None else vocabulary
    tokens = df.select(F.explode(interest_tokens(interests)).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("token", "n_rows", F.col("token").isin(vocabulary).alias("in_vocabulary"))


def stage_counts(raw: DataFrame) -> DataFrame:
    """Row counts before and after cleaning in one pass: raw, null os, cleaned.

    Cleaning removes exactly the rows with a null ``os``, so all three counts come
    from a single aggregate over the raw log.
    """
    null_os = F.col("os").isNull()
    totals = raw.agg(F.count(F.lit(1)).alias("raw"),
                     F.sum(F.when(null_os, 1).otherwise(0)).alias("null_os"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n_rows")),
        F.struct(F.lit("null_os").alias("stage"), F.coalesce("null_os", F.lit(0)).cast("bigint").alias("n_rows")),
        F.struct(F.lit("cleaned").alias("stage"),
                 (F.col("raw") - F.coalesce("null_os", F.lit(0))).cast("bigint").alias("n_rows")),
    )))
