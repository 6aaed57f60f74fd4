"""Value frequencies attached to rows, and rare values collapsed, on skewed keys.

The counts come from a partially aggregated ``groupBy`` (one partial count per task
and value, however hot the value). Joining them back uses ``salted_join``: keys that
hold more than a small share of all rows (at most ``1 / share`` of them, so their list
is safe to broadcast) have their rows spread over many salt values, and only their
table rows are replicated per salt. A publisher holding a third of the rows is thus
joined by many tasks instead of one. When the table is small, adaptive execution
still broadcasts it after measuring it, and no row is shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.lookups import DEFAULT_MIN_COUNT
from bidlens.operators.sketches import hot_keys_sketch


HOT_SHARE = 0.001


def hot_keys(counts: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys of a (key, n) count table holding more than ``share`` of all rows.

    At most ``1 / share`` keys qualify whatever the data size, which bounds the list.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > F.lit(max(1, int(total * share)))).select(key)


def salted_join(rows: DataFrame, table: DataFrame, key: str, how: str, hot: DataFrame,
                salts: int | None = None) -> DataFrame:
    """Equi-join on ``key`` with the rows of hot keys spread over ``salts`` partitions.

    ``table`` has at most one row per key. Rows of a hot key get a salt from their
    position (copies of one row are spread too); the table's row for that key is
    repeated once per salt. Other keys use salt 0. The result equals the plain join.
    """
    spark = rows.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    left = (rows.join(tag, key, "left")
            .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
                        .otherwise(F.lit(0)).cast("int"))
            .drop("_hot"))
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    right = table.join(tag, key, "left").withColumn("_salt", F.explode(spread)).drop("_hot")
    return left.join(right, [key, "_salt"], how).drop("_salt")


def frequencies(df: DataFrame, column: str) -> DataFrame:
    """(value, n) for every non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def join_frequency(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Attach to each row the number of rows with the same value; null values drop out.

    The count table is checkpointed once (it feeds the hot-key list and the join), so
    the counting job is not repeated.
    """
    counts = frequencies(df, column).checkpoint(eager=True)
    rows = df.where(F.col(column).isNotNull())
    joined = salted_join(rows, counts, column, "inner", hot_keys(counts, column))
    return joined.withColumnRenamed("n", name) if name != "n" else joined


def frequent_values(df: DataFrame, column: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Values with at least ``min_count`` rows. At most ``rows / min_count`` of them exist."""
    return frequencies(df, column).where(F.col("n") >= F.lit(min_count)).select(column)


def collapse_rare(df: DataFrame, column: str, min_count: int = DEFAULT_MIN_COUNT,
                  other: str = "other") -> DataFrame:
    """Keep values seen at least ``min_count`` times (inclusive), replace others by ``other``.

    Rows with a null value are dropped. Only the frequent values are joined back, so the
    joined table is bounded by ``rows / min_count`` whatever the key's cardinality.
    """
    counts = frequencies(df, column).checkpoint(eager=True)
    kept = counts.where(F.col("n") >= F.lit(min_count)).select(column).withColumn("_kept", F.lit(True))
    rows = df.where(F.col(column).isNotNull())
    joined = salted_join(rows, kept, column, "left", hot_keys(counts, column))
    return joined.withColumn(column, F.when(F.col("_kept"), F.col(column)).otherwise(F.lit(other))).drop("_kept")


def attach_predictions(rows: DataFrame, predictions: DataFrame, key: str = "impid",
                       prediction: str = "prediction") -> DataFrame:
    """Join predicted classes back to rows by a real key (inner join, every matching pair).

    ``prediction`` becomes a boolean (0.0 is false) placed first. Keys are ids, but a
    group of copies of one row may be large: such keys (found by a one-pass sketch) are
    salted so that the pairs they produce are spread over many tasks.
    """
    preds = predictions.select(key, (F.col(prediction) != 0.0).alias("_prediction"))
    joined = salted_join(rows, preds, key, "inner", hot_keys_sketch(rows, key))
    return joined.select(F.col("_prediction").alias(prediction), *rows.columns)
