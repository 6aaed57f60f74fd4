"""Intermediate tables in the cluster's shared folder, and joins with tables of checked size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.session import fresh_dir
from bidlens.sources.tables import read_table

#: A side of a join is broadcast up to this many rows of a few numbers each (some 50 MB).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the shared folder and read it back.

    Later steps then start from files that outlive a lost executor instead of computing it again.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_numbers(texts: DataFrame, numbers: DataFrame, on: Sequence[str], how: str = "inner",
                 most: int = BROADCAST_ROWS) -> DataFrame:
    """Join wide rows with a narrow table, which is broadcast only if it is counted to be small.

    ``numbers`` is counted, so it should be stored or checkpointed. Larger ones are joined by a shuffle.
    """
    return texts.join(F.broadcast(numbers) if numbers.count() <= most else numbers, list(on), how)


def numbered_table(spark: SparkSession, data_dir: str, name: str, row: str = "row") -> DataFrame:
    """A table with a number of its own for each row, from the row's file and place in it.

    It stays the same however often a task is run again, and no numbered copy of the table is needed.
    """
    at = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")]
    table = read_table(spark, data_dir, name).select("*", *at)
    files = table.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file"))).checkpoint()
    return join_numbers(table, files, ["_file"]).withColumn(row, F.col("_number") * (1 << 40) + F.col("_place")).drop("_file", "_place", "_number")
