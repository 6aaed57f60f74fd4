"""Train/test assignment of rows: keyed (reproducible everywhere) or random."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions import split_hash
from bidlens.lookups import SPLIT_SEED, TRAIN_SHARE


def keyed_split(df: DataFrame, key: str = "impid", seed: int = SPLIT_SEED,
                train_share: float = TRAIN_SHARE, name: str = "split") -> DataFrame:
    """Add ``split``: 'train' when md5(seed:key)'s first 32 bits fall below the share.

    A pure function of the key: copies of a row land together, and the result does not
    depend on partitioning, order or batch, so it is safe to recompute after a lost task.
    """
    train = split_hash(key, seed) < F.lit(train_share * 4294967296)
    return df.withColumn(name, F.when(train, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: tuple[float, float] = (TRAIN_SHARE, 1 - TRAIN_SHARE),
                 seed: int = SPLIT_SEED, name: str = "split") -> DataFrame:
    """Add ``split`` drawn per row from a seeded uniform number, independent of the values.

    Every row appears once; the same data, seed and partitioning give the same split.
    """
    share = weights[0] / (weights[0] + weights[1])
    return df.withColumn(name, F.when(F.rand(seed) < F.lit(share), F.lit("train")).otherwise(F.lit("test")))
