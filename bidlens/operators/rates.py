"""Click-rate reports: impressions, clicks and their ratio per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def click_rates(df: DataFrame, groups: Sequence[str | Column], clicked: Column) -> DataFrame:
    """Per group: impressions (rows), clicks (rows where ``clicked`` is true) and click_rate.

    ``clicked`` may be null, which is not a click. Null group values form their own group.
    """
    click = F.when(clicked, F.lit(1)).otherwise(F.lit(0))
    return (df.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum(click).cast("bigint").alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("impressions")))
