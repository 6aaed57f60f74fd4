"""Jobs that prepare the impression log for repeated training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import training_log as TL
from bidlens.session import data_key, fresh_dir
from bidlens.sources.tables import read_table


def prepare_training_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The log without repeated deliveries and with repaired times, as a table with a folder for each UTC date.

    A later filter on ``event_date`` reads only its folders. Rows are dealt out by date before they are written,
    large dates over several files and small ones into one. An existing ``output_dir`` is an error.
    """
    log = TL.training_log(read_table(spark, data_dir, "ad_impressions"))
    path = output_dir or fresh_dir(spark, "training_log", data_key(data_dir))
    log.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each impression with the earlier impressions and clicks of its user and publisher."""
    return TL.click_history(TL.training_log(read_table(spark, data_dir, "ad_impressions")))
