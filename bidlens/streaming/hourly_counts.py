"""Impressions and clicks per event-time hour, updated as rows arrive.

The state is one row per hour window, so it stays small for any volume of rows and
can keep every window open: rows arriving 36 hours late still land in their window.
Each micro-batch publishes the complete table of windows (complete output mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import window_start_utc
from pyspark.sql.streaming import StreamingQuery

from bidlens.streaming import file_stream, read_latest_batch, run_to_end, with_trigger, write_batch

OUTPUT_SCHEMA = "window_start bigint, impressions bigint, clicks bigint"


def hourly_click_counts(rows: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per aligned UTC window of event time, by its first epoch second: impressions and clicks (label true).

    Works on a batch or a streaming DataFrame. Rows without a timestamp are ignored;
    epoch values in milliseconds are still read as seconds.
    """
    keyed = rows.where(F.col("timestamp").isNotNull()).select(
        window_start_utc(F.col("timestamp").cast("bigint"), seconds).alias("window_start"), "label")
    return keyed.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(F.when(F.col("label"), 1).otherwise(0)).cast("bigint").alias("clicks"))


def start(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
          max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start the stream; with ``every`` it keeps running, otherwise it stops once drained."""
    counts = hourly_click_counts(file_stream(spark, source, schema, max_files))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id))
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, every).start()


def run(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
        max_files: int | None = None) -> DataFrame:
    """Run the stream over the files at ``source`` until drained; return the latest counts."""
    run_to_end(start(spark, source, schema, output, checkpoint, max_files))
    return read_latest_batch(spark, output, OUTPUT_SCHEMA)
