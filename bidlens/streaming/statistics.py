"""Cleaning statistics maintained incrementally over the impression log.

The streaming state is the table of (feature, value) counts that the batch fit
uses, one row per distinct os, network and type value plus one price row; each
micro-batch turns the updated counts into the statistics table and publishes it.
The final snapshot equals the batch statistics of all rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.lookups import DEFAULT_MIN_COUNT
from bidlens.operators.cleaning import feature_counts, statistics_from_counts
from bidlens.operators.models import cached
from pyspark.sql.streaming import StreamingQuery

from bidlens.streaming import file_stream, read_latest_batch, run_to_end, with_trigger, write_batch

OUTPUT_SCHEMA = "statistic string, value string, count bigint, mean double"


def start(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
          min_count: int = DEFAULT_MIN_COUNT, max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start the stream; with ``every`` it keeps running, otherwise it stops once drained."""
    rows = file_stream(spark, source, schema, max_files)
    counts = feature_counts(rows.where(F.col("os").isNotNull()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as (kept,):  # read once for each kind of statistic
            write_batch(statistics_from_counts(kept, min_count), output, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def run(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
        min_count: int = DEFAULT_MIN_COUNT, max_files: int | None = None) -> DataFrame:
    """Run the stream over the files at ``source`` until drained; return the latest statistics."""
    run_to_end(start(spark, source, schema, output, checkpoint, min_count, max_files))
    return read_latest_batch(spark, output, OUTPUT_SCHEMA)
