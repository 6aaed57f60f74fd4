"""Structured Streaming jobs over the impression log and the request feed.

Every job reads a file source in micro-batches of bounded size, keeps its progress
and state in a checkpoint folder, and writes each micro-batch's output to a new
folder per attempt. A completed attempt is recorded in an append-only commit table;
a batch replayed after a failure is skipped when it was already committed, and
readers take exactly one committed attempt per batch. A restart therefore neither
loses nor repeats output, and nothing written earlier is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMITS = "_commits"
COMMIT_SCHEMA = "batch_id bigint, attempt string"

# A micro-batch costs some seconds however little it reads, so it takes files up to this size in all.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` in arrival order, ``BATCH_BYTES`` or else ``max_files`` per batch."""
    limit = {"maxFilesPerTrigger": max_files} if max_files else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(schema).options(**limit).parquet(path)


def batch_folder(output: str, batch_id: int, attempt: str) -> str:
    return os.path.join(output, f"{BATCH_COLUMN}={batch_id:012d}", f"{ATTEMPT_COLUMN}={attempt}")


def _commits(spark: SparkSession, output: str, batch_id: int | None = None) -> DataFrame | None:
    """Commits of all batches, or of one: each batch has a folder of its own."""
    path = os.path.join(output, COMMITS, *([] if batch_id is None else [f"{batch_id:012d}"]))
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's output once: skip it if committed, else write and commit."""
    spark = df.sparkSession
    commits = _commits(spark, output, batch_id)
    if commits is not None and not commits.isEmpty():
        return
    attempt = "a" + uuid.uuid4().hex
    df.write.parquet(batch_folder(output, batch_id, attempt))
    (spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).coalesce(1)
     .write.mode("append").parquet(os.path.join(output, COMMITS, f"{batch_id:012d}")))


def _chosen(spark: SparkSession, output: str) -> DataFrame:
    """One committed attempt per batch (the first by name if a batch was committed twice)."""
    commits = _commits(spark, output)
    if commits is None:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return commits.groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))


def with_trigger(writer, every: str | None):
    """Trigger a stream every ``every`` (such as '1 minute'), or once over what is available."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_all_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Union of every committed micro-batch's output (for append-style jobs)."""
    full = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint, {ATTEMPT_COLUMN} string").parquet(output)
    return full.join(_chosen(spark, output), [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(
        BATCH_COLUMN, ATTEMPT_COLUMN)


def read_latest_batch(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest committed micro-batch's output (for jobs that publish a full snapshot)."""
    latest = _chosen(spark, output).orderBy(F.desc(BATCH_COLUMN)).limit(1).collect()
    if not latest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(output, latest[0][BATCH_COLUMN], latest[0][ATTEMPT_COLUMN]))
