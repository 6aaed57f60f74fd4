"""Continuous scoring of request messages with a saved click model.

Scoring is stateless: each micro-batch is parsed, cleaned with the saved statistics
and labelled by the saved pipeline, which are loaded once when the stream starts.
Labelled rows and quarantined (malformed) messages go to folders named by batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidlens.plans.scoring import SCORED_SCHEMA, load_click_model, score_parsed
from bidlens.sources.json_lines import malformed_messages, parse_payloads
from pyspark.sql.streaming import StreamingQuery

from bidlens.streaming import file_stream, read_all_batches, run_to_end, with_trigger, write_batch

SCORED = "scored"
QUARANTINE = "quarantine"


def start(spark: SparkSession, source: str, schema, model_dir: str, output: str, checkpoint: str,
          max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start scoring; with ``every`` it keeps running, otherwise it stops once drained."""
    model, stats = load_click_model(spark, model_dir)
    messages = file_stream(spark, source, schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(batch.select("msg_offset", "payload"))
        write_batch(score_parsed(parsed, model, stats), os.path.join(output, SCORED), batch_id)
        write_batch(malformed_messages(batch), os.path.join(output, QUARANTINE), batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def run(spark: SparkSession, source: str, schema, model_dir: str, output: str, checkpoint: str,
        max_files: int | None = None) -> DataFrame:
    """Score every message of the files at ``source``; return all labelled rows written."""
    run_to_end(start(spark, source, schema, model_dir, output, checkpoint, max_files))
    return read_all_batches(spark, os.path.join(output, SCORED), SCORED_SCHEMA)
