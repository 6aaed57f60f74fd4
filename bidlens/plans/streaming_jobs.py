"""The streaming jobs run over a data folder's tables until the current files are read.

With a ``run_dir`` a job keeps its progress and output there: called again, it reads only new files
and neither loses nor repeats output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidlens.lookups import DEFAULT_MIN_COUNT
from bidlens.plans.workflows import saved_click_model
from bidlens.session import data_key, fresh_dir
from bidlens.sources.tables import read_table, table_path
from bidlens.streaming import hourly_counts, scoring, statistics


def _stream_path(data_dir: str, name: str) -> str:
    """A file-stream path for one table: its folder, or a glob matching its single file."""
    path = table_path(data_dir, name)
    return path if os.path.isdir(path) else os.path.join(data_dir, f"{name}[.]parquet")


def _run_dirs(spark: SparkSession, name: str, data_dir: str, run_dir: str | None) -> tuple[str, str]:
    """Output and checkpoint folders: below ``run_dir``, where a stopped run goes on, or new ones."""
    base = run_dir or fresh_dir(spark, name, data_key(data_dir))
    return f"{base}/output", f"{base}/checkpoint"


def stream_hourly_click_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly impressions and clicks over the impression log read as a stream."""
    schema = read_table(spark, data_dir, "ad_impressions").schema
    output, checkpoint = _run_dirs(spark, "stream_hourly_click_counts", data_dir, run_dir)
    return hourly_counts.run(spark, _stream_path(data_dir, "ad_impressions"), schema, output, checkpoint)


def stream_cleaning_statistics(spark: SparkSession, data_dir: str,
                               min_count: int = DEFAULT_MIN_COUNT, run_dir: str | None = None) -> DataFrame:
    """Cleaning statistics maintained over the impression log read as a stream."""
    schema = read_table(spark, data_dir, "ad_impressions").schema
    output, checkpoint = _run_dirs(spark, "stream_cleaning_statistics", data_dir, run_dir)
    return statistics.run(spark, _stream_path(data_dir, "ad_impressions"), schema, output, checkpoint, min_count)


def stream_score_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                          run_dir: str | None = None) -> DataFrame:
    """Request messages scored as a stream with the saved click model."""
    model_dir = model_dir or saved_click_model(spark, data_dir)
    schema = read_table(spark, data_dir, "score_requests").schema
    output, checkpoint = _run_dirs(spark, "stream_score_requests", data_dir, run_dir)
    return scoring.run(spark, _stream_path(data_dir, "score_requests"), schema, model_dir, output, checkpoint)
