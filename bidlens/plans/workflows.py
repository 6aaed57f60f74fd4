"""Train and score workflows over a data folder's tables."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.lookups import DEFAULT_MIN_COUNT
from bidlens.plans.scoring import (
    load_calibration,
    load_click_model,
    probabilities,
    score_messages,
    score_with_both_statistics,
    train_from_frame,
)
from bidlens.session import data_key, fresh_dir, job_dir
from bidlens.sources.json_lines import parse_payloads
from bidlens.sources.tables import read_table


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Where the click models trained on ``data_dir`` are kept, one folder per training run."""
    return job_dir(spark, "click_model", data_key(data_dir))


REGISTRY = "runs"


def new_model_folder(spark: SparkSession, data_dir: str) -> str:
    """A fresh folder for one training run (earlier models are never overwritten)."""
    return os.path.join(model_root(spark, data_dir), uuid.uuid4().hex)


def register_model(spark: SparkSession, data_dir: str, model_dir: str, min_count: int) -> None:
    """Append the run (folder, min_count, time) to the model registry."""
    row = [(model_dir, min_count, time.time())]
    (spark.createDataFrame(row, "model_dir string, min_count long, trained_at double").coalesce(1)
     .write.mode("append").parquet(os.path.join(model_root(spark, data_dir), REGISTRY)))


def current_model(spark: SparkSession, data_dir: str) -> str | None:
    """The model of ``data_dir`` that was trained last, if any."""
    try:
        runs = spark.read.parquet(os.path.join(model_root(spark, data_dir), REGISTRY))
    except AnalysisException:
        return None
    return runs.agg(F.max_by("model_dir", "trained_at")).first()[0]


def train_click_model_table(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT,
                            model_dir: str | None = None) -> DataFrame:
    """Train the click model from the Parquet impression log; holdout metrics out.

    Without ``model_dir`` the model goes to a fresh folder that is then registered as
    the current model of ``data_dir``.
    """
    made_here = model_dir is None
    model_dir = model_dir or new_model_folder(spark, data_dir)
    metrics = train_from_frame(read_table(spark, data_dir, "ad_impressions"), model_dir, min_count,
                               overwrite=made_here)
    result = spark.createDataFrame(metrics.collect(), metrics.schema)
    if made_here:
        register_model(spark, data_dir, model_dir, min_count)
    return result


def saved_click_model(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT, train: bool = False) -> str:
    """The folder of the click model of ``data_dir`` that was trained last.

    Without one this is an error, unless ``train`` asks to train and register one now.
    """
    found = current_model(spark, data_dir)
    if not found and not train:
        raise LookupError(f"no click model was trained on {data_dir}; train one first or pass its folder")
    if not found:
        train_click_model_table(spark, data_dir, min_count)
        found = current_model(spark, data_dir)
    return found


def score_impressions(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      output_dir: str | None = None, train: bool = False) -> DataFrame:
    """Score the request messages with the saved click model and write a CSV folder.

    Without ``model_dir`` the model trained last is used; ``train`` trains one if there is none.
    """
    model_dir = model_dir or saved_click_model(spark, data_dir, train=train)
    fresh = output_dir is None
    output_dir = output_dir or fresh_dir(spark, "score_impressions", data_key(data_dir))
    return score_messages(spark, read_table(spark, data_dir, "score_requests"), model_dir, output_dir,
                          overwrite=fresh)


def _parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_payloads(read_table(spark, data_dir, "score_requests").select("msg_offset", "payload"))


def score_with_batch_statistics(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Request labels under cleaning statistics of the batch itself, beside those under the saved statistics."""
    model, saved = load_click_model(spark, model_dir or saved_click_model(spark, data_dir))
    return score_with_both_statistics(_parsed_requests(spark, data_dir), model, saved)


def predict_click_probability(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """A true click probability for each request, to bid with."""
    model_dir = model_dir or saved_click_model(spark, data_dir)
    model, stats = load_click_model(spark, model_dir)
    return probabilities(_parsed_requests(spark, data_dir), model, stats, load_calibration(model_dir))
