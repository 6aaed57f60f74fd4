"""Training and scoring workflows: JSON Lines in, saved model and statistics, CSV out.

Training fits the cleaning statistics on the training part only and saves them next
to the fitted pipeline. Scoring loads both and cleans every request with the saved
statistics, so a row's label depends on that row and the model only, and scoring
needs no aggregate, join or shuffle: parse, project, predict, write.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import prediction_to_bool, size_text
from bidlens.lookups import DEFAULT_MIN_COUNT
from bidlens.operators import metrics as M
from bidlens.operators import models as MO
from bidlens.operators.calibration import calibrated, fit_calibration
from bidlens.operators.cleaning import (
    CleaningStatistics,
    apply_cleaning,
    fit_cleaning_statistics,
    load_statistics,
    save_statistics,
)
from bidlens.operators.profiling import stage_counts
from bidlens.operators.splits import keyed_split
from bidlens.schema import PAYLOAD_COLUMNS
from bidlens.session import fresh_dir
from bidlens.sources.csv_folder import read_csv, write_csv
from bidlens.sources.json_lines import malformed_messages, parse_payloads, read_impressions_json

MODEL = "model"
STATISTICS = "statistics"
STAGE_COUNTS = "stage_counts"
CALIBRATION = "calibration"

# Output columns of scoring: predicted label first, then the parsed request fields.
SCORED_COLUMNS = ["label", "msg_offset"] + [c for c in PAYLOAD_COLUMNS if c != "label"]
SCORED_SCHEMA = (
    "label boolean, msg_offset bigint, impid string, os string, network string, appOrSite string, "
    "timestamp bigint, bidfloor double, size string, interests string, type string, user string, "
    "publisher string, media string, exchange string, city string, id bigint, device string")


def train_from_frame(raw: DataFrame, model_dir: str, min_count: int = DEFAULT_MIN_COUNT,
                     overwrite: bool = False) -> DataFrame:
    """Train the click model from raw labelled impressions and save it to ``model_dir``.

    Splits rows by impression-id hash, fits cleaning statistics on the training part,
    cleans both parts with them, fits the main model, saves pipeline, statistics,
    stage row counts and what turns the test part's scores into true click probabilities, and returns the holdout metrics (metric, value). ``overwrite``
    replaces the saved parts (for a folder made in this run); otherwise existing parts
    are an error.
    """
    spark = raw.sparkSession
    rows = keyed_split(raw, "impid")
    train_raw = rows.where(F.col("split") == "train").drop("split")
    test_raw = rows.where(F.col("split") == "test").drop("split")
    stats = fit_cleaning_statistics(train_raw, min_count)
    train = MO.training_frame(apply_cleaning(train_raw, stats, keep=("impid",), with_flags=False))
    test = MO.scoring_frame(apply_cleaning(test_raw, stats, keep=("impid",), with_flags=False))
    model = MO.fit(MO.logistic_onehot(), train)
    writer = model.write().overwrite() if overwrite else model.write()
    writer.save(os.path.join(model_dir, MODEL))
    save_statistics(stats, spark, os.path.join(model_dir, STATISTICS), overwrite)
    stage_counts(raw.select("os")).write.mode("overwrite" if overwrite else "errorifexists").parquet(
        os.path.join(model_dir, STAGE_COUNTS))

    scored = model.transform(test).select(F.lit("LR").alias("model"), F.col("label").cast("double").alias("label"),
                                          "prediction", click_probability().alias("score"))
    calibration = fit_calibration(scored)
    if calibration is not None:
        writer = calibration.write().overwrite() if overwrite else calibration.write()
        writer.save(os.path.join(model_dir, CALIBRATION))
    counts = M.confusion_counts(scored)
    table = M.accuracy(counts).join(M.weighted_metrics(counts), "model").join(
        M.recall_by_label(counts).where(F.col("label") == 1.0).select("model", F.col("recall").alias("recall_label_1")),
        "model", "left")
    metrics = ["accuracy", "weighted_precision", "recall_label_1", "weighted_recall", "weighted_f05", "weighted_f1"]
    return table.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0.0)).cast("double").alias("value"))
        for m in metrics])))


def train_click_model(spark: SparkSession, impressions_json: str, model_dir: str,
                      min_count: int = DEFAULT_MIN_COUNT, overwrite: bool = False) -> DataFrame:
    """Train from JSON Lines impressions read with the declared schema.

    The text is parsed once, into Parquet in the shared folder; every pass of the training reads that.
    """
    raw = read_impressions_json(spark, impressions_json).drop("corrupt")
    path = fresh_dir(spark, "training_log")
    raw.write.parquet(path)
    return train_from_frame(spark.read.schema(raw.schema).parquet(path), model_dir, min_count, overwrite)


def load_click_model(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, CleaningStatistics]:
    """The fitted pipeline and the cleaning statistics saved in ``model_dir``."""
    return (PipelineModel.load(os.path.join(model_dir, MODEL)),
            load_statistics(spark, os.path.join(model_dir, STATISTICS)))


def load_calibration(model_dir: str) -> IsotonicRegressionModel:
    """What turns the scores of the model saved in ``model_dir`` into true click probabilities."""
    return IsotonicRegressionModel.load(os.path.join(model_dir, CALIBRATION))


def clean_with_saved_statistics(parsed: DataFrame, stats: CleaningStatistics, keep=("msg_offset",),
                                tz: str = "UTC") -> DataFrame:
    """Clean parsed requests with saved statistics; any input label is ignored (0)."""
    return apply_cleaning(parsed, stats, tz, keep, with_flags=False, label=None)


def score_parsed(parsed: DataFrame, model: PipelineModel, stats: CleaningStatistics) -> DataFrame:
    """Predicted label first, then the parsed fields (size as text, device as JSON text).

    The raw fields travel through cleaning and the model packed in one struct column,
    so no join back to the input is needed.
    """
    raw_fields = [c for c in PAYLOAD_COLUMNS if c != "label"]
    packed = parsed.select("*", F.struct("msg_offset", *raw_fields).alias("_raw"))
    cleaned = clean_with_saved_statistics(packed, stats, keep=("_raw",))
    out = model.transform(MO.scoring_frame(cleaned))
    cols = []
    for c in ["msg_offset"] + raw_fields:
        v = F.col(f"_raw.{c}")
        if c == "size":
            v = size_text(v)
        elif c == "device":
            v = F.to_json(v)
        cols.append(v.alias(c))
    return out.select(prediction_to_bool("prediction").alias("label"), *cols)


def score_with_both_statistics(parsed: DataFrame, model: PipelineModel, saved: CleaningStatistics) -> DataFrame:
    """Labels of parsed requests under statistics of the batch itself and under saved ones.

    One row per request with an os: msg_offset, label (batch statistics), label_saved, and changed, the names among
    bidfloor, network, os and type whose cleaned values differ. The statistics are literals, so both
    predictions are made in one pass over the requests.
    """
    batch = fit_cleaning_statistics(parsed, saved.min_count)
    compared = ["bidfloor", "network", "os", "type"]

    def labelled(rows: DataFrame, stats: CleaningStatistics, label: str, values: str) -> DataFrame:
        cleaned = clean_with_saved_statistics(rows.select("*", "_raw.*"), stats, keep=tuple(rows.columns))
        cleaned = cleaned.withColumn(values, F.struct(*compared))
        return model.transform(MO.scoring_frame(cleaned)).select(
            *rows.columns, values, prediction_to_bool("prediction").alias(label))

    rows = parsed.select("msg_offset", F.struct(*[c for c in PAYLOAD_COLUMNS if c != "label"]).alias("_raw"))
    rows = labelled(labelled(rows, saved, "label_saved", "_saved"), batch, "label", "_batch")
    differs = [F.when(~F.col(f"_saved.{c}").eqNullSafe(F.col(f"_batch.{c}")), F.lit(c)) for c in compared]
    return rows.select("msg_offset", "label", "label_saved", F.array_compact(F.array(*differs)).alias("changed"))


def click_probability() -> F.Column:
    """A model's own click probability, which its class weights push up."""
    return vector_to_array("probability")[1]


def probabilities(parsed: DataFrame, model: PipelineModel, stats: CleaningStatistics,
                  calibration: IsotonicRegressionModel) -> DataFrame:
    """msg_offset, impid, the model's score and the true click probability of parsed requests with an os."""
    packed = parsed.select("*", F.struct("msg_offset", "impid").alias("_raw"))
    scored = model.transform(MO.scoring_frame(clean_with_saved_statistics(packed, stats, keep=("_raw",))))
    return calibrated(scored.select("_raw.msg_offset", "_raw.impid", click_probability().alias("score")), calibration)


def score_messages(spark: SparkSession, messages: DataFrame, model_dir: str, output_dir: str,
                   overwrite: bool = False, batch_statistics: bool = False) -> DataFrame:
    """Score request messages (msg_offset, payload) and write them as a CSV folder.

    Malformed payloads are written to ``<output_dir>/quarantine``; scored rows to
    ``<output_dir>/scored``. Returns the scored rows read back from the CSV folder.
    ``overwrite`` replaces earlier output (for a folder made in this run). With ``batch_statistics`` the messages are
    cleaned with statistics of their own instead of the saved ones; a label then depends on the whole batch.
    """
    model, stats = load_click_model(spark, model_dir)
    parsed = parse_payloads(messages.select("msg_offset", "payload"))
    if batch_statistics:
        stats = fit_cleaning_statistics(parsed, stats.min_count)
    scored = score_parsed(parsed, model, stats)
    scored_path = os.path.join(output_dir, "scored")
    write_csv(scored, scored_path, overwrite=overwrite)
    if "received_at" in messages.columns:
        malformed_messages(messages).write.mode("overwrite" if overwrite else "errorifexists").parquet(
            os.path.join(output_dir, "quarantine"))
    return read_csv(spark, scored_path, SCORED_SCHEMA)
