"""Reading request payloads and writing the impression log as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import size_text
from bidlens.schema import IMPRESSION_COLUMNS
from bidlens.session import data_key, fresh_dir
from bidlens.sources.csv_folder import read_csv_as_text, write_csv
from bidlens.sources.json_lines import malformed_messages, parse_payloads
from bidlens.sources.tables import read_table

REQUESTS = "score_requests"


def load_impressions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed impression fields of every non-blank request payload, malformed ones marked."""
    return parse_payloads(read_table(spark, data_dir, REQUESTS).select("msg_offset", "payload"))


def malformed_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Requests whose payload is not one well-typed JSON object, written to a quarantine table."""
    bad = malformed_messages(read_table(spark, data_dir, REQUESTS))
    path = output_dir or fresh_dir(spark, "quarantine", data_key(data_dir))
    bad.write.mode("overwrite" if output_dir is None else "errorifexists").parquet(path)
    return spark.read.parquet(path)


def impressions_to_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the impression log as a CSV folder with header (size as text) and read it back as text."""
    raw = read_table(spark, data_dir, "ad_impressions")
    out = raw.select(*[size_text("size").alias("size") if c == "size" else F.col(c) for c in IMPRESSION_COLUMNS])
    path = output_dir or fresh_dir(spark, "impressions_csv", data_key(data_dir))
    write_csv(out, path, overwrite=output_dir is None)
    return read_csv_as_text(spark, path, IMPRESSION_COLUMNS)
