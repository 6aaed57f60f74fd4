"""Cleaning steps and log profiles, each as a job over the impression log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import carrier_name, hour_of_day, interest_tokens, size_text
from bidlens.lookups import DEFAULT_MIN_COUNT, INTEREST_VOCABULARY
from bidlens.operators.cleaning import (
    STATISTICS_SCHEMA,
    CleaningStatistics,
    apply_cleaning,
    clean_network_column,
    clean_os_column,
    clean_type_column,
    fit_cleaning_statistics,
    impute_mean_column,
    save_statistics,
    statistics_table,
)
from bidlens.operators.frequency import attach_predictions, collapse_rare, join_frequency
from bidlens.operators.profiling import (
    column_mode,
    distinct_values_with_counts,
    missing_values,
    stage_counts,
    token_vocabulary,
    top_by_count,
    value_counts,
)
from bidlens.operators.splits import keyed_split, random_split
from bidlens.plans.reports import CARRIER_SQL, HOUR_TEXT_SQL, SIZE_TEXT_SQL, TOKENS_SQL
from bidlens.session import data_key, fresh_dir
from bidlens.sources.tables import read_table

IMPRESSIONS = "ad_impressions"
RAW_CATEGORICAL = ["os", "network", "appOrSite", "type"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, IMPRESSIONS)


def clean_impressions_job(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT,
                          tz: str = "UTC", with_flags: bool = True) -> DataFrame:
    """The cleaned log with batch statistics: impid, nine cleaned columns, 157 flags."""
    raw = _log(spark, data_dir)
    return apply_cleaning(raw, fit_cleaning_statistics(raw, min_count), tz, ("impid",), with_flags)


def clean_os(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """impid and cleaned os: lower-cased, Windows merged, rare values to 'other'; null os dropped."""
    raw = _log(spark, data_dir)
    stats = fit_cleaning_statistics(raw, min_count, ("os",))
    return raw.where(F.col("os").isNotNull()).select(
        "impid", clean_os_column("os", sorted(stats.os_kept)).alias("os"))


def collapse_rare_publishers(spark: SparkSession, data_dir: str,
                             min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """impid and publisher, rare publishers replaced by 'other'; null publishers dropped."""
    raw = _log(spark, data_dir).select("impid", "publisher")
    return collapse_rare(raw, "publisher", min_count).select("impid", "publisher")


def carrier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """impid, raw network code and its carrier name, without imputation."""
    return _log(spark, data_dir).select("impid", "network", carrier_name("network").alias("carrier"))


def clean_network(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """impid and carrier after filling missing codes with the log's most frequent code."""
    raw = _log(spark, data_dir)
    stats = fit_cleaning_statistics(raw, min_count, ("network",))
    return raw.where(F.col("os").isNotNull()).select(
        "impid", clean_network_column("network", stats.network_mode).alias("network"))


def hour_of_day_job(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """impid, raw epoch seconds and the two-digit local hour in ``tz``."""
    return _log(spark, data_dir).select("impid", "timestamp", hour_of_day("timestamp", tz).alias("hour"))


def interest_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """impid, raw interest list and its sorted, distinct, upper-cased codes."""
    return _log(spark, data_dir).select("impid", "interests", interest_tokens("interests").alias("tokens"))


def clean_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """impid and the slot size as 'WxH' text ('null' when unusable)."""
    return _log(spark, data_dir).select("impid", size_text("size").alias("size"))


def clean_type(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """impid and type with null and 'CLICK' replaced by the log's most frequent type."""
    raw = _log(spark, data_dir)
    stats = fit_cleaning_statistics(raw, min_count, ("type",))
    return raw.where(F.col("os").isNotNull()).select(
        "impid", clean_type_column("type", stats.type_mode).alias("type"))


def impute_mean(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """impid and bidfloor with nulls replaced by the log's mean floor."""
    raw = _log(spark, data_dir)
    stats = fit_cleaning_statistics(raw, min_count, ("bidfloor",))
    return raw.where(F.col("os").isNotNull()).select(
        "impid", impute_mean_column("bidfloor", stats.bidfloor_mean).alias("bidfloor"))


def cleaning_statistics(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT,
                        output_dir: str | None = None) -> DataFrame:
    """Fit the statistics that cleaning needs and scoring reuses, and save them.

    ``<output_dir>/statistics`` holds them in the form a model folder keeps them
    (``load_statistics`` reads it back); ``<output_dir>/table`` holds the table that
    is returned.
    """
    fresh = output_dir is None
    output_dir = output_dir or fresh_dir(spark, "cleaning_statistics", data_key(data_dir))
    rows = statistics_table(_log(spark, data_dir), min_count).collect()
    save_statistics(CleaningStatistics.from_rows(rows, min_count), spark, os.path.join(output_dir, "statistics"),
                    overwrite=fresh)
    spark.createDataFrame(rows, STATISTICS_SCHEMA).coalesce(1).write.mode(
        "overwrite" if fresh else "errorifexists").parquet(os.path.join(output_dir, "table"))
    return spark.read.parquet(os.path.join(output_dir, "table"))


def stage_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before cleaning, rows lost to a null os, rows after cleaning."""
    return stage_counts(_log(spark, data_dir).select("os"))


def join_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """impid, publisher and the publisher's total row count."""
    raw = _log(spark, data_dir).select("impid", "publisher")
    return join_frequency(raw, "publisher").select("impid", "publisher", "n")


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw value of os, network, appOrSite and type (null included)."""
    return value_counts(_log(spark, data_dir), RAW_CATEGORICAL)


def column_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent non-null raw value of os, network, appOrSite and type."""
    return column_mode(_log(spark, data_dir), RAW_CATEGORICAL)


def distinct_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct size arrays (null included) with their row counts."""
    return distinct_values_with_counts(_log(spark, data_dir), "size")


def token_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct interest tokens of the log, rows carrying each, and vocabulary membership."""
    return token_vocabulary(_log(spark, data_dir))


def top_publishers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k publishers with the most impressions."""
    return top_by_count(_log(spark, data_dir), "publisher", k).select("rank", "publisher", "n")


def missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and empty counts for every column of the log."""
    return missing_values(_log(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 11, train_share: float = 0.8) -> DataFrame:
    """impid and 'train'/'test' from a hash of the impression id."""
    return keyed_split(_log(spark, data_dir).select("impid"), "impid", seed, train_share)


def random_split_job(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """impid and a seeded random 'train'/'test' assignment (about 80/20)."""
    return random_split(_log(spark, data_dir).select("impid"), (0.8, 0.2), seed)


def attach_lr_predictions(spark: SparkSession, data_dir: str, model: str = "LR") -> DataFrame:
    """Holdout predictions of one model joined back to the raw impressions by impid."""
    rows = _log(spark, data_dir).select("impid", "os", "network", "appOrSite", "timestamp", "bidfloor",
                                        "interests", "type")
    preds = read_table(spark, data_dir, "holdout_scores").where(F.col("model") == model)
    return attach_predictions(rows, preds, "impid")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each job returns with default parameters, over views named after the tables.

ATTACH_PREDICTIONS_SQL = """
SELECT h.prediction <> 0.0 AS prediction, a.impid, a.os, a.network, a.appOrSite, a.timestamp, a.bidfloor,
       a.interests, a.type
FROM ad_impressions a JOIN holdout_scores h ON a.impid = h.impid AND h.model = 'LR'"""

_NETWORK_MODE_SQL = ("(SELECT network FROM ad_impressions WHERE os IS NOT NULL AND network IS NOT NULL "
                     "GROUP BY 1 ORDER BY count(*) DESC, network LIMIT 1)")
_TYPE_MODE_SQL = ("(SELECT type FROM ad_impressions WHERE os IS NOT NULL AND type IS NOT NULL "
                  "GROUP BY 1 ORDER BY count(*) DESC, type LIMIT 1)")

CARRIER_LOOKUP_SQL = f"SELECT impid, network, {CARRIER_SQL} AS carrier FROM ad_impressions"

HOUR_OF_DAY_SQL = f"SELECT impid, timestamp, {HOUR_TEXT_SQL} AS hour FROM ad_impressions"

INTEREST_TOKENS_SQL = f"SELECT impid, interests, {TOKENS_SQL} AS tokens FROM ad_impressions"

CLEAN_SIZE_SQL = f"SELECT impid, {SIZE_TEXT_SQL} AS size FROM ad_impressions"

CLEAN_NETWORK_SQL = f"""
WITH f AS (SELECT impid, CASE WHEN network IS NULL OR network = '' THEN coalesce({_NETWORK_MODE_SQL}, network)
                         ELSE network END AS network FROM ad_impressions WHERE os IS NOT NULL)
SELECT impid, {CARRIER_SQL} AS network FROM f"""

CLEAN_TYPE_SQL = f"""
SELECT impid, CASE WHEN type IS NULL OR type = 'CLICK' THEN coalesce({_TYPE_MODE_SQL}, type) ELSE type END AS type
FROM ad_impressions WHERE os IS NOT NULL"""

IMPUTE_MEAN_SQL = """
SELECT impid, coalesce(bidfloor, (SELECT coalesce(avg(bidfloor), 0.0) FROM ad_impressions WHERE os IS NOT NULL))
       AS bidfloor
FROM ad_impressions WHERE os IS NOT NULL"""

CLEAN_OS_SQL = """
WITH n AS (SELECT impid, CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END AS os
           FROM ad_impressions WHERE os IS NOT NULL),
c AS (SELECT os, count(*) AS k FROM n GROUP BY 1)
SELECT impid, CASE WHEN c.k >= 100000 THEN n.os ELSE 'other' END AS os FROM n JOIN c USING (os)"""

COLLAPSE_RARE_SQL = """
WITH c AS (SELECT publisher, count(*) AS k FROM ad_impressions WHERE publisher IS NOT NULL GROUP BY 1)
SELECT impid, CASE WHEN c.k >= 100000 THEN a.publisher ELSE 'other' END AS publisher
FROM ad_impressions a JOIN c USING (publisher)"""

CLEANING_STATISTICS_SQL = f"""
WITH kept AS (SELECT * FROM ad_impressions WHERE os IS NOT NULL),
norm AS (SELECT CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END AS v FROM kept)
SELECT 'os_kept' AS statistic, v AS value, count(*) AS count, CAST(NULL AS DOUBLE) AS mean
FROM norm GROUP BY v HAVING count(*) >= 100000
UNION ALL
SELECT 'network_mode', network, count(*), NULL FROM kept WHERE network = {_NETWORK_MODE_SQL} GROUP BY network
UNION ALL
SELECT 'type_mode', type, count(*), NULL FROM kept WHERE type = {_TYPE_MODE_SQL} GROUP BY type
UNION ALL
SELECT 'bidfloor_mean', NULL, count(bidfloor), coalesce(avg(bidfloor), 0.0) FROM kept"""

STAGE_COUNTS_SQL = """
SELECT 'raw' AS stage, count(*) AS n_rows FROM ad_impressions
UNION ALL SELECT 'null_os', count(*) FROM ad_impressions WHERE os IS NULL
UNION ALL SELECT 'cleaned', count(*) FROM ad_impressions WHERE os IS NOT NULL"""

JOIN_FREQUENCY_SQL = """
SELECT impid, publisher, n FROM ad_impressions
JOIN (SELECT publisher, count(*) AS n FROM ad_impressions WHERE publisher IS NOT NULL GROUP BY 1) USING (publisher)"""

VALUE_COUNTS_SQL = """
SELECT 'os' AS feature, os AS value, count(*) AS n FROM ad_impressions GROUP BY 2
UNION ALL SELECT 'network', network, count(*) FROM ad_impressions GROUP BY 2
UNION ALL SELECT 'appOrSite', appOrSite, count(*) FROM ad_impressions GROUP BY 2
UNION ALL SELECT 'type', type, count(*) FROM ad_impressions GROUP BY 2"""

COLUMN_MODE_SQL = """
WITH v AS (SELECT 'os' AS feature, os AS value FROM ad_impressions
           UNION ALL SELECT 'network', network FROM ad_impressions
           UNION ALL SELECT 'appOrSite', appOrSite FROM ad_impressions
           UNION ALL SELECT 'type', type FROM ad_impressions),
c AS (SELECT feature, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS rk FROM c)
SELECT f.feature, r.value AS mode, coalesce(r.n, 0) AS n
FROM (SELECT unnest(['os', 'network', 'appOrSite', 'type']) AS feature) f
LEFT JOIN r ON r.feature = f.feature AND r.rk = 1"""

DISTINCT_SIZES_SQL = "SELECT size, count(*) AS n FROM ad_impressions GROUP BY size"

TOKEN_VOCABULARY_SQL = f"""
SELECT token, count(*) AS n_rows, list_contains([{', '.join(repr(c) for c in INTEREST_VOCABULARY)}], token)
       AS in_vocabulary
FROM (SELECT unnest({TOKENS_SQL}) AS token FROM ad_impressions) GROUP BY token"""

TOP_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, publisher) AS INTEGER) AS rank, publisher, n
FROM (SELECT publisher, count(*) AS n FROM ad_impressions WHERE publisher IS NOT NULL GROUP BY 1)
ORDER BY n DESC, publisher LIMIT 10"""

TRAIN_TEST_SPLIT_SQL = """
SELECT impid, CASE WHEN ('0x' || substr(md5('11:' || impid), 1, 8))::BIGINT < 0.8 * 4294967296
                   THEN 'train' ELSE 'test' END AS split
FROM ad_impressions"""

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS n_rows, count(*) - count(\"{c}\") AS n_null, "
    + (f"CAST(sum(CASE WHEN \"{c}\" = '' THEN 1 ELSE 0 END) AS BIGINT)" if c not in ("timestamp", "bidfloor", "size", "label")
       else ("CAST(sum(CASE WHEN len(size) = 0 THEN 1 ELSE 0 END) AS BIGINT)" if c == "size" else "CAST(0 AS BIGINT)"))
    + " AS n_empty FROM ad_impressions"
    for c in ["impid", "os", "network", "appOrSite", "timestamp", "bidfloor", "size", "interests", "label", "type",
              "user", "publisher", "media", "exchange", "city"])
