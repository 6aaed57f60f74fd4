"""Click-rate and price reports over the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.functions import carrier_name, hour_of_day, interest_tokens, size_text
from bidlens.lookups import DEFAULT_MIN_COUNT, INTEREST_VOCABULARY
from bidlens.operators.cleaning import clean_impressions
from bidlens.operators.rates import click_rates
from bidlens.sources.tables import read_table

IMPRESSIONS = "ad_impressions"


def click_rate_by_os_network(spark: SparkSession, data_dir: str,
                             min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Click rate per cleaned (os, carrier) pair: cleaning statistics, cleaning, one aggregate."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    cleaned = clean_impressions(raw, min_count=min_count, keep=(), with_flags=False)
    return click_rates(cleaned, ["os", "network"], F.col("label") == 1)


def click_rate_by_hour(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Click rate per local hour of the event time; rows without a time form the null hour."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    return click_rates(raw, [hour_of_day("timestamp", tz).alias("hour")], F.col("label"))


def click_rate_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate per ad slot size text ('320x50', ..., 'null')."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    return click_rates(raw, [size_text("size").alias("size")], F.col("label"))


def click_rate_by_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate of the rows carrying each vocabulary interest code (all 157 codes listed).

    Tokens are exploded (each row once per distinct code), restricted to the vocabulary
    and counted; the fixed code list is then left-joined so unseen codes report zero.
    """
    raw = read_table(spark, data_dir, IMPRESSIONS)
    tokens = raw.select(F.explode(interest_tokens("interests")).alias("interest"), "label")
    tokens = tokens.where(F.col("interest").isin(INTEREST_VOCABULARY))
    counted = click_rates(tokens, ["interest"], F.col("label")).drop("click_rate")
    codes = spark.createDataFrame([(c,) for c in INTEREST_VOCABULARY], "interest string")
    out = codes.join(counted, "interest", "left").select(
        "interest",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"))
    return out.withColumn("click_rate", F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")))


def click_rate_by_publisher(spark: SparkSession, data_dir: str,
                            min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Click rate per publisher with rare publishers collapsed into 'other'.

    Publishers are counted first and the counts of rare ones then added up, so no row is joined.
    """
    raw = read_table(spark, data_dir, IMPRESSIONS).select("publisher", "label")
    counts = click_rates(raw.where(F.col("publisher").isNotNull()), ["publisher"], F.col("label"))
    name = F.when(F.col("impressions") >= min_count, F.col("publisher")).otherwise(F.lit("other"))
    folded = counts.groupBy(name.alias("publisher")).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return folded.withColumn("click_rate", F.col("clicks") / F.col("impressions"))


def bidfloor_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor price summary per carrier name (no imputation of missing codes)."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    return (raw.groupBy(carrier_name("network").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("bidfloor").alias("n_priced"),
                 F.avg("bidfloor").alias("avg_bidfloor"), F.min("bidfloor").alias("min_bidfloor"),
                 F.max("bidfloor").alias("max_bidfloor")))


def click_rate_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rate per ad exchange (null exchange as its own group), to compare bidding sources."""
    raw = read_table(spark, data_dir, IMPRESSIONS)
    return click_rates(raw, ["exchange"], F.col("label"))


def score_calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Per model and score band [k/bands, (k+1)/bands): rows, mean predicted score and the
    observed click rate, to see whether the holdout probabilities are calibrated."""
    scores = read_table(spark, data_dir, "holdout_scores")
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    return (scores.groupBy("model", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                 F.avg("label").alias("click_rate")))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what the job of the same name returns, over views named after
# the tables, with default parameters. Tests compare the jobs with them.

HOUR_TEXT_SQL = "lpad(CAST((floor(timestamp / 3600)::BIGINT % 24 + 24) % 24 AS VARCHAR), 2, '0')"
SIZE_TEXT_SQL = ("CASE WHEN size IS NOT NULL AND len(size) >= 2 AND size[1] IS NOT NULL AND size[2] IS NOT NULL "
                 "THEN CAST(size[1] AS VARCHAR) || 'x' || CAST(size[2] AS VARCHAR) ELSE 'null' END")
TOKENS_SQL = ("list_sort(list_distinct(list_transform(list_filter(string_split(coalesce(interests, ''), ','), "
              "lambda p: starts_with(p, 'IAB')), lambda p: upper(p))))")
CARRIER_SQL = """CASE WHEN starts_with(network, '208-') THEN CASE
      WHEN substr(network, 5) IN ('1', '01', '2', '02', '91', '95') THEN 'orange'
      WHEN substr(network, 5) IN ('9', '09', '10', '11', '13') THEN 'sfr'
      WHEN substr(network, 5) IN ('20', '21') THEN 'bouygues'
      WHEN substr(network, 5) IN ('15', '16') THEN 'free'
      ELSE 'NA' END ELSE 'other' END"""

CLICK_RATE_BY_HOUR_SQL = f"""
SELECT {HOUR_TEXT_SQL} AS hour, count(*) AS impressions,
       CAST(sum(CASE WHEN label THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM ad_impressions GROUP BY 1"""

CLICK_RATE_BY_SIZE_SQL = f"""
SELECT {SIZE_TEXT_SQL} AS size, count(*) AS impressions,
       CAST(sum(CASE WHEN label THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM ad_impressions GROUP BY 1"""

BIDFLOOR_BY_CARRIER_SQL = f"""
SELECT {CARRIER_SQL} AS carrier, count(*) AS n_rows, count(bidfloor) AS n_priced,
       avg(bidfloor) AS avg_bidfloor, min(bidfloor) AS min_bidfloor, max(bidfloor) AS max_bidfloor
FROM ad_impressions GROUP BY 1"""

CLICK_RATE_BY_PUBLISHER_SQL = """
WITH counts AS (SELECT publisher, count(*) AS n FROM ad_impressions WHERE publisher IS NOT NULL GROUP BY 1)
SELECT CASE WHEN c.n >= 100000 THEN a.publisher ELSE 'other' END AS publisher, count(*) AS impressions,
       CAST(sum(CASE WHEN label THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM ad_impressions a JOIN counts c USING (publisher) GROUP BY 1"""

CLICK_RATE_BY_OS_NETWORK_SQL = f"""
WITH kept AS (SELECT * FROM ad_impressions WHERE os IS NOT NULL),
norm AS (SELECT *, CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END AS os_n FROM kept),
os_counts AS (SELECT os_n, count(*) AS n FROM norm GROUP BY 1),
net_mode AS (SELECT network AS m FROM kept WHERE network IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, network LIMIT 1),
filled AS (SELECT n.*, CASE WHEN (network IS NULL OR network = '') AND (SELECT count(*) FROM net_mode) > 0
                       THEN (SELECT m FROM net_mode) ELSE network END AS network_f FROM norm n)
SELECT CASE WHEN oc.n >= 100000 THEN f.os_n ELSE 'other' END AS os,
       {CARRIER_SQL.replace('network', 'network_f')} AS network,
       count(*) AS impressions, CAST(sum(CASE WHEN label THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM filled f JOIN os_counts oc USING (os_n) GROUP BY 1, 2"""

CLICK_RATE_BY_INTEREST_SQL = f"""
WITH toks AS (SELECT unnest({TOKENS_SQL}) AS interest, label FROM ad_impressions),
agg AS (SELECT interest, count(*) AS impressions, sum(CASE WHEN label THEN 1 ELSE 0 END) AS clicks
        FROM toks GROUP BY 1)
SELECT v.interest, coalesce(a.impressions, 0) AS impressions, CAST(coalesce(a.clicks, 0) AS BIGINT) AS clicks,
       CASE WHEN coalesce(a.impressions, 0) > 0 THEN a.clicks / a.impressions END AS click_rate
FROM (SELECT unnest([{', '.join(repr(c) for c in INTEREST_VOCABULARY)}]) AS interest) v
LEFT JOIN agg a USING (interest)"""

CLICK_RATE_BY_EXCHANGE_SQL = """
SELECT exchange, count(*) AS impressions, CAST(sum(CASE WHEN label THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM ad_impressions GROUP BY 1"""

SCORE_CALIBRATION_SQL = """
SELECT model, CAST(least(floor(score * 10), 9) AS INTEGER) AS band, count(*) AS n, avg(score) AS mean_score,
       avg(label) AS click_rate
FROM holdout_scores GROUP BY 1, 2"""
