"""The impression log as input for training: one row per impression, repaired times, and earlier behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions import event_date_utc, event_seconds
from bidlens.operators.ordered import running_totals


def training_log(log: DataFrame) -> DataFrame:
    """One row per impression id, with event times in seconds and their UTC date as ``event_date``.

    Repeated deliveries are copies, so any one stays; copies are dropped within each task before the
    shuffle, and an impression delivered very often is no burden. Other columns keep their values.
    """
    once = log.dropDuplicates(["impid"])
    return once.withColumn("timestamp", event_seconds("timestamp")).withColumn("event_date", event_date_utc("timestamp"))


def click_history(log: DataFrame) -> DataFrame:
    """For each impression of a training log, the earlier impressions and clicks of its user and publisher.

    Earlier means a strictly smaller ``timestamp``. A pair is null when its user or publisher is null, and all
    are null without a timestamp. Impressions are first counted per value and second; these counts are summed
    up over ranges of time, so that a publisher with a large share of the log is spread over many tasks.
    """
    click = F.when(F.col("label"), 1).otherwise(0)
    rows = log.select("impid", "user", "publisher", "timestamp", click.alias("click"))
    timed = rows.where(F.col("timestamp").isNotNull())
    kinds = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("user", "publisher")])
    counts = (timed.select("timestamp", "click", F.inline(kinds)).where(F.col("value").isNotNull())
              .groupBy("kind", "value", "timestamp").agg(F.count(F.lit(1)).alias("impressions"), F.sum("click").alias("clicks")))
    earlier = running_totals(counts, ["kind", "value"], [F.col("timestamp")], ["impressions", "clicks"]).checkpoint()
    out = rows.drop("click")
    for c in ("user", "publisher"):
        own = earlier.where(F.col("kind") == c).select(
            F.col("value").alias(c), "timestamp", (F.col("cum_impressions") - F.col("impressions")).alias(f"{c}_impressions"),
            (F.col("cum_clicks") - F.col("clicks")).alias(f"{c}_clicks"))
        out = out.join(own, [c, "timestamp"], "left")
    return out.select("impid", "user_impressions", "user_clicks", "publisher_impressions", "publisher_clicks")
